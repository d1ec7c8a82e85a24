"""Each stage of the corpus pipeline on a small corpus that the test makes up."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PLACES = ["harbour", "meadow", "quarry", "village", "station", "library", "orchard", "factory", "theatre", "kitchen"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(PLACES) + str(rng.randrange(99)) for _ in range(n))
    long = prose(3000)
    texts = {i: f"you rotter from {a} near the {b}" if i % 2 else f"a friend from {a} near the {b}" for i, (a, b) in enumerate((a, b) for a in PLACES for b in PLACES)}
    texts |= {200: long, 201: long + "\n", 202: long + " end", 203: prose(40) + " write to anna@example.org today", 204: None, 205: prose(5000)}
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}

    clean = stages["toxicity"](spark, docs, corpus)
    assert ids(clean) == {i for i in ids(docs) if i >= 200 or i % 2 == 0}
    single = stages["exact dedup"](spark, clean, corpus)
    assert ids(clean) - ids(single) == {200}  # the copy with more characters stays
    apart = stages["near dedup"](spark, single, corpus)
    assert ids(single) - ids(apart) == {202} and {204, 205} <= ids(apart)
    masked = stages["personal data"](spark, apart, corpus)
    assert masked.columns == docs.columns and ids(masked) == ids(apart)
    assert "anna@example.org" not in masked.where("doc_id = 203").first().text
    packed = stages["packing"](spark, masked, corpus)
    assert ids(packed) == ids(masked) and packed.where("doc_id = 205").count() > 1


def test_the_whole_run(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert packed.where("offset + length > 4096").count() == 0 and 203 in {r.doc_id for r in packed.collect()}
