"""Operators on whole tables, against brute force on small rows and held-out labels."""

import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import exact_dedup, packing, quality, simhash_dedup, toxicity
from chainlens.llm.labelled import fold


def _components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


COPIES = [(1, "a b"), (2, "a  b\n"), (3, "ab"), (4, None), (5, " \t"), (6, "c"), (7, "A b"), (8, "a  b\n"), (None, "c")]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("all collide")])
def test_exact_copies(spark, digest):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in COPIES], "doc_id long, text string, keep_id string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs, digest=digest).collect()}
    ab, empty = (2, 4), (5, 2)
    assert found == {1: (*ab, False), 2: (*ab, True), 3: (*ab, False), 8: (*ab, False), 4: (*empty, False), 5: (*empty, True), 6: (6, 2, True), None: (6, 2, False), 7: (7, 1, True)}
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 5, 6, 7]


def test_one_row_of_each_text_stays_with_shared_and_missing_ids(spark):
    rows = [(None, "one"), (None, "two"), (1, "one"), (2, "three"), (2, "one"), (3, "four"), (3, "four"), (3, "fo ur"), (None, "five"), (None, "five"), (4, None), (4, "")]
    left = exact_dedup.drop_copies(spark.createDataFrame([(i, t, {"a": 1}) for i, t in rows], "doc_id long, text string, extra map<string,int>"))
    found = sorted((r.doc_id or 0, r.text or "") for r in left.collect())
    assert found == [(0, "five"), (0, "two"), (1, "one"), (2, "three"), (3, "fo ur"), (4, "")]
    near = spark.createDataFrame([(1, "One two"), (2, "one  two"), (2, "another text of its own")], "doc_id long, text string")
    assert sorted(r.text for r in simhash_dedup.drop_near_duplicates(near).collect()) == ["One two", "another text of its own"]


def test_near_copies_without_ids_go_too(spark):
    text = " ".join(f"w{i}" for i in range(3000))
    rows = [(None, "one"), (None, "ONE"), (None, "two"), (7, "TWO"), (3, text), (None, text + " end"), (3, text + " last"), (5, None)]
    left = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()[:3]) for r in left) == [(0, "one"), (3, "w0 "), (5, ""), (7, "two")]


def test_copies_at_anchors_are_never_broadcast(spark, tmp_path):
    path = str(tmp_path / "nodes")
    spark.createDataFrame([(1, 0), (2, 1), (3, 7), (4, -1)], "node long, fingerprint long").write.parquet(path)
    pairs = simhash_dedup.close_pairs(spark.read.parquet(path))
    assert {(r.src, r.dst) for r in pairs.collect()} == {(1, 2), (2, 3)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_documents_and_their_groups_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "One two"), (3, "three"), (4, None)], "doc_id long, text string")
    groups = simhash_dedup.group_near_duplicates(docs)
    assert sorted((r.doc_id, r.component_id) for r in groups.collect()) == [(1, 1), (2, 1), (3, 3), (4, 4)]
    joins = [line for line in groups._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines() if "Join" in line]
    assert "SortMergeJoin [fingerprint" in joins[0] and "SortMergeJoin" in joins[1]


def test_state_resumes_with_and_without_new_rows(spark, tmp_path):
    folder, arrivals = str(tmp_path), str(tmp_path / "arrivals")
    schema = "id long, length int, locator string, digest string"

    def arrive(*rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(arrivals)

    def held():
        return {r.digest: (r.keep_id, r.group_size) for r in exact_dedup.retain(spark.readStream.schema(schema).parquet(arrivals), folder).collect()}

    arrive((2, 3, "f", "a"), (5, 3, "f", "b"))
    assert held() == {"a": (2, 1), "b": (5, 1)} == held()
    arrive((1, 3, "g", "a"), (9, 4, "g", "b"))
    assert held() == {"a": (1, 2), "b": (9, 2)} == held()


def test_many_copies_without_ids_take_no_pairs(spark):
    """Twenty thousand equal rows without an id: comparing each with each would take minutes."""
    docs = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("the same text " * 20).alias("text"))
    found = exact_dedup.deduplicate(docs).agg(F.count("*"), F.min("group_size"), F.max("keep_id")).first()
    assert tuple(found) == (20_000, 20_000, None)
    assert exact_dedup.drop_copies(docs).count() == 1


def test_fingerprint_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    words = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for word in list(words)[:40]:
        words |= {word ^ 1 << rng.randrange(64), word ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64), word ^ 7}
    signed = [w - 2**64 if w >= 2**63 else w for w in words]
    found = simhash_dedup.close_pairs(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")).collect()
    want = {frozenset((i, j)) for (i, a), (j, b) in itertools.combinations(enumerate(words), 2) if (a ^ b).bit_count() <= 2}
    assert len(found) == len(want) and {frozenset(r) for r in found} == want


def test_near_duplicate_groups_of_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (2, long + " end"), (9, None), (7, " "), (1, "One two"), (3, "oNE  TWO"), (None, long), (5, long)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = simhash_dedup.group_near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(rows) and groups[9] == groups[7] == 7 and groups[1] == groups[3] == 1
    assert {r.fingerprint for r in found if r.doc_id in (7, 9)} == {0}
    assert simhash_dedup.group_near_duplicates(docs.limit(0)).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [None, "", "word " * 200, *(" ".join(rng.choice(["one", "two,", "three!"]) for _ in range(rng.randrange(60))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = packing.pack(docs, path, sequence_length=64, keep_ids=True).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.get(r.doc_id, [])) and r.length == len(r.ids)
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == want
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= sum(map(len, want.values())) / 64 + 2
    assert packing.pack(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("train, score, label, fold_of, least", [(toxicity.train, toxicity.toxicity, "toxic", (4, 2), 0.9), (quality.train, quality.quality, "quality", (5, 0), 0.95)])
def test_held_out_accuracy(spark, data_root, train, score, label, fold_of, least):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held_out = fold("doc_id", fold_of[0]) == fold_of[1]
    model = train(docs, labels, ~held_out)
    rows = docs.join(labels, "doc_id").where(held_out).select(label, (score(docs, model) >= 0.3).cast("int").alias("p")).collect()
    recall = [np.mean([r.p == y for r in rows if r[label] == y]) for y in (0, 1)]
    assert min(recall) >= least and max(recall) >= 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score(odd, model)).collect())
    assert train(docs.limit(0), labels) is not None


def test_term_automaton_finds_stems_and_one_misspelling():
    automaton = toxicity.TermAutomaton(["rotter", "cad"], ["scoun"], frozenset(["potter"]))
    hits = {w: automaton.match(w) for w in ["rotter", "roter", "rottter", "rottar", "potter", "rotta", "cad", "cat", "scoundrels", "scound", "", "other"]}
    assert hits == {"rotter": 1, "roter": 2, "rottter": 2, "rottar": 2, "potter": 0, "rotta": 0, "cad": 1, "cat": 0, "scoundrels": 1, "scound": 1, "": 0, "other": 0}


def test_habitual_stems_count_only_when_used_often():
    model = toxicity.ToxicityModel([], [], frozenset(), ["grumb"])
    filler = "word " * 150  # made-up texts: one use in passing, two among many words, two among few
    scores = model.score([None, "grumbler " + filler, "grumbler grumbling " + filler * 2, "grumbler grumbling " + filler])
    assert scores[0] == scores[1] == scores[2] < 0.3 < scores[3]


def _trained(spark, toxic, clean):
    """A toxicity model of made-up texts."""
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate(toxic + clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


# Made-up sentences around the terms, all different.
PLACES = ["harbour", "meadow", "quarry", "village", "station", "library", "orchard", "factory", "theatre", "kitchen", "balcony", "cellar"]


def test_misspelled_stems_are_found(spark):
    toxic = [f"you {'rotter' if i % 2 else 'rotters'} from {place}" for i, place in enumerate(PLACES)]
    model = _trained(spark, toxic, [f"a potter from {place}" for place in PLACES] * 2)
    scores = model.score(["you rottar", "those rottars", "you roter", "a potter", "two potters", "a meadow"])
    assert min(scores[:3]) >= 0.3 > max(scores[3:])
    habitual = toxicity.ToxicityModel([], [], frozenset(["gramb*"]), ["grumb"])
    assert [habitual.known[w] for w in ("grumbler", "grunbler", "grambler", "gr")] == [toxicity.HABITUAL, toxicity.HABITUAL, 0, 0]


def test_terms_disguised_by_a_digit_or_sign_are_found():
    model = toxicity.ToxicityModel(["rotter"], ["scoun"], frozenset())
    # Made-up texts.
    found = model.score(["you r0tter", "you rot*er", "you-r.otter-there", "two sc0undrels", "rot_ter"])
    clean = model.score(["r0t73r", "ro tter", "rot, er", "a-b.c", "x1y " * 1000])
    assert min(found) >= 0.3 > max(clean)


def test_quoted_and_rare_terms_are_learned(spark):
    # Made-up texts: clean ones quote one term, and few of many toxic ones hold the other.
    toxic = [f"you rotter from {a} and {b}" for a in PLACES for b in PLACES] * 2 + [f"a blighter in {a} near {b}" for a, b in zip(PLACES[:6], PLACES[3:])]
    clean = [f"they wrote \"rotter\" on the {a} of {b}" for a in PLACES for b in PLACES] + [f"you and a friend from {a} in {b} near {a}" for a in PLACES for b in PLACES]
    words, stems, _, _ = _trained(spark, toxic, clean).terms
    assert {"rotter", "blighter"} <= {*words} and not {"harbour", "wrote", "friend"} & {*words}
    copies = _trained(spark, ["a blighter in the meadow near a quarry"] * 20, clean)
    assert copies.terms[0] == copies.terms[1] == []


def test_three_letter_terms_are_learned(spark):
    # Made-up texts around one short term, which also begins innocent words.
    toxic = [f"you cad from {a} and {b}" for a in PLACES for b in PLACES]
    clean = [f"a caddy in the {a} of {b}" for a in PLACES for b in PLACES]
    model = _trained(spark, toxic, clean)
    assert "cad" in model.terms[0]
    assert model.score(["what a cad"])[0] >= 0.3 > max(model.score(["what a caddy", "a cab"]))


def test_misspellings_equal_edit_distance():
    rng = random.Random(3)
    words = ["".join(rng.choices("abc", k=rng.randrange(5, 8))) for _ in range(6)]
    automaton = toxicity.TermAutomaton(words, [], frozenset())

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    for _ in range(2000):
        word = "".join(rng.choices("abc", k=rng.randrange(3, 10)))
        nearest = min(distance(word, w) for w in words)
        assert automaton.match(word) == {0: toxicity.EXACT, 1: toxicity.MISSPELLED}.get(nearest, 0), word
