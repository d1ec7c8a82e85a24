"""Operators on single texts and URLs, against libraries and plain versions of their rules."""

import hashlib
import itertools
import math
import os
import random
import re

import pytest
import tiktoken
import xxhash

from chainlens.llm import byte_bpe, page_text, personal_data, simhash_dedup, url_filter, word_bpe

# Odd texts, made up: null, empty, white space, long words, signs, many scripts.
TEXTS = [None, "", " ", "\n\n  a  b\t", "don't stop!!", "x" * 5000, "a b " * 20000, "čaj 漢字 😀 ٣½ \x00 end ", "1" * 3000, "@" * 500, "a@" * 500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


def test_token_ids_equal_those_of_tiktoken(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.BytePairEncoder.from_file(path).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert got == {**{i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}, None: library.encode_ordinary("no id")}
    assert {r.doc_id: bytes(r.bytes).decode() for r in byte_bpe.decode_ids(encoded, path).collect()} == {**{i: t or "" for i, t in enumerate(TEXTS)}, None: "no id"}
    digests = byte_bpe.token_digests(docs, path).where("doc_id = 4").first()
    assert digests.n_tokens == len(got[4]) and digests.decoded_sha256 == hashlib.sha256(TEXTS[4].encode()).hexdigest()
    assert byte_bpe.token_digests(docs.limit(0), path).count() == 0


def _verdict(url, rules):
    """The rules read plainly: every rule against every URL."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), v == "block", h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], "block" if max(fits)[1] else "allow") if fits else (host, path, None, "allow")


def test_url_verdicts_equal_plain_matching(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "a.b.www.example.com", "notexample.com", "x.net", "net", "", "..com"]
    urls = [None, "", "no scheme", "http://", *(f"http://{h}{p}" for h in hosts for p in ["", "/", "/en/1", "/en", "/es/x?q=/en/", "#/en/", "?a://b/en/", "/fr/" + "y" * 5000])]
    rules = [*url_filter.CRAWL_RULES, ("x.net", "", "block"), ("example.com", "/en/", "allow")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(((i, *_verdict(u, rules)) for i, u in enumerate(urls + urls)), key=lambda r: r[0])
    none = url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in none.collect()} == {"allow"}


# Pages made up for the test, unlike those that the model is trained on.
PAGES = {
    None: "", "": "", "just &lt;text&gt; &amp; more": "just <text> & more",
    "<html><body><nav>Go home</nav><div class='ad'>Buy a big boat today, and sail it all summer long.</div><article><h1>A  title</h1><p>First <b>bold</b> part.<p>Second&nbsp;part.</article><footer>Rights</footer>": "A title\nFirst bold part.\nSecond part.",
    "<html><body><article><p>Cut in the midd": "Cut in the midd",
}


def test_main_text_of_small_pages(spark):
    rows = [(i, "u", h, "clash") for i, h in enumerate(PAGES)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert [(r.text, r.n_chars) for r in found.orderBy("page_id").collect()] == [(t, len(t)) for t in PAGES.values()]
    assert page_text.main_text("<div>" * 20000 + "deep", page_text.trained_model()) in ("deep", "")


def test_personal_data_spans(spark, docs):
    # Invented addresses and numbers.
    text = "Mail a.b@mail.example.com, 10.0.0.1 or 999.1.1.1; +1 (269) 555-3296 4111111111111111 ok. Ask anna at example dot com."
    base, every = personal_data.find_spans([text])[0]
    cut = lambda spans: [(personal_data.KINDS[k], text[a:b]) for a, k, b in spans]
    assert cut(base) == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1")]
    assert {("phone", "+1 (269) 555-3296"), ("card", "4111111111111111")} <= set(cut(every))
    assert set(base) <= set(every)
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(TEXTS) + 2 and all(r.spans == "" for r in found if r.doc_id in (0, 1, 2))
    masked = spark.createDataFrame([(text,), (None,), ("clean",)], "text string").select(personal_data.redacted("text").alias("t")).collect()
    assert masked[0].t.startswith("Mail <email>, <ip> or 999.1.1.1; <phone> <card> ok.") and [r.t for r in masked[1:]] == [None, "clean"]


def test_neighbours_of_well_formed_numbers_are_found():
    # Invented numbers.
    text = "call +49 30 1234567\n(555) 123-4567\n+49 30 7654321 today"
    base, every = personal_data.find_spans([text])[0]
    assert [text[a:b] for a, _, b in base] == ["+49 30 1234567", "+49 30 7654321"]
    assert [text[a:b] for a, _, b in every] == ["+49 30 1234567", "(555) 123-4567", "+49 30 7654321"]


def test_lists_and_tables_of_numbers_are_no_phone_numbers():
    rng = random.Random(1)
    made_up = {
        "part names": [f"pump{rng.randrange(99)}" for _ in range(300)],
        "versions": [f"v{rng.randrange(9)}.{rng.randrange(20)}.1" for _ in range(99)],
        **{f"numbers below {n}": [str(rng.randrange(n)) for _ in range(300)] for n in (99, 999, 9999, 10**7)},
        "prices": [f"{rng.uniform(0, 900):.2f}" for _ in range(300)],
        "one cell": [",".join(str(rng.randrange(999)) for _ in range(200))],
    }
    for name, words in made_up.items():
        text = " ".join(words)
        masked = sum(end - start for start, _, end in personal_data.find_spans([text])[0][1])
        assert masked < 0.05 * len(text), name
    contacts = "Phone: 555-123-4567 (555) 123-4567 (555) 987-6543\n0171 234 5678\n0171 234 5679"  # invented
    found = [contacts[a:b] for a, _, b in personal_data.find_spans([contacts])[0][1]]
    assert found == ["555-123-4567", "(555) 123-4567", "(555) 987-6543", "0171 234 5678", "0171 234 5679"]


def test_spelled_out_addresses_are_found_in_any_case():
    # Invented addresses.
    for address in ("anna at example dot com", "j.smith (at) example.org"):
        lower, upper = ([text[a:b] for a, _, b in personal_data.find_spans([text])[0][1]] for text in (f"Please write to {address}", f"PLEASE WRITE TO {address.upper()}"))
        assert lower == [address] and upper == [address.upper()]


def test_word_ids_equal_those_of_tokenizers(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = word_bpe.encode_texts(docs, path)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    want = {**dict(enumerate(TEXTS)), None: "no id"}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in want.items()}
    decoded = {r.doc_id: r.text for r in word_bpe.decode_ids(encoded, path).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in got.items()}
    digests = word_bpe.token_digests(docs, path).where("doc_id = 4").first()
    assert digests.n_tokens == len(got[4]) and digests.ids_sha256 == hashlib.sha256(" ".join(map(str, got[4])).encode()).hexdigest()
    assert word_bpe.token_digests(docs.limit(0), path).count() == 0


def test_word_ids_of_random_texts():
    """Made-up strings of letters, marks and signs of many scripts, special tokens and long runs."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, rng = Tokenizer.from_str(definition), random.Random(7)
    signs = [*"abcdehinorstABCDEé ü'’ßİ̀ \t\n\0 0123½٣!?.,-<|>中文かな각힣😀", "<|endoftext|>", "the", "'ll", "֋", " "]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x30000)])) for _ in range(30)) for _ in range(2000)]
    texts += ["a" * 3000, "".join(rng.choices("abcdefgh", k=20000)), "ab" * 20 + "!" * 50]
    found = word_bpe.WordEncoder(definition, entries=500).encode(texts)
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    plain = next(word_bpe.WordEncoder(definition, special_tokens=False).encode(["<|endoftext|>"])).tolist()
    library.encode_special_tokens = True
    assert plain == library.encode("<|endoftext|>", add_special_tokens=False).ids


ARTICLE = "<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav><article><h1>A title</h1><p>The first paragraph of this article is long enough.</p>{}<p>The last one.</p></article><footer>Ours</footer></body></html>"
FRAME = ["A title", "The first paragraph of this article is long enough.", "The last one."]


@pytest.mark.parametrize("hidden", ["<noscript><p>a</p></noscript>", "<select><option>a<option>b</select>", "<svg><text>a</text></svg>", "<template><div><p>a</p></div></template>", "<button><div>a</div></button>"])
def test_nothing_within_silent_elements_is_text(hidden):
    assert page_text.main_text(ARTICLE.format(hidden), page_text.trained_model()).split("\n") == FRAME


def test_linked_lists_of_the_article_stay():
    for items in (["One", "Two", "Three"], ["The first linked walk", "The second"], list("abcdefghij")):
        links = "".join(f"<li><a href='/{i}'>{i}</a></li>" for i in items)
        found = page_text.main_text(ARTICLE.format(f"<ul>{links}</ul>"), page_text.trained_model())
        assert found.split("\n") == [*FRAME[:2], *items, FRAME[2]]


def test_marginals_equal_sums_over_all_states():
    """A made-up tree of seven nodes: all its 128 states, weighed one by one."""
    rng = random.Random(6)
    model, parents = page_text.TreeModel(), [-1, 0, 0, 1, 1, 2, 4]
    model.pair = [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
    features = [[str(i)] for i in range(7)]
    model.weights = {str(i): rng.uniform(-2, 2) for i in range(7)}
    weight = [[0.0, 0.0] for _ in parents]
    for states in itertools.product((0, 1), repeat=7):
        own = sum(model.weights[str(i)] * s for i, s in enumerate(states))
        total = math.exp(own + sum(model.pair[states[parents[i]]][states[i]] for i in range(1, 7)))
        for i, s in enumerate(states):
            weight[i][s] += total
    assert model.marginals(parents, features)[0] == pytest.approx([math.log(w[1] / w[0]) for w in weight])


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (bits >> 63 << 64)


def test_fingerprints_equal_the_plain_version():
    rng = random.Random(9)
    texts = [t for t in TEXTS if len(t or "") < 1000] + [" ".join(rng.choices(["One", "two", "é", "Ünd", "x\x1cy"], k=rng.randrange(12))) for _ in range(200)]
    assert [simhash_dedup.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
