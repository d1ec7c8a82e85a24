"""The prefix trie and hard negatives, against brute force on small rows that the tests make up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import hard_negatives, prefix_trie


def brute_force_trie(said):
    """Every prefix of every conversation, listed."""
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])

    def below(node):
        return [node, *(n for child in children[node] for n in below(child))]

    def ends(node):
        return ",".join(str(c) for c in sorted(members[node]) if said[c] == node)

    return {
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
            sum(not children[b] for b in below(n)),
            sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below(n) if b),
            hashlib.sha256(ends(n).encode()).hexdigest(),
        )
        for n in list(members)
    }


SCHEMA = "conv_id long, turn long, role string, text string, depth string, name int"


def test_prefixes_equal_brute_force(spark, monkeypatch):
    """Made-up turns: few words, so that many conversations open alike, and conversations of several blocks."""
    monkeypatch.setattr(prefix_trie, "IDS_PER_TEXT", 3)
    rng = random.Random(4)
    said = {c: tuple((rng.choice(["user", ""]), rng.choice(["a", "a b"])) for _ in range(rng.randrange(6))) for c in range(-5, 40)}
    long = tuple(("user", f"word {i % 3}") for i in range(27))
    said |= {100 + i: long[:n] for i, n in enumerate([27, 27, 20, 16, 15, 8, 7])} | {200: long[:20] + (("", "other"),), 201: ()}
    rows = [(c, t if t else None, r or None, x, "clash", 1) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", None, None)], SCHEMA)
    found = prefix_trie.prefix_report(turns, spark.createDataFrame([(c,) for c in [*said, None]], "conv_id long")).collect()
    want = brute_force_trie(said)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_prefixes_of_odd_turns(spark):
    # Made-up turns: repeated rows, equal turn numbers, null and empty texts.
    rows = [(1, 1, "user", "x y"), (1, 1, "user", "x y"), (2, 1, "user", "x y"), (2, 2, "user", "x y"), (3, None, None, None), (4, 0, "", ""), (5, 7, "b", "1"), (5, 7, "a", "2"), (6, 7, "a", "2"), (6, 7, "b", "1")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_report(turns).collect()}
    assert {k: r.n_convs for k, r in found.items()} == {(1, 0): 6, (1, 1): 2, (1, 2): 2, (3, 1): 2, (5, 1): 2, (5, 2): 2}
    assert found[1, 0].saved_tokens == 2 + 2 + 0 + 1 + 1 and found[1, 0].n_leaves == found[1, 0].n_children == 3
    assert prefix_trie.prefix_report(turns.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [1, 2, 300, 2**20, 2**29])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    for a, r, d in [(5, 13, 9), (1, 1, 1), (3, 0, 4), (0, 3, 4), (4, 6, 0)]:
        left, right = (rng.integers(-largest, largest, (n, d)) for n in (a, r))
        assert (hard_negatives.packed_scores(left, right) == left @ right.T).all()
    assert (hard_negatives.packed_scores(-np.ones((2, 3), int), np.ones((4, 3), int)) == -3).all()


def brute_force_negatives(rows, anchors):
    found = set()
    for a in anchors:
        scores = sorted((-int(rows[a][0] @ v), i, label) for i, (v, label) in rows.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == rows[a][1]][:5]:
            fitting = [(n, i) for n, i, label in scores if label != rows[a][1] and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "SCORES", 500)
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(300, 6)) + 0.4, 1)
    vectors[40:140] = vectors[40]  # many ties
    labels = rng.integers(0, 4, 300)
    rows = {i: (np.floor(256 * v).astype(int), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))}
    table = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(None, [1.0] * 6, 1), (900, None, 1), (901, [1.0] * 6, None), (902, [None] + [1.0] * 5, 1), (903, [float("nan")] * 6, 1), (904, [float("-inf")] * 6, 1)]
    short = {910: (np.array([256, 0, 0, 0, 0, 0]), 9), 920: (np.zeros(6, int), 9)}
    table += [*odd, *table[:50], (910, [1.0], 9), (920, [], 9)]
    df = spark.createDataFrame([(*r, 5, "clash") for r in table], "vec_id long, embedding array<double>, label int, id int, rank string")
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = brute_force_negatives(rows | short, [i for i in rows | short if i % 10 == 0])
    assert len(found) == len(want) > 500 and {tuple(r) for r in found} == want
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
