"""Periods of activity equal the best of all divisions; ranks equal the solution of their equations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chainlens.config import TOKEN_CONTRACT, TRANSFER_TOPIC, ZERO_ADDRESS
from chainlens.operators.graph import weighted_rank
from chainlens.plans import jobs
from chainlens.plans.activity_shifts import cheapest_periods
from oracle import data_folder
from test_money_flows import landed_logs


def best_division(counts, penalty):
    """Every division of the spans, tried."""
    found = []
    for k in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), k):
            edges = [0, *cuts, len(counts)]
            sums = [sum(counts[a:b]) for a, b in zip(edges, edges[1:])]
            cost = sum(s * math.log((b - a) / s) for s, a, b in zip(sums, edges, edges[1:]) if s) + penalty * k
            found.append((round(cost, 7), k, edges[:-1], [(a, b - 1, s) for a, b, s in zip(edges, edges[1:], sums)]))
    return min(found)[3]


def test_periods_equal_the_best_division():
    rng = random.Random(1)
    for case in range(250):
        counts = [rng.choice([0, 0, 0, 1, 2, 9, 40]) for _ in range(rng.randrange(1, 10))]
        if any(counts):
            active = np.flatnonzero(counts)
            penalty = rng.choice([0.5, 2, 10])
            assert cheapest_periods(active, np.array(counts)[active], len(counts), penalty) == best_division(counts, penalty), counts


def token_moves(folder):
    logs = landed_logs(folder, "raw_logs", "raw_logs_backfill")
    return {at: log[2:] for at, log in logs.items() if log[:2] == (TOKEN_CONTRACT, TRANSFER_TOPIC) and log[4]}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_activity_shifts(spark, data_root, name):
    folder = data_folder(data_root, name)
    sent = defaultdict(Counter)
    for (block, _), (sender, _, _) in token_moves(folder).items():
        if sender != ZERO_ADDRESS:
            sent[sender][block // 7200] += 1
    spans = sorted(set().union(*sent.values()))
    want = set()
    for sender, counts in sent.items():
        active = np.array([i for i, s in enumerate(spans) if counts[s]])
        for a, b, n in cheapest_periods(active, np.array([counts[spans[i]] for i in active]), len(spans)):
            want.add((sender, spans[a], spans[b], n, n / (b - a + 1)))
    found = jobs.activity_shifts(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def exact_ranks(paid):
    """``paid``: (sender, receiver) -> amount.  The equations, solved."""
    nodes = sorted({a for pair in paid for a in pair})
    at, flow = {a: i for i, a in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for (a, b), amount in paid.items():
        flow[at[b], at[a]] += amount
    sent = flow.sum(axis=0)
    flow = np.where(sent > 0, flow / np.where(sent, sent, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))))


def test_ranks_of_small_graphs(spark):
    """Made-up graphs: a ring, a ring that a chain leads to, a star, and random payments."""
    rng = random.Random(2)
    ring = {(i, (i + 1) % 5): 1 for i in range(5)}
    led_to = ring | {(10, 11): 1, (11, 12): 1, (12, 0): 1}
    star, any_way = {(i, 0): 1 for i in range(1, 30)}, {(rng.randrange(60), rng.randrange(70)): rng.random() for _ in range(150)}
    for paid, tolerance in [(led_to, 0.3), (star, 0.0005), (any_way, 0.0005)]:
        sent = Counter()
        for (a, _), amount in paid.items():
            sent[a] += amount
        edges = spark.createDataFrame([(a, b, n / sent[a]) for (a, b), n in paid.items()], "src int, dst int, share double")
        found, want = {r.node: r.rank for r in weighted_rank(edges, tolerance=tolerance).collect()}, exact_ranks(paid)
        assert found.keys() == want.keys() and all(found[a] == pytest.approx(want[a], rel=tolerance) for a in want)
    assert weighted_rank(edges.limit(0)).count() == 0


def test_address_rank(spark, data_root):
    folder = data_folder(data_root, "sf0.01")
    paid = Counter()
    for sender, receiver, amount in token_moves(folder).values():
        if sender != receiver and ZERO_ADDRESS not in (sender, receiver):
            paid[sender, receiver] += amount
    want = exact_ranks(paid)
    found = {r.address: r.rank_value for r in jobs.address_rank(spark, folder).collect()}
    assert found.keys() == want.keys() and all(found[a] == pytest.approx(want[a], rel=0.001) for a in want)
