"""Approvals behind transfers and first-in-first-out money equal plain loops over the landed logs."""

import os
import random
from collections import defaultdict, deque
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.config import APPROVAL_TOPIC, TOKEN_CONTRACT, TRANSFER_TOPIC, ZERO_ADDRESS
from chainlens.operators import ordered
from chainlens.plans import jobs, money_flows
from oracle import data_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_folder(data_root, request.param)


def landed_logs(folder, *names):
    """(block, log index) -> contract, event, parties and amount of each log with three topics and one word of data."""
    found = {}
    for name in names:
        for r in pd.read_parquet(os.path.join(folder, f"{name}.parquet")).itertuples():
            if len(r.topics) == 3 and len(r.data) == 66:
                parties = ["0x" + t[-40:].lower() for t in r.topics[1:]]
                found[int(r.blockNumber, 16), int(r.logIndex, 16)] = (r.address.lower(), r.topics[0].lower(), *parties, int(r.data, 16))
    return dict(sorted(found.items()))


def first_in_first_out(moves, listed):
    """``moves``: place -> sender, receiver, amount, in order."""
    queues, want = defaultdict(deque), set()
    for at, (sender, receiver, amount) in moves.items():
        if sender == receiver or not amount:
            continue
        rest, queue = amount, queues[sender]
        while rest and queue and sender != ZERO_ADDRESS:
            source, payer, unspent = queue.popleft()
            used = min(rest, unspent)
            want.add((*at, *source, sender, payer, Decimal(used).scaleb(-6), payer in listed))
            rest -= used
            if unspent > used:
                queue.appendleft((source, payer, unspent - used))
        queues[receiver].append((at, sender, amount))
    return want


def test_allowance_at_transfer(spark, folder):
    given, want = {}, set()
    for at, (contract, event, owner, other, amount) in landed_logs(folder, "raw_logs").items():
        if event == APPROVAL_TOPIC:
            given[contract, owner] = (other, str(amount), *at)
        elif event == TRANSFER_TOPIC:
            want.add((*at, contract, owner, other, str(amount), *given.get((contract, owner), [None] * 4)))
    found = jobs.allowance_at_transfer(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r.spender_address for r in found)


def test_tainted_flows(spark, folder):
    listed = {a.strip().lower() for a in pd.read_parquet(os.path.join(folder, "watchlist.parquet")).address if a}
    logs = landed_logs(folder, "raw_logs", "raw_logs_backfill")
    moves = {at: log[2:] for at, log in logs.items() if log[:2] == (TOKEN_CONTRACT, TRANSFER_TOPIC)}
    want = first_in_first_out(moves, listed)
    found = jobs.tainted_flows(spark, folder).collect()
    assert len(found) == len(want) > 0 and {tuple(r) for r in found} == want


def test_money_of_busy_addresses(spark):
    """Made-up payments among a few addresses, many of them beyond what was received, over several block buckets."""
    rng = random.Random(3)
    people = [ZERO_ADDRESS, *("0x" + c * 40 for c in "abcd")]
    moves = {(i * 97, i % 3): (*rng.choices(people, weights=[1, 9, 3, 3, 3], k=2), rng.choice([0, 1, 5, 10**6, 10**20])) for i in range(1500)}
    rows = [(at, s, r, Decimal(n), n > 0) for at, (s, r, n) in moves.items()]
    schema = "at struct<block_number:long,log_index:long>, sender string, receiver string, amount decimal(38,0), paid boolean"
    watchlist = spark.createDataFrame([(people[2],)], "address string")
    found = money_flows.tainted_flows(spark.createDataFrame(rows, schema), watchlist).collect()
    want = first_in_first_out(moves, {people[2]})
    assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_of_a_hot_key(spark, inclusive):
    """Most rows have one key, which is cut into several ranges."""
    rng = random.Random(5)
    events = {(rng.choice("aaaab"), rng.randrange(5000)): i for i in range(900)}
    rows = {(rng.choice("aaaabc"), rng.randrange(5000)) for _ in range(3000)}
    spread = spark.createDataFrame([(k, t, "own") for k, t in rows], "k string, t long, latest_name string")
    seen = spark.createDataFrame([(k, t, i) for (k, t), i in events.items()], "k string, t long, i int")
    found = ordered.as_of_join(spread, seen, ["k"], ["t"], inclusive)

    def latest(k, t):
        before = [(at, i) for (key, at), i in events.items() if key == k and (at < t or inclusive and at == t)]
        return max(before)[1] if before else None

    assert {(r.k, r.t, r.latest and r.latest.i) for r in found.collect()} == {(k, t, latest(k, t)) for k, t in rows}
    assert ordered.as_of_join(spread.where(F.lit(False)), seen, ["k"], ["t"]).count() == 0
