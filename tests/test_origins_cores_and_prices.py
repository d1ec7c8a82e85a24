"""Cores of partners, origins of wallets and token prices equal plain loops over the landed tables."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from chainlens.config import TOKEN_CONTRACT, TRANSFER_TOPIC, ZERO_ADDRESS
from chainlens.operators.graph import core_groups, topmost_ancestor
from chainlens.plans import jobs, token_prices
from oracle import data_folder
from test_money_flows import landed_logs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_folder(data_root, request.param)


def peeled(pairs):
    """(node, core, smallest node of its group, size of the group), by removing nodes of too few partners."""
    partners = defaultdict(set)
    for a, b in pairs:
        if a != b:
            partners[a].add(b)
            partners[b].add(a)
    core, left, k = {}, {a: set(others) for a, others in partners.items()}, 0
    while left:
        k += 1
        while weak := [a for a, others in left.items() if len(others) < k]:
            for a in weak:
                core[a] = k - 1
                for b in left.pop(a):
                    left.get(b, set()).discard(a)
    want = set()
    for a in partners:
        seen, queue = {a}, [a]
        while queue:
            for b in partners[queue.pop()] - seen:
                if core[b] >= core[a]:
                    seen.add(b)
                    queue.append(b)
        want.add((a, core[a], min(seen), len(seen)))
    return want


def transactions(folder):
    """hash -> (block, index), sender, receiver, wei and local day of each landed transaction."""
    found = {}
    for r in pd.read_parquet(os.path.join(folder, "raw_blocks.parquet")).itertuples():
        day = dt.datetime.fromtimestamp(int(r.timestamp, 16), ZoneInfo("Europe/Madrid")).date()
        for t in r.transactions:
            found[t["hash"].lower()] = ((int(r.number, 16), int(t["transactionIndex"], 16)), t["from"].lower(), (t["to"] or "").lower(), int(t["value"], 16), day)
    return found


def test_groups_of_small_graphs(spark):
    """Made-up graphs: two dense groups joined by a chain, and random edges."""
    rng = random.Random(4)
    dense = [(a, b) for a in range(6) for b in range(a)] + [(a, b) for a in range(20, 25) for b in range(20, a)]
    chained = dense + [(i, i + 1) for i in range(5, 20)] + [(3, 3), (30, 31)]
    for pairs in chained, [(rng.randrange(40), int(rng.random() ** 3 * 60)) for _ in range(160)]:
        groups = core_groups(spark.createDataFrame(pairs, "src long, dst long"))
        assert "Join" not in groups._jdf.queryExecution().executedPlan().toString()  # nothing of any level is left to compute
        found = groups.collect()
        want = peeled(pairs)
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert core_groups(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_flow_cores(spark, folder):
    logs = landed_logs(folder, "raw_logs", "raw_logs_backfill").values()
    pairs = {(a, b) for contract, event, a, b, n in logs if (contract, event) == (TOKEN_CONTRACT, TRANSFER_TOPIC) and n and ZERO_ADDRESS not in (a, b)}
    found = jobs.flow_cores(spark, folder).collect()
    assert len(found) == len({r.address for r in found}) and {tuple(r) for r in found} == peeled(pairs)


def test_topmost_ancestor_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i - 1 if i else None, f"v{i}") for i in range(100)] + [(200, None, "alone")], "node int, parent int, value string")
    assert {tuple(r) for r in topmost_ancestor(path).collect()} == {(i, "v0", i) for i in range(100)} | {(200, "alone", 0)}


def test_wallet_origins(spark, folder):
    status = {r.transactionHash.lower(): int(r.status, 16) for r in pd.read_parquet(os.path.join(folder, "raw_receipts.parquet")).itertuples()}
    first = {}
    for at, a, b, value, _, h in sorted((*t, h) for h, t in transactions(folder).items()):
        if b and a != b and value and status[h] == 1:
            first.setdefault(b, (at, a))
    want = set()
    for address, (at, funder) in first.items():
        steps, now, origin = 1, at, funder
        while origin in first and first[origin][0] < now:
            now, origin = first[origin]
            steps += 1
        want.add((address, funder, at[0], origin, steps))
    found = jobs.wallet_origins(spark, folder).collect()
    assert len(found) == len(want) > 0 and {tuple(r) for r in found} == want


def plain_trades(moves, known):
    """hash -> contract, price, currency amount.  ``moves``: hash -> (contract, sender, receiver, amount) of its transfers."""
    found = {}
    for h, transfers in moves.items():
        trader = known[h][1]
        paid = [t for t in transfers if t[1] == trader != t[2]]
        got = [t for t in transfers if t[2] == trader != t[1]]
        if len(paid) == len(got) == 1 and paid[0][2] == got[0][1] and paid[0][3] and got[0][3]:
            money, token = sorted((paid[0], got[0]), key=lambda t: t[0] != TOKEN_CONTRACT)
            if money[0] == TOKEN_CONTRACT != token[0]:
                found[h] = token[0], float(money[3]) / 1e6 / float(token[3]), money[3]
    return found


def test_prices_and_values(spark, folder):
    known, moves, hashes = transactions(folder), defaultdict(list), {}
    for r in pd.read_parquet(os.path.join(folder, "raw_logs.parquet")).itertuples():
        hashes[int(r.blockNumber, 16), int(r.logIndex, 16)] = r.transactionHash.lower()
    for at, (contract, event, a, b, n) in landed_logs(folder, "raw_logs").items():
        if event == TRANSFER_TOPIC:
            moves[hashes[at]].append((contract, a, b, n))
    traded = plain_trades(moves, known)

    days = defaultdict(list)
    for h in sorted(traded, key=lambda h: known[h][0]):
        days[traded[h][0], known[h][4]].append(traded[h][1:])
    want = {
        (*key, len(ts), ts[0][0], max(p for p, _ in ts), min(p for p, _ in ts), ts[-1][0], Decimal(sum(n for _, n in ts)).scaleb(-6)) for key, ts in days.items()
    }
    found = jobs.token_price_candles(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want

    last, counts, priced, values = {TOKEN_CONTRACT: 1e-6}, Counter(), Counter(), {}
    for h in sorted(moves, key=lambda h: known[h][0]):
        if h in traded:
            last[traded[h][0]] = traded[h][1]
        for contract, _, _, n in moves[h]:
            key = contract, known[h][4]
            counts[key] += 1
            if contract in last:
                priced[key] += 1
                values[key] = values.get(key, 0.0) + n * last[contract]
    found = {(r.contract, r.day): r for r in jobs.token_value_per_day(spark, folder).collect()}
    assert found.keys() == counts.keys()
    for key, r in found.items():
        assert (r.n_transfers, r.n_priced) == (counts[key], priced[key])
        assert r.value_usdt == (pytest.approx(values[key], rel=1e-9) if key in values else None)


def test_what_counts_as_a_trade(spark):
    """Made-up transfers: a purchase and a sale, and five transactions that are no trades."""
    me, pool, other, coin = "0xme", "0xpool", "0xother", "0xcoin"
    usd = TOKEN_CONTRACT
    cases = {
        "buys": [(usd, me, pool, 3_000_000), (coin, pool, me, 2), (coin, me, me, 9), (coin, pool, other, 5)],
        "sells": [(coin, me, pool, 4), (usd, pool, me, 2_000_000)],
        "other payer": [(usd, me, pool, 1), (coin, other, me, 2)],
        "pays twice": [(usd, me, pool, 1), (usd, me, pool, 1), (coin, pool, me, 2)],
        "no money": [("0xcent", me, pool, 1), (coin, pool, me, 2)],
        "only money": [(usd, me, pool, 1), (usd, pool, me, 2)],
        "nothing": [(usd, me, pool, 0), (coin, pool, me, 2)],
    }
    rows = [
        (h, c, a, b, str(n), Decimal(n), me, i, 0, dt.date(2026, 1, 1)) for i, (h, ts) in enumerate(cases.items()) for c, a, b, n in ts
    ]
    schema = "transaction_hash string, contract string, from_address string, to_address string, amount_text string, raw_amount decimal(38,0), trader string, block_number long, transaction_index long, day date"
    found = token_prices.trades(spark.createDataFrame(rows, schema)).collect()
    assert {(r.block_number, r.contract, r.price) for r in found} == {(0, coin, 1.5), (1, coin, 0.5)}
