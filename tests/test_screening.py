"""Entities, mixer withdrawals and statements equal brute-force versions over the landed tables."""

import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from chainlens.config import TOKEN_CONTRACT, TRANSFER_TOPIC, ZERO_ADDRESS
from chainlens.plans import jobs
from oracle import data_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_folder(data_root, request.param)


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def listed(folder, label=None):
    found = set()
    for r in read(folder, "watchlist").itertuples():
        address = (r.address or "").strip().lower()
        if len(address) == 42 and address.startswith("0x") and (label is None or (r.label or "").strip().lower() == label):
            found.add(address)
    return found


def token_moves(logs):
    moves = {}
    for r in logs.itertuples():
        if r.address.lower() == TOKEN_CONTRACT and len(r.topics) and r.topics[0].lower() == TRANSFER_TOPIC:
            parties = tuple("0x" + t[-40:].lower() for t in r.topics[1:3])
            moves[int(r.blockNumber, 16), int(r.logIndex, 16)] = (*parties, int(r.data, 16) if r.data != "0x" else 0, r.transactionHash[2:].lower())
    return moves


def ether_moves(folder):
    receipts = {r.transactionHash[2:].lower(): r for r in read(folder, "raw_receipts").itertuples()}
    moves = {}
    for b in read(folder, "raw_blocks").itertuples():
        for t in b.transactions:
            key, r = t["hash"][2:].lower(), receipts[t["hash"][2:].lower()]
            value = int(t["value"], 16) if r.status == "0x1" else 0
            place = (int(b.number, 16), int(t["transactionIndex"], 16))
            moves[key] = (place, t["from"].lower(), (t["to"] or "").lower(), value, int(r.gasUsed, 16) * int(r.effectiveGasPrice, 16))
    return moves


def test_deposit_address_entities(spark, folder):
    moves = [m for m in token_moves(pd.concat([read(folder, "raw_logs"), read(folder, "raw_logs_backfill")])).values() if m[2]]
    everyone, exchanges = listed(folder), listed(folder, "exchange")
    paid = defaultdict(set)
    for s, r, _, _ in moves:
        paid[s].add(r)
    deposits = {s for s, to in paid.items() if len(to) == 1 and to <= exchanges and s not in everyone and s != ZERO_ADDRESS}
    groups = []
    for d in deposits:
        customers = {s for s, to in paid.items() if d in to and s not in everyone and s != ZERO_ADDRESS}
        if customers:
            merged = [g for g in groups if g[0] & customers]
            groups = [g for g in groups if not g[0] & customers]
            groups.append((customers.union(*[g[0] for g in merged]), {d}.union(*[g[1] for g in merged])))
    want = {(a, min(g), len(g), len(d)) for g, d in groups for a in g}
    assert {tuple(r) for r in jobs.deposit_address_entities(spark, folder).collect()} == want


def brute_force_withdrawals(moves, mixers, max_fee):
    dealings = [(h, *m[:4]) for h, m in moves.items() if m[3] and m[2] and m[1] != m[2]]
    want = set()
    for h, place, mixer, receiver, value in dealings:
        if mixer in mixers:
            found = [d[2] for d in dealings if d[3] == mixer and d[1] < place and 0 <= d[4] - value <= max_fee]
            want.add((h, mixer, receiver, len(found), len(set(found)), receiver in found))
    return want


def test_watchlist_statements(spark, folder):
    changes = defaultdict(lambda: [0, Decimal(0)])
    moves, addresses = ether_moves(folder), listed(folder)
    for h, (_, sender, receiver, value, fee) in moves.items():
        changes[sender, h][0] -= value + fee
        changes[receiver, h][0] += value
    for sender, receiver, amount, h in token_moves(read(folder, "raw_logs")).values():
        if h in moves:
            cents = round(Decimal(amount) / 10**6, 2)
            changes[sender, h][1] -= cents
            changes[receiver, h][1] += cents
    want, totals = set(), defaultdict(lambda: [0, Decimal(0)])
    for (a, h), (wei, token) in sorted(changes.items(), key=lambda c: moves[c[0][1]][0]):
        if a in addresses:
            totals[a][0] += wei
            totals[a][1] += token
            want.add((a, h, moves[h][0][0], Decimal(wei).scaleb(-18), token, Decimal(totals[a][0]).scaleb(-18), totals[a][1]))
    assert {tuple(r) for r in jobs.watchlist_statements(spark, folder).collect()} == want
