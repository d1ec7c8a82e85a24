"""Landing validation, lateness and coverage against brute-force counts."""

import datetime as dt
import os

import pandas as pd

from chainlens.plans import jobs
from chainlens.plans.quality import land_raw_tables, receipt_coverage_check, with_quarantine_reason
from chainlens.sources.landed import RawTables
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA
from oracle import data_folder

H = "0x" + "ab" * 32
A = "0x" + "cd" * 20


def _block(number, ts, landed, txs, miner=A, block_hash=H):
    return (number, block_hash, H, ts, miner, txs, landed)


def _tx(h=H, frm=A, to=A, value="0x1"):
    return (h, "0x1", "0x0", frm, to, value, "0x5208", "0x3b9aca00", "0x")


def _receipt(h, block, landed, frm=A, gas="0x5208"):
    return (h, block, H, "0x0", frm, A, gas, gas, "0x1", "0x1", None, landed)


def test_quarantine_rules_and_copies(spark):
    t0 = dt.datetime(2026, 10, 10, 0, 0, 0)
    t1 = t0 + dt.timedelta(hours=1)
    h2 = "0x" + "12" * 32
    # Made-up records: two copies of block 0x10, an upper-case copy of it, a truncated hash,
    # a NULL miner and a transaction with a non-hex value.
    blocks = spark.createDataFrame(
        [
            _block("0x10", "0x6ac98005", t1, [_tx()]),
            _block("0x10", "0x6ac98005", t0, [_tx()]),
            _block("0x010", "0x6ac98005", t0, [_tx()]),
            _block("0x11", "0x6ac98011", t0, [], block_hash="0x123"),
            _block("0x12", "0x6ac9801d", t0, [], miner=None),
            _block("0x13", "0x6ac98029", t0, [_tx(value="0xZZ")]),
            _block("0x14", "0x6ac98035", t0, [_tx(to=None)]),
        ],
        RAW_BLOCKS_SCHEMA,
    )
    receipts = spark.createDataFrame([_receipt(H, "0x10", t0), _receipt(H.upper().replace("0X", "0x"), "0x10", t1), _receipt(h2, "0xG", t0)], RAW_RECEIPTS_SCHEMA)
    logs = spark.createDataFrame([(A, [H, "0x12"], "0x", "0x10", H, H, "0x0", "0x0", t0)], RAW_LOGS_SCHEMA)
    landing = land_raw_tables(RawTables(blocks, receipts, logs))
    counts = {r.table_name: r for r in landing.counts.collect()}
    assert tuple(counts["raw_blocks"])[1:] == (7, 3, 2, 2)
    assert tuple(counts["raw_receipts"])[1:] == (3, 1, 1, 1)
    assert tuple(counts["raw_logs"])[1:] == (1, 1, 0, 0)
    kept = {r.number: r.landed_at for r in landing.clean["raw_blocks"].collect()}
    assert len(kept) == 2 and "0x14" in kept and all(v == t0 for v in kept.values())
    reasons = {r.number: r.quarantine_reason for r in with_quarantine_reason(blocks, "raw_blocks").collect()}
    assert reasons["0x11"] == "hash is not a hash"
    assert reasons["0x12"] == "miner is null"
    assert reasons["0x13"] == "transaction value is not a quantity"
    assert reasons["0x14"] == ""


def test_landing_counts_match_pandas(spark, data_root):
    folder = data_folder(data_root, "odd")
    got = {r.table_name: tuple(r)[1:] for r in jobs.land_raw_tables(spark, folder).collect()}
    for name, keys in {"raw_blocks": ["number"], "raw_receipts": ["transactionHash"], "raw_logs": ["blockNumber", "logIndex"]}.items():
        pdf = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
        norm = pdf[keys].apply(lambda c: c.str.lower().str[2:].str.lstrip("0"))
        distinct = len(norm.drop_duplicates())
        assert got[name][0] == len(pdf)
        assert got[name][0] == got[name][1] + got[name][2] + got[name][3]
        if got[name][1] == 0:
            assert got[name][3] == distinct


def test_late_arrivals_match_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.table_name: tuple(r)[1:] for r in jobs.late_arrivals(spark, folder).collect()}
    blocks = pd.read_parquet(os.path.join(folder, "raw_blocks.parquet"))
    block_ts = {int(n, 16): int(t, 16) for n, t in zip(blocks["number"], blocks["timestamp"])}

    def stats(pdf, keys, number_col):
        pdf = pdf.assign(_n=pdf[number_col].map(lambda x: int(x, 16)))
        first = pdf.groupby(keys)["landed_at"].min().reset_index().merge(pdf[keys + ["_n"]].drop_duplicates(keys), on=keys)
        first = first[first["_n"].isin(block_ts)]
        delay = first["landed_at"].map(lambda x: x.timestamp()) - first["_n"].map(block_ts)
        return (len(first), int((delay > 3600).sum()), int(delay.max() // 1))

    assert got["raw_blocks"] == stats(blocks, ["number"], "number")
    assert got["raw_receipts"] == stats(pd.read_parquet(os.path.join(folder, "raw_receipts.parquet")), ["transactionHash"], "blockNumber")
    assert got["raw_logs"] == stats(pd.read_parquet(os.path.join(folder, "raw_logs.parquet")), ["blockNumber", "logIndex"], "blockNumber")


def test_receipt_coverage_counts_gaps_and_mismatches(spark):
    t0 = dt.datetime(2026, 10, 10)
    other, third = "0x" + "34" * 32, "0x" + "56" * 32
    blocks = spark.createDataFrame([_block("0x10", "0x6ac98005", t0, [_tx(), _tx(h=other)])], RAW_BLOCKS_SCHEMA)
    receipts = spark.createDataFrame(
        [_receipt(H, "0x11", t0), _receipt(third, "0x10", t0), _receipt(third, "0x10", t0)], RAW_RECEIPTS_SCHEMA
    )
    row = receipt_coverage_check(blocks, receipts).first()
    assert tuple(row) == (1, 1, 1)


def test_unmatched_transfers_is_zero_on_complete_data(spark, data_root):
    assert jobs.unmatched_transfers(spark, os.path.join(data_root, "sf0.01")).first()[0] == 0


def test_nested_values_with_separators_or_nulls_are_quarantined(spark):
    t0 = dt.datetime(2026, 10, 10)
    # Made-up malformed transactions: a value hiding a second quantity behind "|", a NULL hash,
    # and a valid block with an empty list.
    blocks = spark.createDataFrame(
        [
            _block("0x20", "0x6ac98005", t0, [_tx(value="0x1|0x2")]),
            _block("0x21", "0x6ac98005", t0, [_tx(), _tx(h=None)]),
            _block("0x22", "0x6ac98005", t0, []),
        ],
        RAW_BLOCKS_SCHEMA,
    )
    reasons = {r.number: r.quarantine_reason for r in with_quarantine_reason(blocks, "raw_blocks").collect()}
    assert reasons == {"0x20": "transaction value is not a quantity", "0x21": "transaction hash is not a hash", "0x22": ""}
