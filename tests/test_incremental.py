"""The stored ledger equals the batch ledger after any split of runs, including a stopped run."""

import os
import tempfile

import oracle
from pyspark.sql import functions as F

from chainlens.plans.incremental import LedgerStore, incremental_ledger_merge, landed_between
from chainlens.plans.ledger import latest_blocks_ledger, ledger_from_raw, restrict_to_blocks
from chainlens.plans import jobs
from chainlens.sources.landed import RawTables
from oracle import data_folder


def test_runs_and_restart_equal_batch_ledger(spark, data_root):
    folder = data_folder(data_root, "odd")
    raw = jobs.raw_tables(spark, folder)
    marks = raw.logs.agg(F.percentile_approx(F.unix_micros("landed_at"), [0.3, 0.6])).first()[0]
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledger-store-"), bucket_width=8)
    incremental_ledger_merge(store, raw, marks[0])
    # A run that stored its raw rows and stopped before committing: nothing is committed.
    last_id, last_mark = store.commits.last()
    batch = landed_between(raw, last_mark, marks[1])
    store.raw.append("raw_blocks", batch.blocks, "number", last_id + 1)
    assert store.commits.last() == (last_id, last_mark)
    # Started again, and two more runs; a final run with nothing new changes nothing.
    incremental_ledger_merge(store, raw, marks[1])
    incremental_ledger_merge(store, raw)
    incremental_ledger_merge(store, raw)
    assert oracle.rows_of_spark(store.ledger()) == oracle.rows_of_spark(ledger_from_raw(raw))


def test_latest_blocks_ignore_older_blocks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = jobs.raw_tables(spark, folder)
    top = raw.blocks.agg(F.max(F.conv(F.substring("number", 3, 20), 16, 10).cast("bigint"))).first()[0]
    # Drop receipts of every block below the range: the run must still succeed.
    cut = raw.receipts.where(F.conv(F.substring("blockNumber", 3, 20), 16, 10).cast("bigint") > top - 10)
    rows = latest_blocks_ledger(RawTables(raw.blocks, cut, raw.logs), 10)
    assert rows.agg(F.min("block_number")).first()[0] > top - 10
    full = ledger_from_raw(raw).where(F.col("block_number") > top - 10)
    assert oracle.rows_of_spark(rows) == oracle.rows_of_spark(full)


def test_adjacent_block_ranges_and_replaced_slices(spark, data_root):
    from chainlens.plans.ledger import block_range_ledger, read_block_range, write_block_range

    folder = data_folder(data_root, "odd")
    raw = jobs.raw_tables(spark, folder)
    numbers = sorted(r[0] for r in raw.blocks.select(F.conv(F.substring("number", 3, 20), 16, 10).cast("bigint")).distinct().collect())
    lo, hi = numbers[0], numbers[-1]
    mid = numbers[len(numbers) // 2]
    whole = oracle.rows_of_spark(block_range_ledger(raw, lo, hi))
    halves = block_range_ledger(raw, lo, mid).unionByName(block_range_ledger(raw, mid + 1, hi))
    assert oracle.rows_of_spark(halves) == whole == oracle.rows_of_spark(ledger_from_raw(raw))
    out = tempfile.mkdtemp(prefix="ranges-")
    write_block_range(block_range_ledger(raw, lo, mid), out, lo, mid)
    write_block_range(block_range_ledger(raw, mid + 1, hi), out, mid + 1, hi)
    # Writing a range again replaces exactly its slice.
    write_block_range(block_range_ledger(raw, lo, mid), out, lo, mid)
    # So does one that overlaps both, and a range that comes back empty leaves no old rows.
    write_block_range(block_range_ledger(raw, lo + 1, hi - 1), out, lo + 1, hi - 1)
    assert oracle.rows_of_spark(read_block_range(spark, out, lo, hi)) == whole
    nothing = write_block_range(block_range_ledger(raw, 1, 0), out, mid, hi)
    assert nothing.count() == 0
    assert oracle.rows_of_spark(read_block_range(spark, out, lo, hi)) == oracle.rows_of_spark(block_range_ledger(raw, lo, mid - 1))
    write_block_range(block_range_ledger(raw, 1, 0), out, lo, hi)
    assert read_block_range(spark, out, lo, hi).count() == 0


def test_range_and_landing_filters_reach_parquet(spark, data_root):
    raw = jobs.raw_tables(spark, data_folder(data_root, "odd"))
    ranged = restrict_to_blocks(raw, 23_500_000, 23_500_100).receipts
    landed = landed_between(raw, 0, 10**15).receipts
    assert "GreaterThanOrEqual(blockNumber" in ranged._jdf.queryExecution().toString()
    assert "LessThanOrEqual(landed_at" in landed._jdf.queryExecution().toString()
