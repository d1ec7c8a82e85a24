"""A transaction without receipt or a transfer without block fails the run; holding them back does not."""

import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chainlens.functions.addresses import clean_watchlist
from chainlens.plans import jobs
from chainlens.plans.ledger import ledger_from_raw
from chainlens.plans.ledger_reports import gas_fee_comparison, total_transactions
from chainlens.plans.suite import report_rows
from chainlens.plans.transfers import build_token_transfers
from chainlens.sources.landed import RawTables
from chainlens.sources.rpc import answered


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return jobs.raw_tables(spark, os.path.join(data_root, "sf0.01"))


def test_missing_block_fails(spark, raw):
    token_block = build_token_transfers(raw.logs, raw.blocks).select("block_number").first()[0]
    blocks = raw.blocks.where(F.conv(F.substring("number", 3, 20), 16, 10).cast("bigint") != token_block)
    with pytest.raises(Exception, match="block that has not landed"):
        build_token_transfers(raw.logs, blocks).collect()
    with pytest.raises(Exception, match="block that has not landed"):
        build_token_transfers(raw.logs, blocks).count()
    with pytest.raises(Exception, match="block that has not landed"):
        ledger_from_raw(RawTables(blocks, raw.receipts, raw.logs)).collect()
    held = build_token_transfers(raw.logs, blocks, missing_block="hold")
    assert held.where(F.col("block_number") == token_block).count() == 0


def test_equal_fees_do_not_deviate(spark):
    rows = spark.createDataFrame([(0.001234567891, None)] * 11, "tx_gas_fee_eth double, log_value_usdt double")
    general, token = sorted(gas_fee_comparison(rows).collect())
    assert general.stddev_gas_fee == pytest.approx(0, abs=1e-18)
    assert (token.table, token.min_gas_fee, token.stddev_gas_fee) == ("tether_transactions", None, None)


def test_watchlist_entries_lose_any_white_space_around_them(spark):
    address = "0x" + "ab" * 20
    listed = spark.createDataFrame([("\t" + address.upper().replace("X", "x") + "\n",), (address[:-1],)], "address string")
    assert [r.address for r in clean_watchlist(listed).collect()] == [address]


def test_a_null_answer_of_the_node_fails_the_read():
    with pytest.raises(LookupError):
        answered(SimpleNamespace(call=lambda method, params: None), "eth_getLogs", [], 1, 0.0)


def test_a_query_needs_only_its_own_tables(spark, data_root, tmp_path):
    os.symlink(os.path.join(data_root, "sf0.001", "raw_blocks.parquet"), tmp_path / "raw_blocks.parquet")
    assert jobs.busiest_blocks(spark, str(tmp_path)).count() > 0


def test_report_suite_holds_the_rows_of_each_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.report_suite(spark, folder).collect()
    assert {"gas_fee_comparison", "slow_blocks", "token_top_by_value"} <= {r.report for r in rows}
    for name in ("total_transactions", "top_by_value", "block_intervals", "frequent_senders", "watchlist_senders", "token_burn_count"):
        alone = report_rows({name: getattr(jobs, name)(spark, folder)}).collect()
        assert sorted(r.row for r in rows if r.report == name) == sorted(r.row for r in alone)
