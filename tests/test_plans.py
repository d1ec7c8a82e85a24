"""Plan shape: no Python UDFs anywhere, bounded top-k, and skew-safe per-group limits."""

import os

import pytest

from chainlens.plans import jobs

UDF_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
TOP_K = ["top_by_value", "top_by_gas_fee", "duplicated_hashes", "activity_peaks", "frequent_senders", "frequent_receivers",
         "token_top_by_value", "token_activity_peaks", "token_frequent_senders", "token_frequent_receivers", "top_fee_payers",
         "gas_guzzlers", "sender_fan_out", "top_token_senders_by_amount", "busiest_blocks"]
BATCH = TOP_K + ["ledger", "tledger", "transactions", "token_transfers", "block_intervals", "hourly_activity", "token_net_flows",
                 "address_activity", "block_summary", "missing_block_ranges", "rolling_gas_price", "land_raw_tables",
                 "late_arrivals", "all_token_transfers", "daily_top_transfers", "largest_transfer_per_sender"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udf(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in UDF_NODES), plan


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_bounded(spark, folder, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize("name", ["daily_top_transfers", "largest_transfer_per_sender"])
def test_per_group_top_k_limits_before_the_shuffle(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
