"""Approximate reports stay within their stated error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from chainlens.plans import jobs
from chainlens.plans.approx_reports import active_addresses
from oracle import data_folder


def test_gas_fee_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fees = sorted(r[0] for r in jobs.transactions(spark, folder).select("gas_fee").collect())
    n = len(fees)
    for row in jobs.gas_fee_quantiles_approx(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(fees) if v == row.gas_fee_eth]
        assert ranks and min(abs(r - row.quantile * n) for r in ranks) <= 0.01 * n


def test_distinct_addresses_within_five_percent(spark, data_root):
    folder = data_folder(data_root, "odd")
    exact_df = active_addresses(jobs.transactions(spark, folder), jobs.token_transfers(spark, folder))
    exact = exact_df.select("address").distinct().count()
    est = jobs.distinct_addresses_approx(spark, folder).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    daily_exact = {r.day: r.n for r in exact_df.groupBy("day").agg(F.count_distinct("address").alias("n")).collect()}
    daily = {r.day: r.n_addresses for r in jobs.daily_active_addresses_approx(spark, folder).collect()}
    assert set(daily) == set(daily_exact)
    assert all(abs(daily[d] - daily_exact[d]) <= 0.05 * daily_exact[d] for d in daily)


def test_frequent_senders_approx_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ledger = jobs.ledger(spark, folder)
    n = ledger.count()
    exact = {r[0]: r[1] for r in ledger.groupBy(F.lower("tx_from_address")).count().collect()}
    got = {r.tx_from_address: r.n_transactions for r in jobs.frequent_senders_approx(spark, folder).collect()}
    assert len(got) <= 10
    assert all(abs(c - exact[a]) <= 0.001 * n for a, c in got.items())
    kth = sorted(exact.values(), reverse=True)[9]
    assert all(a in got for a, c in exact.items() if c > kth + 0.002 * n)
