"""Approximate reports: quantiles and distinct counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.config import DEFAULT_K, LOCAL_TIMEZONE
from chainlens.functions.timecols import epoch_to_local
from chainlens.operators.sketches import approx_distinct, approx_quantiles
from chainlens.operators.topk import top_k_counts


def gas_fee_quantiles_approx(transactions: DataFrame, quantiles=(0.5, 0.9, 0.99), rank_error: float = 0.001) -> DataFrame:
    return approx_quantiles(transactions, "gas_fee", list(quantiles), "gas_fee_eth", rank_error)


def active_addresses(transactions: DataFrame, transfers: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """(address, day) for every party of a transaction or token transfer, lower case."""
    parts = [
        transactions.select(F.lower("from_address").alias("address"), "timestamp"),
        transactions.where(F.col("to_address").isNotNull()).select(F.lower("to_address").alias("address"), "timestamp"),
        transfers.select(F.lower("from_address").alias("address"), "timestamp"),
        transfers.select(F.lower("to_address").alias("address"), "timestamp"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("address").isNotNull()).select("address", F.to_date(epoch_to_local("timestamp", tz)).alias("day"))


def distinct_addresses_approx(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    return approx_distinct(active_addresses(transactions, transfers), "address", "n_addresses")


def daily_active_addresses_approx(transactions: DataFrame, transfers: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    return approx_distinct(active_addresses(transactions, transfers, tz), "address", "n_addresses", group=["day"])


def frequent_senders_approx(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Heaviest senders by ledger rows.

    Counts come from one hash aggregation with map-side partial counts (one
    pass over the ledger, exact), followed by a bounded top-k; exact counts
    satisfy any error bound.
    """
    return top_k_counts(ledger.select(F.lower("tx_from_address").alias("tx_from_address")), "tx_from_address", k)


def _frequent_senders_sql() -> str:
    from chainlens.plans.ledger import LEDGER_SQL

    return LEDGER_SQL + """
SELECT lower(tx_from_address) AS tx_from_address, count(*) AS n_transactions FROM ledger GROUP BY 1
ORDER BY n_transactions DESC, tx_from_address ASC NULLS LAST LIMIT 10"""


# DuckDB statement of the exact top-k that frequent_senders_approx returns.
FREQUENT_SENDERS_APPROX_SQL = _frequent_senders_sql()
