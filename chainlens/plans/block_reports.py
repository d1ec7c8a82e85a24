"""Block-level analytics from landed block headers and per-block aggregates.

Gaps between consecutive blocks come from an equi-join of each header with
the header of number - 1, which parallelises fully; gaps over missing numbers
use the bucketed ordered lag.  Per-block statistics are grouped by block
number, whose groups are bounded by the block gas limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.config import DEFAULT_K, LOCAL_TIMEZONE, SLOW_BLOCK_SECONDS
from chainlens.functions.exact import EXACT, exact_sum, sql_exact, sql_exact_sum, to_double
from chainlens.functions.timecols import epoch_to_local
from chainlens.operators.sequence import global_lag, rolling_mean_rows
from chainlens.operators.topk import top_k_rows
from chainlens.plans.transactions import TRANSACTIONS_SQL, block_headers
from chainlens.plans.transfers import TOKEN_TRANSFERS_SQL

INTERVAL_COLUMNS = ["block_number", "timestamp", "unix_timestamp", "unix_prev_timestamp", "time_diff_in_seconds"]


def block_summary(blocks: DataFrame, tx: DataFrame, transfers: DataFrame) -> DataFrame:
    headers = block_headers(blocks).select("block_number", F.col("timestamp").alias("unix_timestamp"))
    per_tx = tx.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("gas_used").alias("gas_used_total"),
        exact_sum(F.col("gas_fee")).alias("fees_total_eth"),
        F.max("gas_price").alias("max_gas_price_eth"),
    )
    per_transfer = transfers.groupBy("block_number").agg(F.count(F.lit(1)).alias("n_transfers"))
    out = headers.join(per_tx, "block_number", "left").join(per_transfer, "block_number", "left")
    return out.select(
        "block_number",
        "unix_timestamp",
        F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("n_transfers", F.lit(0)).cast("bigint").alias("n_transfers"),
        F.coalesce("gas_used_total", F.lit(0)).cast("bigint").alias("gas_used_total"),
        F.coalesce("fees_total_eth", F.lit(0.0)).alias("fees_total_eth"),
        "max_gas_price_eth",
    )


def busiest_blocks(blocks: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    headers = block_headers(blocks).select("block_number", "n_transactions")
    return top_k_rows(headers, [F.col("n_transactions").desc(), F.col("block_number").asc()], k)


def gas_price_percentiles_by_block(tx: DataFrame) -> DataFrame:
    """Nearest-rank percentiles: the smallest value with at least p of the block's values at or below it."""
    return tx.groupBy("block_number").agg(
        F.min("gas_price").alias("min_gas_price_eth"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gas_price)").alias("p50_gas_price_eth"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY gas_price)").alias("p90_gas_price_eth"),
        F.max("gas_price").alias("max_gas_price_eth"),
    )


def rolling_gas_price(percentiles: DataFrame, w: int = 10) -> DataFrame:
    rows = percentiles.select("block_number", "p50_gas_price_eth")
    return rolling_mean_rows(rows, "block_number", "p50_gas_price_eth", w, "rolling_avg_p50")


def block_intervals_from_headers(blocks: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    headers = block_headers(blocks).select("block_number", F.col("timestamp").alias("unix_timestamp"))
    prev = headers.select((F.col("block_number") + 1).alias("block_number"), F.col("unix_timestamp").alias("unix_prev_timestamp"))
    joined = headers.join(prev, "block_number", "left")
    return joined.select(
        "block_number",
        epoch_to_local("unix_timestamp", tz).alias("timestamp"),
        "unix_timestamp",
        "unix_prev_timestamp",
        (F.col("unix_timestamp") - F.col("unix_prev_timestamp")).alias("time_diff_in_seconds"),
    )


def slow_blocks_from_headers(intervals: DataFrame, threshold_s: int = SLOW_BLOCK_SECONDS) -> DataFrame:
    return intervals.where(F.col("time_diff_in_seconds").isNotNull() & (F.col("time_diff_in_seconds") > threshold_s))


def interblock_time_stats(intervals: DataFrame, threshold_s: int = SLOW_BLOCK_SECONDS) -> DataFrame:
    gaps = intervals.where(F.col("time_diff_in_seconds").isNotNull())
    gap = F.col("time_diff_in_seconds")
    return gaps.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min(gap).alias("min_gap"),
        F.max(gap).alias("max_gap"),
        F.avg(gap).alias("avg_gap"),
        F.count(F.when(gap > threshold_s, 1)).alias("n_slow"),
    )


def missing_block_ranges(blocks: DataFrame) -> DataFrame:
    numbers = block_headers(blocks).select("block_number")
    lagged = global_lag(numbers, "block_number", [])
    gaps = lagged.where(F.col("block_number") - F.col("prev_block_number") > 1)
    return gaps.select(
        (F.col("prev_block_number") + 1).alias("first_missing"),
        (F.col("block_number") - 1).alias("last_missing"),
        (F.col("block_number") - F.col("prev_block_number") - 1).alias("n_missing"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the reports above, over the raw views.

_HEADERS_SQL = """
WITH headers AS (
    SELECT DISTINCT ON (number) CAST(number AS BIGINT) AS block_number, CAST("timestamp" AS BIGINT) AS unix_timestamp,
           len(transactions) AS n_transactions
    FROM raw_blocks
),
intervals AS (
    SELECT h.block_number, CAST(timezone('Europe/Madrid', to_timestamp(h.unix_timestamp)) AS TIMESTAMP) AS "timestamp",
           h.unix_timestamp, p.unix_timestamp AS unix_prev_timestamp, h.unix_timestamp - p.unix_timestamp AS time_diff_in_seconds
    FROM headers h LEFT JOIN headers p ON p.block_number = h.block_number - 1
)
"""

BLOCK_SUMMARY_SQL = TRANSACTIONS_SQL.rstrip() + TOKEN_TRANSFERS_SQL.rstrip() + """,
headers AS (SELECT DISTINCT CAST(number AS BIGINT) AS block_number, CAST("timestamp" AS BIGINT) AS unix_timestamp FROM raw_blocks),
per_tx AS (SELECT block_number, count(*) AS n, sum(gas_used) AS g, """ + sql_exact_sum("gas_fee") + """ AS f, max(gas_price) AS m FROM transactions GROUP BY 1),
per_tr AS (SELECT block_number, count(*) AS n FROM token_transfers GROUP BY 1)
SELECT h.block_number, h.unix_timestamp, coalesce(per_tx.n, 0) AS n_transactions, coalesce(per_tr.n, 0) AS n_transfers,
       CAST(coalesce(per_tx.g, 0) AS BIGINT) AS gas_used_total, coalesce(per_tx.f, 0) AS fees_total_eth, per_tx.m AS max_gas_price_eth
FROM headers h LEFT JOIN per_tx USING (block_number) LEFT JOIN per_tr USING (block_number)"""
BUSIEST_BLOCKS_SQL = _HEADERS_SQL + """
SELECT block_number, CAST(n_transactions AS BIGINT) AS n_transactions FROM headers ORDER BY n_transactions DESC, block_number LIMIT 10"""
GAS_PRICE_PERCENTILES_BY_BLOCK_SQL = TRANSACTIONS_SQL + """,
ranked AS (
    SELECT block_number, gas_price, row_number() OVER (PARTITION BY block_number ORDER BY gas_price) AS r,
           count(*) OVER (PARTITION BY block_number) AS n
    FROM transactions
)
SELECT block_number, min(gas_price) AS min_gas_price_eth,
       min(gas_price) FILTER (WHERE r >= ceil(0.5 * n)) AS p50_gas_price_eth,
       min(gas_price) FILTER (WHERE r >= ceil(0.9 * n)) AS p90_gas_price_eth,
       max(gas_price) AS max_gas_price_eth
FROM ranked GROUP BY block_number"""
ROLLING_GAS_PRICE_SQL = (
    "SELECT block_number, p50_gas_price_eth, avg(p50_gas_price_eth) OVER (ORDER BY block_number ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    " AS rolling_avg_p50 FROM (" + GAS_PRICE_PERCENTILES_BY_BLOCK_SQL + ")"
)
BLOCK_INTERVALS_FROM_HEADERS_SQL = _HEADERS_SQL + "SELECT * FROM intervals"
SLOW_BLOCKS_FROM_HEADERS_SQL = _HEADERS_SQL + "SELECT * FROM intervals WHERE time_diff_in_seconds > 12"
INTERBLOCK_TIME_STATS_SQL = _HEADERS_SQL + """
SELECT count(*) AS n_pairs, min(time_diff_in_seconds) AS min_gap, max(time_diff_in_seconds) AS max_gap,
       avg(time_diff_in_seconds) AS avg_gap, count(*) FILTER (WHERE time_diff_in_seconds > 12) AS n_slow
FROM intervals WHERE time_diff_in_seconds IS NOT NULL"""
MISSING_BLOCK_RANGES_SQL = _HEADERS_SQL + """
SELECT prev + 1 AS first_missing, block_number - 1 AS last_missing, block_number - prev - 1 AS n_missing FROM (
    SELECT block_number, lag(block_number) OVER (ORDER BY block_number) AS prev FROM headers
) WHERE block_number - prev > 1"""


def miner_concentration(blocks: DataFrame, tx: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """Per local day and fee recipient: blocks produced, fees collected and their shares of the day.

    The shares divide by day totals from a window partitioned by day, whose
    partitions hold one row per recipient of that day.
    """
    headers = block_headers(blocks).select("block_number", "timestamp", "miner")
    fees = tx.groupBy("block_number").agg(F.sum(F.col("gas_fee").cast(EXACT)).alias("fees"))
    per_block = headers.join(fees, "block_number", "left").withColumn("day", F.to_date(epoch_to_local("timestamp", tz)))
    per_miner = per_block.groupBy("day", "miner").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.coalesce(F.sum("fees"), F.lit(0).cast(EXACT)).alias("fees")
    )
    day = Window.partitionBy("day")
    day_fees = F.sum("fees").over(day)
    return per_miner.select(
        "day",
        "miner",
        "n_blocks",
        (F.col("n_blocks") / F.sum("n_blocks").over(day)).alias("block_share"),
        to_double(F.col("fees")).alias("fees_eth"),
        F.when(day_fees > 0, to_double(F.col("fees")) / to_double(day_fees)).alias("fee_share"),
    )


MINER_CONCENTRATION_SQL = TRANSACTIONS_SQL + """,
hdr AS (SELECT DISTINCT ON (number) CAST(number AS BIGINT) AS block_number, CAST("timestamp" AS BIGINT) AS ts, lower(miner) AS miner FROM raw_blocks),
fees AS (SELECT block_number, sum(""" + sql_exact("gas_fee") + """) AS fees FROM transactions GROUP BY 1),
per_miner AS (
    SELECT CAST(timezone('Europe/Madrid', to_timestamp(ts)) AS DATE) AS day, miner, count(*) AS n_blocks,
           CAST(coalesce(sum(fees), 0) AS DECIMAL(38,20)) AS fees
    FROM hdr LEFT JOIN fees USING (block_number) GROUP BY 1, 2
)
SELECT day, miner, n_blocks, n_blocks / sum(n_blocks) OVER (PARTITION BY day) AS block_share,
       CAST(CAST(fees AS VARCHAR) AS DOUBLE) AS fees_eth,
       CASE WHEN sum(fees) OVER (PARTITION BY day) > 0
            THEN CAST(CAST(fees AS VARCHAR) AS DOUBLE) / CAST(CAST(CAST(sum(fees) OVER (PARTITION BY day) AS DECIMAL(38,20)) AS VARCHAR) AS DOUBLE) END AS fee_share
FROM per_miner"""
