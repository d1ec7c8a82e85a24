"""The general and token reports over the ledger.

Each report is a function of the ledger (or token ledger) DataFrame.  Counts
are row counts of the joined ledger unless a ``_by_transaction`` variant says
otherwise: a transaction with m token transfers appears on m rows.  Every
top-k sorts on its measure and then on a stable key so results are
deterministic.  Each report's ``*_SQL`` constant is the same report in DuckDB
SQL over the raw views, used as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.config import DEFAULT_K, SLOW_BLOCK_SECONDS, ZERO_ADDRESS
from chainlens.functions.addresses import clean_watchlist
from chainlens.functions.exact import exact_avg, exact_sum, sql_exact_avg, sql_exact_sum
from chainlens.functions.timecols import truncate_to_hour
from chainlens.operators.sequence import global_lag
from chainlens.operators.parties import by_party
from chainlens.operators.topk import top_k_counts, top_k_rows
from chainlens.plans.ledger import LEDGER_SQL, token_ledger

N = "n_transactions"


def total_transactions(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count(F.lit(1)).alias("n_total_transactions"))


def total_transactions_distinct(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count_distinct("transaction_hash").alias("n_total_transactions"))


def top_by_value(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    rows = ledger.select("block_number", "timestamp", "transaction_hash", "tx_from_address", "tx_to_address", "tx_value_eth")
    return top_k_rows(rows, [F.col("tx_value_eth").desc_nulls_last(), F.col("transaction_hash").asc()], k)


def duplicated_hashes(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(ledger, "transaction_hash", k, N, min_count=2)


def activity_peaks(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(ledger, "timestamp", k, N)


def activity_peaks_by_instant(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(ledger, "unix_timestamp", k, N)


def top_by_gas_fee(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    rows = ledger.select("transaction_hash", "tx_value_eth", "tx_gas_price_eth", "tx_gas_used", "tx_gas_fee_eth")
    return top_k_rows(rows, [F.col("tx_gas_fee_eth").desc_nulls_last(), F.col("transaction_hash").asc()], k)


def _watchlist_counts(ledger: DataFrame, watchlist: DataFrame, column: str) -> DataFrame:
    listed = clean_watchlist(watchlist).withColumnRenamed("address", column)
    matched = ledger.select(F.lower(column).alias(column)).join(listed, column, "left_semi")
    return matched.groupBy(column).agg(F.count(F.lit(1)).alias(N)).orderBy(F.col(N).desc(), F.col(column).asc())


def watchlist_senders(ledger: DataFrame, watchlist: DataFrame) -> DataFrame:
    return _watchlist_counts(ledger, watchlist, "tx_from_address")


def watchlist_receivers(ledger: DataFrame, watchlist: DataFrame) -> DataFrame:
    return _watchlist_counts(ledger, watchlist, "tx_to_address")


def block_intervals(ledger: DataFrame) -> DataFrame:
    """One row per ledger block with the time since the next lower ledger block.

    The per-block reduction is a partial aggregate; the ordered lag runs in
    parallel buckets of block numbers (see ``global_lag``), not in one task.
    """
    blocks = ledger.groupBy("block_number").agg(F.max("unix_timestamp").alias("unix_timestamp"), F.max("timestamp").alias("timestamp"))
    lagged = global_lag(blocks, "block_number", ["unix_timestamp"])
    return lagged.select(
        "block_number",
        "timestamp",
        "unix_timestamp",
        F.col("prev_unix_timestamp").alias("unix_prev_timestamp"),
        F.coalesce(F.col("unix_timestamp") - F.col("prev_unix_timestamp"), F.lit(0)).cast("bigint").alias("time_diff_in_seconds"),
    )


def slow_blocks(block_times: DataFrame, threshold_s: int = SLOW_BLOCK_SECONDS) -> DataFrame:
    return block_times.where(F.col("time_diff_in_seconds") > threshold_s).select(
        "block_number", "timestamp", "unix_timestamp", "unix_prev_timestamp"
    )


def frequent_senders(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(ledger.select(F.lower("tx_from_address").alias("tx_from_address")), "tx_from_address", k, N, min_count=2)


def frequent_receivers(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(ledger.select(F.lower("tx_to_address").alias("tx_to_address")), "tx_to_address", k, N, min_count=2)


def frequent_senders_by_transaction(ledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    # One row per transaction first: a hot sender then arrives pre-aggregated.
    per_tx = ledger.select(F.lower("tx_from_address").alias("tx_from_address"), "transaction_hash").distinct()
    return top_k_counts(per_tx, "tx_from_address", k, N, min_count=2)


def hourly_activity(ledger: DataFrame) -> DataFrame:
    """Per local hour: distinct transactions, transfers, and ether and fees counted once per transaction.

    Rows are first reduced to one per (hour, transaction), so a transaction's
    value and fee enter the hourly sums once however many transfers it has.
    """
    per_tx = ledger.groupBy(truncate_to_hour("timestamp").alias("hour"), "transaction_hash").agg(
        F.count("log_value_usdt").alias("n_transfers"),
        F.first("tx_value_eth").alias("tx_value_eth"),
        F.first("tx_gas_fee_eth").alias("tx_gas_fee_eth"),
    )
    return per_tx.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("n_transfers").cast("bigint").alias("n_transfers"),
        exact_sum(F.col("tx_value_eth")).alias("eth_value"),
        exact_sum(F.col("tx_gas_fee_eth")).alias("gas_fees"),
    )


def time_of_day_profile(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(F.hour("timestamp").alias("hour_of_day")).agg(
        F.count_distinct("transaction_hash").alias("n_transactions"),
        F.count_distinct(F.to_date("timestamp")).alias("n_days"),
    )


def token_total_transfers(tledger: DataFrame) -> DataFrame:
    return tledger.agg(F.count(F.lit(1)).alias("n_total_transactions"))


def token_top_by_value(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    rows = tledger.select("block_number", "timestamp", "transaction_hash", "log_from_address", "log_to_address", "log_value_usdt")
    order = [F.col("log_value_usdt").desc(), F.col("transaction_hash").asc(), F.col("log_from_address").asc(), F.col("log_to_address").asc()]
    return top_k_rows(rows, order, k)


def token_activity_peaks(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(tledger, "timestamp", k, N)


def token_frequent_senders(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(tledger, "log_from_address", k, N, min_count=2)


def token_frequent_receivers(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_counts(tledger, "log_to_address", k, N, min_count=2)


def _fee_stats(df: DataFrame, has_transfer: Column) -> DataFrame:
    """Fee statistics of rows without and with a transfer, in one pass and always two rows."""

    def stats(label: str, member: Column) -> Column:
        fee = F.when(member, F.col("tx_gas_fee_eth"))
        return F.struct(
            F.lit(label).alias("table"),
            F.min(fee).alias("min_gas_fee"),
            F.max(fee).alias("max_gas_fee"),
            exact_avg(fee).alias("avg_gas_fee"),
            F.stddev_samp(fee).alias("stddev_gas_fee"),
        )

    both = df.agg(F.array(stats("general_transactions", ~has_transfer), stats("tether_transactions", has_transfer)).alias("both"))
    return both.select(F.inline("both"))


def gas_fee_comparison(ledger: DataFrame) -> DataFrame:
    """Exactly two rows; a cohort without rows keeps its own."""
    return _fee_stats(ledger, F.col("log_value_usdt").isNotNull())


def gas_fee_comparison_by_transaction(ledger: DataFrame) -> DataFrame:
    per_tx = ledger.groupBy("transaction_hash").agg(
        F.first("tx_gas_fee_eth").alias("tx_gas_fee_eth"), F.max(F.col("log_value_usdt").isNotNull()).alias("has_transfer")
    )
    return _fee_stats(per_tx, F.col("has_transfer"))


def token_burn_count(tledger: DataFrame) -> DataFrame:
    burns = tledger.where((F.col("log_to_address") == ZERO_ADDRESS) & (F.col("log_from_address") != ZERO_ADDRESS))
    return burns.agg(F.count(F.lit(1)).alias("n_burning_logs"))


def token_mint_count(tledger: DataFrame) -> DataFrame:
    mints = tledger.where((F.col("log_from_address") == ZERO_ADDRESS) & (F.col("log_to_address") != ZERO_ADDRESS))
    return mints.agg(F.count(F.lit(1)).alias("n_minting_logs"))


def token_supply_change(tledger: DataFrame) -> DataFrame:
    zero_dec = F.lit(0).cast("decimal(38,2)")
    is_mint = (F.col("log_from_address") == ZERO_ADDRESS) & (F.col("log_to_address") != ZERO_ADDRESS)
    is_burn = (F.col("log_to_address") == ZERO_ADDRESS) & (F.col("log_from_address") != ZERO_ADDRESS)
    sums = tledger.agg(
        F.coalesce(F.sum(F.when(is_mint, F.col("log_value_usdt"))), zero_dec).cast("decimal(38,2)").alias("minted"),
        F.coalesce(F.sum(F.when(is_burn, F.col("log_value_usdt"))), zero_dec).cast("decimal(38,2)").alias("burned"),
    )
    return sums.withColumn("net_change", (F.col("minted") - F.col("burned")).cast("decimal(38,2)"))


def watchlist_token_parties(tledger: DataFrame, watchlist: DataFrame) -> DataFrame:
    listed = clean_watchlist(watchlist)
    role = F.when(F.col("is_sender"), "sender").otherwise("receiver").alias("role")
    matched = by_party(tledger, "log_from_address", "log_to_address").join(listed, "address", "left_semi").select("address", role, "log_value_usdt")
    return matched.groupBy("address", "role").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("log_value_usdt").cast("decimal(38,2)").alias("total_usdt")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the reports above, over the raw views.

_LISTED_SQL = """,
listed AS (
    SELECT DISTINCT lower(trim(address)) AS address FROM watchlist
    WHERE regexp_full_match(lower(trim(address)), '0x[0-9a-f]{40}')
)
"""

TOTAL_TRANSACTIONS_SQL = LEDGER_SQL + "SELECT count(*) AS n_total_transactions FROM ledger"
TOTAL_TRANSACTIONS_DISTINCT_SQL = LEDGER_SQL + "SELECT count(DISTINCT transaction_hash) AS n_total_transactions FROM ledger"
TOP_BY_VALUE_SQL = LEDGER_SQL + """
SELECT block_number, "timestamp", transaction_hash, tx_from_address, tx_to_address, tx_value_eth
FROM ledger ORDER BY tx_value_eth DESC NULLS LAST, transaction_hash ASC LIMIT 10"""
DUPLICATED_HASHES_SQL = LEDGER_SQL + """
SELECT transaction_hash, count(*) AS n_transactions FROM ledger GROUP BY transaction_hash
HAVING count(*) > 1 ORDER BY n_transactions DESC, transaction_hash ASC LIMIT 10"""
ACTIVITY_PEAKS_SQL = LEDGER_SQL + """
SELECT "timestamp", count(*) AS n_transactions FROM ledger GROUP BY "timestamp"
ORDER BY n_transactions DESC, "timestamp" ASC NULLS LAST LIMIT 10"""
ACTIVITY_PEAKS_BY_INSTANT_SQL = LEDGER_SQL + """
SELECT unix_timestamp, count(*) AS n_transactions FROM ledger GROUP BY unix_timestamp
ORDER BY n_transactions DESC, unix_timestamp ASC NULLS LAST LIMIT 10"""
TOP_BY_GAS_FEE_SQL = LEDGER_SQL + """
SELECT transaction_hash, tx_value_eth, tx_gas_price_eth, tx_gas_used, tx_gas_fee_eth
FROM ledger ORDER BY tx_gas_fee_eth DESC NULLS LAST, transaction_hash ASC LIMIT 10"""
WATCHLIST_SENDERS_SQL = LEDGER_SQL + _LISTED_SQL + """
SELECT lower(tx_from_address) AS tx_from_address, count(*) AS n_transactions FROM ledger
WHERE lower(tx_from_address) IN (SELECT address FROM listed) GROUP BY 1"""
WATCHLIST_RECEIVERS_SQL = LEDGER_SQL + _LISTED_SQL + """
SELECT lower(tx_to_address) AS tx_to_address, count(*) AS n_transactions FROM ledger
WHERE lower(tx_to_address) IN (SELECT address FROM listed) GROUP BY 1"""
_BLOCK_TIMES_SQL = """,
block_times AS (
    SELECT block_number, "timestamp", unix_timestamp,
           lag(unix_timestamp) OVER (ORDER BY block_number) AS unix_prev_timestamp,
           coalesce(unix_timestamp - lag(unix_timestamp) OVER (ORDER BY block_number), 0) AS time_diff_in_seconds
    FROM (SELECT block_number, max("timestamp") AS "timestamp", max(unix_timestamp) AS unix_timestamp FROM ledger GROUP BY block_number)
)
"""
BLOCK_INTERVALS_SQL = LEDGER_SQL + _BLOCK_TIMES_SQL + "SELECT * FROM block_times"
SLOW_BLOCKS_SQL = LEDGER_SQL + _BLOCK_TIMES_SQL + """
SELECT block_number, "timestamp", unix_timestamp, unix_prev_timestamp FROM block_times WHERE time_diff_in_seconds > 12"""
FREQUENT_SENDERS_SQL = LEDGER_SQL + """
SELECT lower(tx_from_address) AS tx_from_address, count(*) AS n_transactions FROM ledger GROUP BY 1
HAVING count(*) > 1 ORDER BY n_transactions DESC, tx_from_address ASC NULLS LAST LIMIT 10"""
FREQUENT_RECEIVERS_SQL = LEDGER_SQL + """
SELECT lower(tx_to_address) AS tx_to_address, count(*) AS n_transactions FROM ledger GROUP BY 1
HAVING count(*) > 1 ORDER BY n_transactions DESC, tx_to_address ASC NULLS LAST LIMIT 10"""
FREQUENT_SENDERS_BY_TRANSACTION_SQL = LEDGER_SQL + """
SELECT lower(tx_from_address) AS tx_from_address, count(DISTINCT transaction_hash) AS n_transactions FROM ledger GROUP BY 1
HAVING count(DISTINCT transaction_hash) > 1 ORDER BY n_transactions DESC, tx_from_address ASC NULLS LAST LIMIT 10"""
TOKEN_TOTAL_TRANSFERS_SQL = LEDGER_SQL + "SELECT count(*) AS n_total_transactions FROM token_ledger"
TOKEN_TOP_BY_VALUE_SQL = LEDGER_SQL + """
SELECT block_number, "timestamp", transaction_hash, log_from_address, log_to_address, log_value_usdt
FROM token_ledger ORDER BY log_value_usdt DESC, transaction_hash, log_from_address, log_to_address LIMIT 10"""
TOKEN_ACTIVITY_PEAKS_SQL = LEDGER_SQL + """
SELECT "timestamp", count(*) AS n_transactions FROM token_ledger GROUP BY "timestamp"
ORDER BY n_transactions DESC, "timestamp" ASC NULLS LAST LIMIT 10"""
TOKEN_FREQUENT_SENDERS_SQL = LEDGER_SQL + """
SELECT log_from_address, count(*) AS n_transactions FROM token_ledger GROUP BY 1
HAVING count(*) > 1 ORDER BY n_transactions DESC, log_from_address ASC NULLS LAST LIMIT 10"""
TOKEN_FREQUENT_RECEIVERS_SQL = LEDGER_SQL + """
SELECT log_to_address, count(*) AS n_transactions FROM token_ledger GROUP BY 1
HAVING count(*) > 1 ORDER BY n_transactions DESC, log_to_address ASC NULLS LAST LIMIT 10"""
_FEE_STATS = (
    "min(tx_gas_fee_eth) AS min_gas_fee, max(tx_gas_fee_eth) AS max_gas_fee, "
    f"{sql_exact_avg('tx_gas_fee_eth')} AS avg_gas_fee, stddev_samp(tx_gas_fee_eth) AS stddev_gas_fee"
)
GAS_FEE_COMPARISON_SQL = LEDGER_SQL + f"""
SELECT 'general_transactions' AS "table", {_FEE_STATS} FROM ledger WHERE log_value_usdt IS NULL
UNION ALL
SELECT 'tether_transactions' AS "table", {_FEE_STATS} FROM token_ledger"""
GAS_FEE_COMPARISON_BY_TRANSACTION_SQL = LEDGER_SQL + f""",
per_tx AS (
    SELECT transaction_hash, any_value(tx_gas_fee_eth) AS tx_gas_fee_eth, bool_or(log_value_usdt IS NOT NULL) AS has_transfer
    FROM ledger GROUP BY transaction_hash
)
SELECT 'general_transactions' AS "table", {_FEE_STATS} FROM per_tx WHERE NOT has_transfer
UNION ALL
SELECT 'tether_transactions' AS "table", {_FEE_STATS} FROM per_tx WHERE has_transfer"""
_ZERO = f"'{ZERO_ADDRESS}'"
TOKEN_BURN_COUNT_SQL = LEDGER_SQL + f"""
SELECT count(*) AS n_burning_logs FROM token_ledger WHERE log_to_address = {_ZERO} AND log_from_address != {_ZERO}"""
TOKEN_MINT_COUNT_SQL = LEDGER_SQL + f"""
SELECT count(*) AS n_minting_logs FROM token_ledger WHERE log_from_address = {_ZERO} AND log_to_address != {_ZERO}"""
TOKEN_SUPPLY_CHANGE_SQL = LEDGER_SQL + f"""
SELECT minted, burned, CAST(minted - burned AS DECIMAL(38,2)) AS net_change FROM (
    SELECT CAST(coalesce(sum(log_value_usdt) FILTER (WHERE log_from_address = {_ZERO} AND log_to_address != {_ZERO}), 0) AS DECIMAL(38,2)) AS minted,
           CAST(coalesce(sum(log_value_usdt) FILTER (WHERE log_to_address = {_ZERO} AND log_from_address != {_ZERO}), 0) AS DECIMAL(38,2)) AS burned
    FROM token_ledger)"""
WATCHLIST_TOKEN_PARTIES_SQL = LEDGER_SQL + _LISTED_SQL + """
SELECT address, role, count(*) AS n_transfers, CAST(sum(log_value_usdt) AS DECIMAL(38,2)) AS total_usdt FROM (
    SELECT lower(log_from_address) AS address, 'sender' AS role, log_value_usdt FROM token_ledger
    UNION ALL
    SELECT lower(log_to_address) AS address, 'receiver' AS role, log_value_usdt FROM token_ledger
) WHERE address IN (SELECT address FROM listed) GROUP BY address, role"""
HOURLY_ACTIVITY_SQL = LEDGER_SQL + """,
per_tx AS (
    SELECT date_trunc('hour', "timestamp") AS hour, transaction_hash, count(log_value_usdt) AS n_transfers,
           any_value(tx_value_eth) AS v, any_value(tx_gas_fee_eth) AS f
    FROM ledger GROUP BY 1, 2
)
SELECT hour, count(*) AS n_transactions, CAST(sum(n_transfers) AS BIGINT) AS n_transfers, """ + sql_exact_sum("v") + """ AS eth_value,
       """ + sql_exact_sum("f") + """ AS gas_fees
FROM per_tx GROUP BY hour"""
TIME_OF_DAY_PROFILE_SQL = LEDGER_SQL + """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(DISTINCT transaction_hash) AS n_transactions,
       count(DISTINCT CAST("timestamp" AS DATE)) AS n_days
FROM ledger GROUP BY 1"""
