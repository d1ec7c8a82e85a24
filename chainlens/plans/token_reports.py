"""Token flow analytics over the token ledger: volumes, sizes, parties and pairs.

Sums of ``log_value_usdt`` are exact decimal sums.  Grouping by address is a
hash aggregate with map-side partial aggregation, so a sender holding a large
share of all transfers reaches the final task as one partial row per map
task; per-group top-k uses a row-number filter that Spark limits before the
shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.config import DEFAULT_K
from chainlens.operators.parties import by_party
from chainlens.operators.topk import per_group_top_k, top_k_rows
from chainlens.plans.ledger import LEDGER_SQL

DEC = "decimal(38,2)"


def _zero_dec():
    return F.lit(Decimal("0.00")).cast(DEC)
WHALE_THRESHOLD = Decimal("1000000.00")


def _day(tledger: DataFrame) -> DataFrame:
    return tledger.withColumn("day", F.to_date("timestamp"))


def daily_token_volume(tledger: DataFrame) -> DataFrame:
    return _day(tledger).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.sum("log_value_usdt").cast(DEC).alias("volume_usdt"),
        F.count_distinct("log_from_address").alias("n_senders"),
        F.count_distinct("log_to_address").alias("n_receivers"),
    )


def daily_top_transfers(tledger: DataFrame, k: int = 3) -> DataFrame:
    order = [F.col("log_value_usdt").desc(), F.col("transaction_hash").asc(), F.col("log_index").asc()]
    ranked = per_group_top_k(_day(tledger), ["day"], order, k)
    return ranked.select("day", "rank", "transaction_hash", "log_index", "log_from_address", "log_to_address", "log_value_usdt")


def whale_transfers(tledger: DataFrame, threshold: Decimal = WHALE_THRESHOLD) -> DataFrame:
    return tledger.where(F.col("log_value_usdt") >= F.lit(Decimal(threshold))).select(
        "block_number", "timestamp", "transaction_hash", "log_index", "log_from_address", "log_to_address", "log_value_usdt"
    )


def magnitude_of_cents(cents) -> F.Column:
    """Order of magnitude b (10^b <= v < 10^(b+1)) of v = cents / 100, exact; NULL for 0."""
    return F.when(cents > 0, F.length(cents.cast("string")) - 3)


def transfer_size_histogram(tledger: DataFrame) -> DataFrame:
    cents = (F.col("log_value_usdt") * 100).cast("decimal(38,0)")
    return (
        tledger.withColumn("bucket", magnitude_of_cents(cents).cast("int"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_transfers"), F.sum("log_value_usdt").cast(DEC).alias("volume_usdt"))
    )


def token_net_flows(tledger: DataFrame) -> DataFrame:
    amount = F.col("log_value_usdt")
    flows = by_party(tledger, "log_from_address", "log_to_address").groupBy("address").agg(
        F.coalesce(F.sum(F.when(F.col("is_sender"), amount)), _zero_dec()).cast(DEC).alias("sent"),
        F.coalesce(F.sum(F.when(~F.col("is_sender"), amount)), _zero_dec()).cast(DEC).alias("received"),
    )
    return flows.withColumn("net", (F.col("received") - F.col("sent")).cast(DEC))


def _top_by_amount(tledger: DataFrame, column: str, k: int) -> DataFrame:
    sums = tledger.groupBy(column).agg(F.count(F.lit(1)).alias("n_transfers"), F.sum("log_value_usdt").cast(DEC).alias("total_usdt"))
    return top_k_rows(sums, [F.col("total_usdt").desc(), F.col(column).asc_nulls_last()], k)


def top_token_senders_by_amount(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return _top_by_amount(tledger, "log_from_address", k)


def top_token_receivers_by_amount(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return _top_by_amount(tledger, "log_to_address", k)


def sender_fan_out(tledger: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    fan = tledger.groupBy("log_from_address").agg(
        F.count_distinct("log_to_address").alias("n_receivers"), F.count(F.lit(1)).alias("n_transfers")
    )
    order = [F.col("n_receivers").desc(), F.col("n_transfers").desc(), F.col("log_from_address").asc_nulls_last()]
    return top_k_rows(fan, order, k)


def largest_transfer_per_sender(tledger: DataFrame, k: int = 3) -> DataFrame:
    order = [F.col("log_value_usdt").desc(), F.col("transaction_hash").asc(), F.col("log_index").asc()]
    ranked = per_group_top_k(tledger, ["log_from_address"], order, k)
    return ranked.select("log_from_address", "rank", "transaction_hash", "log_index", "log_to_address", "log_value_usdt")


def token_pair_flows(tledger: DataFrame) -> DataFrame:
    return tledger.groupBy("log_from_address", "log_to_address").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.sum("log_value_usdt").cast(DEC).alias("total_usdt"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def zero_amount_transfers(tledger: DataFrame) -> DataFrame:
    zeros = tledger.where(F.col("log_value_usdt") == _zero_dec())
    return zeros.groupBy("log_from_address").agg(
        F.count(F.lit(1)).alias("n_zero_transfers"), F.count_distinct("log_to_address").alias("n_receivers")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the reports above, over the raw views.

DAILY_TOKEN_VOLUME_SQL = LEDGER_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n_transfers, CAST(sum(log_value_usdt) AS DECIMAL(38,2)) AS volume_usdt,
       count(DISTINCT log_from_address) AS n_senders, count(DISTINCT log_to_address) AS n_receivers
FROM token_ledger GROUP BY 1"""
DAILY_TOP_TRANSFERS_SQL = LEDGER_SQL + """
SELECT day, CAST(rank AS INTEGER) AS rank, transaction_hash, log_index, log_from_address, log_to_address, log_value_usdt FROM (
    SELECT CAST("timestamp" AS DATE) AS day, row_number() OVER (PARTITION BY CAST("timestamp" AS DATE)
           ORDER BY log_value_usdt DESC, transaction_hash, log_index) AS rank, *
    FROM token_ledger) WHERE rank <= 3"""
WHALE_TRANSFERS_SQL = LEDGER_SQL + """
SELECT block_number, "timestamp", transaction_hash, log_index, log_from_address, log_to_address, log_value_usdt
FROM token_ledger WHERE log_value_usdt >= 1000000.00"""
TRANSFER_SIZE_HISTOGRAM_SQL = LEDGER_SQL + """
SELECT CAST(CASE WHEN log_value_usdt > 0 THEN length(CAST(CAST(log_value_usdt * 100 AS DECIMAL(38,0)) AS VARCHAR)) - 3 END AS INTEGER) AS bucket,
       count(*) AS n_transfers, CAST(sum(log_value_usdt) AS DECIMAL(38,2)) AS volume_usdt
FROM token_ledger GROUP BY 1"""
TOKEN_NET_FLOWS_SQL = LEDGER_SQL + """
SELECT address, sent, received, CAST(received - sent AS DECIMAL(38,2)) AS net FROM (
    SELECT address, CAST(coalesce(sum(sent), 0) AS DECIMAL(38,2)) AS sent, CAST(coalesce(sum(received), 0) AS DECIMAL(38,2)) AS received
    FROM (SELECT log_from_address AS address, log_value_usdt AS sent, NULL AS received FROM token_ledger
          UNION ALL SELECT log_to_address, NULL, log_value_usdt FROM token_ledger)
    GROUP BY address)"""
TOP_TOKEN_SENDERS_BY_AMOUNT_SQL = LEDGER_SQL + """
SELECT log_from_address, count(*) AS n_transfers, CAST(sum(log_value_usdt) AS DECIMAL(38,2)) AS total_usdt
FROM token_ledger GROUP BY 1 ORDER BY total_usdt DESC, log_from_address LIMIT 10"""
TOP_TOKEN_RECEIVERS_BY_AMOUNT_SQL = LEDGER_SQL + """
SELECT log_to_address, count(*) AS n_transfers, CAST(sum(log_value_usdt) AS DECIMAL(38,2)) AS total_usdt
FROM token_ledger GROUP BY 1 ORDER BY total_usdt DESC, log_to_address LIMIT 10"""
SENDER_FAN_OUT_SQL = LEDGER_SQL + """
SELECT log_from_address, count(DISTINCT log_to_address) AS n_receivers, count(*) AS n_transfers
FROM token_ledger GROUP BY 1 ORDER BY n_receivers DESC, n_transfers DESC, log_from_address LIMIT 10"""
LARGEST_TRANSFER_PER_SENDER_SQL = LEDGER_SQL + """
SELECT log_from_address, CAST(rank AS INTEGER) AS rank, transaction_hash, log_index, log_to_address, log_value_usdt FROM (
    SELECT row_number() OVER (PARTITION BY log_from_address ORDER BY log_value_usdt DESC, transaction_hash, log_index) AS rank, *
    FROM token_ledger) WHERE rank <= 3"""
TOKEN_PAIR_FLOWS_SQL = LEDGER_SQL + """
SELECT log_from_address, log_to_address, count(*) AS n_transfers, CAST(sum(log_value_usdt) AS DECIMAL(38,2)) AS total_usdt,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM token_ledger GROUP BY 1, 2"""
ZERO_AMOUNT_TRANSFERS_SQL = LEDGER_SQL + """
SELECT log_from_address, count(*) AS n_zero_transfers, count(DISTINCT log_to_address) AS n_receivers
FROM token_ledger WHERE log_value_usdt = 0 GROUP BY 1"""


def unlimited_approvals(logs: DataFrame, contract: str | None = None, event: str | None = None) -> DataFrame:
    """The standing allowance of every (owner, spender) pair of a token.

    From the token's ``Approval`` events (copies dropped by block and log
    index), one row per owner and spender: how often it was approved, the
    first and last block, the latest approved amount as exact decimal text
    and whether that latest amount is the unlimited maximum 2^256-1.
    """
    from chainlens.config import APPROVAL_TOPIC, TOKEN_CONTRACT
    from chainlens.functions.addresses import topic_address
    from chainlens.functions.hexcodec import digits_to_text, hex_digits
    from chainlens.plans.transfers import token_transfer_logs

    approvals = token_transfer_logs(logs, contract or TOKEN_CONTRACT, event or APPROVAL_TOPIC)
    rows = approvals.select(
        topic_address(F.get("topics", 1)).alias("owner"),
        topic_address(F.get("topics", 2)).alias("spender"),
        "block_number",
        "log_index",
        hex_digits("data").alias("_digits"),
    ).select("owner", "spender", "block_number", "log_index", digits_to_text(F.col("_digits")).alias("amount_text"))
    latest = F.max_by(F.col("amount_text"), F.struct("block_number", "log_index"))
    out = rows.groupBy("owner", "spender").agg(
        F.count(F.lit(1)).alias("n_approvals"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        latest.alias("latest_amount_text"),
    )
    return out.withColumn("unlimited", F.col("latest_amount_text") == F.lit(str(2**256 - 1)))
