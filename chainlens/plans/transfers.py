"""Token transfer tables decoded from the landed event logs.

``build_token_transfers`` keeps one token's ``Transfer`` events, scaled to the
token's decimals; ``all_token_transfers`` decodes every fungible transfer of
every contract with its exact raw amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.config import TOKEN_CONTRACT, TOKEN_DECIMALS, TRANSFER_TOPIC
from chainlens.functions.addresses import topic_address
from chainlens.functions.hexcodec import digits_to_decimal38, digits_to_text, hex_digits, hex_to_long, scale_token_amount, strip_hash
from chainlens.operators.checks import require
from chainlens.operators.dedup import drop_landed_copies
from chainlens.plans.transactions import block_times

TRANSFER_COLUMNS = ["block_number", "timestamp", "from_address", "to_address", "value_usdt", "transaction_hash", "log_index"]


def decode_logs(logs: DataFrame) -> DataFrame:
    """Log keys decoded: ``block_number``, ``log_index``, 64-digit ``transaction_hash``."""
    return logs.select(
        hex_to_long("blockNumber").alias("block_number"),
        hex_to_long("logIndex").alias("log_index"),
        strip_hash("transactionHash").alias("transaction_hash"),
        F.lower("address").alias("contract"),
        "topics",
        "data",
    )


def token_transfer_logs(logs: DataFrame, contract: str = TOKEN_CONTRACT, event: str = TRANSFER_TOPIC) -> DataFrame:
    """Distinct logs of ``contract`` whose first topic is ``event`` (case-insensitive)."""
    kept = logs.where((F.lower("address") == contract.lower()) & (F.lower(F.get("topics", 0)) == event.lower()))
    return drop_landed_copies(decode_logs(kept), ["block_number", "log_index"])


def build_token_transfers(
    logs: DataFrame,
    blocks: DataFrame,
    contract: str = TOKEN_CONTRACT,
    event: str = TRANSFER_TOPIC,
    decimals: int = TOKEN_DECIMALS,
    missing_block: str = "fail",
) -> DataFrame:
    """One row per distinct transfer log of the token, with block time and scaled amount.

    Fails the run on an amount that does not fit ``decimal(38,2)``, and on a
    log whose block has not landed unless ``missing_block="hold"``, which
    leaves such logs out until their block lands.
    """
    transfers = token_transfer_logs(logs, contract, event)
    headers = block_times(blocks).withColumn("_has_block", F.lit(True))
    joined = transfers.join(headers, "block_number", "inner" if missing_block == "hold" else "left")
    joined = joined.withColumn("_data_digits", hex_digits("data"))
    raw = digits_to_decimal38(F.col("_data_digits"))
    scaled = scale_token_amount(raw, decimals)
    # Checked explicitly as well, so the run fails with ANSI mode off too (a cast overflow is then NULL).
    joined = joined.where(
        require(raw.isNotNull() & scaled.isNotNull(), F.concat(F.lit("token amount does not fit decimal(38,2) in transaction 0x"), F.col("transaction_hash")))
    )
    if missing_block != "hold":
        joined = joined.where(require(F.col("_has_block"), F.concat(F.lit("log of a block that has not landed: "), F.col("block_number").cast("string"))))
    return joined.select(
        "block_number",
        "timestamp",
        topic_address(F.get("topics", 1)).alias("from_address"),
        topic_address(F.get("topics", 2)).alias("to_address"),
        scaled.alias("value_usdt"),
        "transaction_hash",
        "log_index",
    )


def all_token_transfers(logs: DataFrame, event: str = TRANSFER_TOPIC) -> DataFrame:
    """Every fungible-token Transfer event (three topics, one 32-byte data word), exact raw amount.

    ``amount_text`` holds the exact unsigned value in decimal digits at any size;
    ``raw_amount`` is the same as ``decimal(38,0)`` or NULL from 10^38 up.
    """
    shaped = logs.where(
        (F.lower(F.get("topics", 0)) == event.lower()) & (F.size("topics") == 3) & (F.length("data") == 66)
    )
    distinct = drop_landed_copies(decode_logs(shaped), ["block_number", "log_index"]).withColumn("_digits", hex_digits("data"))
    return distinct.select(
        "block_number",
        "log_index",
        "transaction_hash",
        "contract",
        topic_address(F.get("topics", 1)).alias("from_address"),
        topic_address(F.get("topics", 2)).alias("to_address"),
        digits_to_decimal38(F.col("_digits")).alias("raw_amount"),
        digits_to_text(F.col("_digits")).alias("amount_text"),
    )


def oversized_token_amounts(transfers: DataFrame) -> DataFrame:
    """Per contract, transfers whose amount is 10^38 or more: count and largest amount.

    The largest decimal text is the longest one, ties broken as strings, since
    ``amount_text`` has no leading zeros.
    """
    big = transfers.where(F.col("raw_amount").isNull())
    return big.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_logs"),
        F.max(F.struct(F.length("amount_text").alias("n"), F.col("amount_text").alias("t")))["t"].alias("max_amount_text"),
    )


# DuckDB statement of the token transfers over the raw views (appended to the
# transactions statement's WITH list).  Amounts are rounded half to even on the
# integer before scaling, as in the Spark plan.
TOKEN_TRANSFERS_SQL = """,
lg AS (
    SELECT DISTINCT ON (block_number, log_index) *
    FROM (
        SELECT CAST(blockNumber AS BIGINT) AS block_number, CAST(logIndex AS BIGINT) AS log_index,
               lower(substr(transactionHash, 3)) AS transaction_hash, topics,
               CAST(CASE WHEN data = '0x' THEN '0x0' ELSE data END AS UHUGEINT) AS raw
        FROM raw_logs
        WHERE lower(address) = '0xdac17f958d2ee523a2206206994597c13d831ec7'
          AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    )
),
hdr AS (
    SELECT DISTINCT CAST(number AS BIGINT) AS block_number, CAST("timestamp" AS BIGINT) AS ts FROM raw_blocks
),
token_transfers AS (
    SELECT lg.block_number, hdr.ts AS "timestamp",
           '0x' || lower(right(topics[2], 40)) AS from_address,
           '0x' || lower(right(topics[3], 40)) AS to_address,
           CAST(CAST(CASE WHEN raw % 10000 > 5000 OR (raw % 10000 = 5000 AND (raw // 10000) % 2 = 1)
                          THEN raw // 10000 + 1 ELSE raw // 10000 END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS value_usdt,
           lg.transaction_hash, lg.log_index
    FROM lg JOIN hdr USING (block_number)
)
"""


def _token_transfers_sql() -> str:
    from chainlens.plans.transactions import TRANSACTIONS_SQL

    return TRANSACTIONS_SQL.rstrip() + TOKEN_TRANSFERS_SQL.rstrip() + "\nSELECT * FROM token_transfers"


BUILD_TOKEN_TRANSFERS_SQL = _token_transfers_sql()
