"""The typed ``transactions`` table: one row per transaction with its receipt's gas.

Plan: explode the landed blocks into transaction rows (empty blocks give
none) and decode every hex quantity in place; landed copies are dropped by an
aggregation on the transaction hash, partial in each map task and final after
one shuffle on the hash.  Receipts are decoded and deduplicated the same way,
so the one-to-one receipt join reuses both shuffles and adds none of its own.  A
transaction without a receipt raises inside the join's projection and fails
the run before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import digits_to_eth, digits_to_text, hex_digits, hex_to_long, strip_hash
from chainlens.operators.checks import require
from chainlens.operators.dedup import drop_landed_copies

TRANSACTION_COLUMNS = [
    "block_number",
    "timestamp",
    "from_address",
    "to_address",
    "value",
    "transaction_hash",
    "gas_price",
    "gas_used",
    "gas_fee",
]


def block_headers(blocks: DataFrame) -> DataFrame:
    """One row per landed block number: ``block_number``, ``timestamp`` (epoch s), hashes, miner."""
    headers = blocks.select(
        hex_to_long("number").alias("block_number"),
        hex_to_long("timestamp").alias("timestamp"),
        F.lower("hash").alias("block_hash"),
        F.lower("parentHash").alias("parent_hash"),
        F.lower("miner").alias("miner"),
        F.size("transactions").cast("bigint").alias("n_transactions"),
    )
    return headers.dropDuplicates(["block_number"])


def block_times(blocks: DataFrame) -> DataFrame:
    """One row per landed block number with its time in epoch seconds."""
    return blocks.select(hex_to_long("number").alias("block_number"), hex_to_long("timestamp").alias("timestamp")).dropDuplicates(
        ["block_number"]
    )


def flatten_transactions(blocks: DataFrame, with_wei: bool = False) -> DataFrame:
    """One row per landed transaction (copies included), decoded; empty blocks give none.

    ``with_wei`` adds ``value_wei``, the exact value in wei as decimal text.
    """
    # Zipping the per-field arrays (rather than exploding the structs) lets
    # Parquet read only these five fields and skip the long call data.
    # Block fields are decoded once per block, before the explode.
    fields = ["hash", "from", "to", "value", "gasPrice"]
    exploded = blocks.select(
        hex_to_long("number").alias("block_number"),
        hex_to_long("timestamp").alias("timestamp"),
        *[F.col(f"transactions.{f}").alias(f"_{f}") for f in fields],
    ).select(
        "block_number",
        "timestamp",
        F.explode(F.arrays_zip(*[F.col(f"_{f}").alias(f) for f in fields])).alias("tx"),
    )
    # Hex digits first, in their own projection, so each is computed once per value.
    digits = exploded.select(
        "block_number",
        "timestamp",
        strip_hash("tx.hash").alias("transaction_hash"),
        F.lower("tx.from").alias("from_address"),
        F.lower("tx.to").alias("to_address"),
        hex_digits("tx.value").alias("_value_digits"),
        hex_digits("tx.gasPrice").alias("_gas_price_digits"),
    )
    cols = [
        "block_number",
        "timestamp",
        "transaction_hash",
        "from_address",
        "to_address",
        digits_to_eth(F.col("_value_digits")).alias("value"),
        digits_to_eth(F.col("_gas_price_digits")).alias("gas_price"),
    ]
    if with_wei:
        cols.append(digits_to_text(F.col("_value_digits")).alias("value_wei"))
    return digits.select(*cols)


def decode_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts keyed by 64-digit transaction hash, decoded, copies included."""
    return receipts.select(
        strip_hash("transactionHash").alias("transaction_hash"),
        hex_to_long("blockNumber").alias("receipt_block_number"),
        F.lower("from").alias("receipt_from"),
        hex_to_long("gasUsed").alias("gas_used"),
        hex_to_long("status").alias("status"),
        F.lower("contractAddress").alias("contract_address"),
    )


def transactions_with_receipts(
    blocks: DataFrame, receipts: DataFrame, with_wei: bool = False, missing_receipt: str = "fail"
) -> DataFrame:
    """Transactions joined one to one with their receipts, with status and created contract.

    ``missing_receipt="fail"`` fails the run on a transaction without a
    receipt; ``"hold"`` leaves such a transaction out until its receipt lands.
    """
    tx = drop_landed_copies(flatten_transactions(blocks, with_wei), ["transaction_hash"])
    rc = drop_landed_copies(decode_receipts(receipts), ["transaction_hash"])
    how = "inner" if missing_receipt == "hold" else "left"
    joined = tx.join(rc.withColumn("_has_receipt", F.lit(True)), "transaction_hash", how)
    if missing_receipt != "hold":
        joined = joined.where(require(F.col("_has_receipt"), F.concat(F.lit("transaction without receipt: 0x"), F.col("transaction_hash"))))
    return joined.select(
        "block_number",
        "timestamp",
        "from_address",
        "to_address",
        "value",
        "transaction_hash",
        "gas_price",
        "gas_used",
        (F.col("gas_price") * F.col("gas_used")).alias("gas_fee"),
        (F.col("status") == 1).alias("succeeded"),
        (F.col("status") == 0).alias("failed"),
        "contract_address",
        *(["value_wei"] if with_wei else []),
    )


def build_transactions(blocks: DataFrame, receipts: DataFrame, missing_receipt: str = "fail") -> DataFrame:
    """The typed transactions table (9 columns)."""
    return transactions_with_receipts(blocks, receipts, missing_receipt=missing_receipt).select(*TRANSACTION_COLUMNS)


# DuckDB statement of the same table over the raw views, used to check the
# Spark plan: hex casts and exact wei text parsed with an e-18 exponent.
TRANSACTIONS_SQL = """
WITH blk AS (
    SELECT DISTINCT ON (number) number, "timestamp", transactions FROM raw_blocks
),
tx_rows AS (
    SELECT CAST(number AS BIGINT) AS block_number, CAST("timestamp" AS BIGINT) AS ts, unnest(transactions) AS t FROM blk
),
tx AS (
    SELECT DISTINCT ON (transaction_hash) *
    FROM (
        SELECT block_number, ts,
               lower(substr(t.hash, 3)) AS transaction_hash,
               lower(t."from") AS from_address,
               lower(t."to") AS to_address,
               CAST(CAST(CAST(t."value" AS UHUGEINT) AS VARCHAR) || 'e-18' AS DOUBLE) AS value,
               CAST(CAST(CAST(t.gasPrice AS UHUGEINT) AS VARCHAR) || 'e-18' AS DOUBLE) AS gas_price
        FROM tx_rows
    )
),
rc AS (
    SELECT DISTINCT ON (transaction_hash) *
    FROM (
        SELECT lower(substr(transactionHash, 3)) AS transaction_hash,
               CAST(gasUsed AS BIGINT) AS gas_used,
               CAST(status AS BIGINT) = 1 AS succeeded,
               CAST(status AS BIGINT) = 0 AS failed,
               lower(contractAddress) AS contract_address
        FROM raw_receipts
    )
),
transactions_full AS (
    SELECT tx.block_number, tx.ts AS "timestamp", tx.from_address, tx.to_address, tx.value, tx.transaction_hash,
           tx.gas_price, rc.gas_used, tx.gas_price * rc.gas_used AS gas_fee, rc.succeeded, rc.failed, rc.contract_address
    FROM tx JOIN rc USING (transaction_hash)
),
transactions AS (
    SELECT block_number, "timestamp", from_address, to_address, value, transaction_hash, gas_price, gas_used, gas_fee
    FROM transactions_full
)
"""

BUILD_TRANSACTIONS_SQL = TRANSACTIONS_SQL + "SELECT * FROM transactions"
