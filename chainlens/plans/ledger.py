"""The ledger: transactions left-joined with the token's transfers.

One row per (transaction, transfer) pair and one row with NULL log columns for
a transaction without transfers; transfers without a matching transaction are
dropped.  Amounts are rounded for presentation (ether to 2 places, gas price
and fee to 12) and block time is rendered as Europe/Madrid wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.config import LOCAL_TIMEZONE, TOKEN_CONTRACT, TOKEN_DECIMALS, TRANSFER_TOPIC
from chainlens.functions.timecols import epoch_to_local
from chainlens.plans.transactions import build_transactions
from chainlens.plans.transfers import build_token_transfers
from chainlens.session import discard_at_exit, table_path
from chainlens.sources.bucket_store import read_or_none
from chainlens.sources.landed import RawTables

BLOCKS_PER_FOLDER = 10000

LEDGER_COLUMNS = [
    "block_number",
    "unix_timestamp",
    "timestamp",
    "transaction_hash",
    "tx_from_address",
    "tx_to_address",
    "tx_value_eth",
    "tx_gas_price_eth",
    "tx_gas_used",
    "tx_gas_fee_eth",
    "log_from_address",
    "log_to_address",
    "log_value_usdt",
    "log_index",
]


def build_ledger(transactions: DataFrame, transfers: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    logs = transfers.select(
        "transaction_hash",
        "block_number",
        "timestamp",
        F.col("from_address").alias("log_from_address"),
        F.col("to_address").alias("log_to_address"),
        F.col("value_usdt").alias("log_value_usdt"),
        "log_index",
    )
    joined = transactions.join(logs, ["transaction_hash", "block_number", "timestamp"], "left")
    return joined.select(
        "block_number",
        F.col("timestamp").alias("unix_timestamp"),
        epoch_to_local("timestamp", tz).alias("timestamp"),
        "transaction_hash",
        F.col("from_address").alias("tx_from_address"),
        F.col("to_address").alias("tx_to_address"),
        F.round("value", 2).alias("tx_value_eth"),
        F.round("gas_price", 12).alias("tx_gas_price_eth"),
        F.col("gas_used").alias("tx_gas_used"),
        F.round("gas_fee", 12).alias("tx_gas_fee_eth"),
        "log_from_address",
        "log_to_address",
        "log_value_usdt",
        "log_index",
    )


def token_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows that carry a token transfer (zero amounts included)."""
    return ledger.where(F.col("log_value_usdt").isNotNull())


def ledger_from_raw(
    raw: RawTables,
    contract: str = TOKEN_CONTRACT,
    event: str = TRANSFER_TOPIC,
    decimals: int = TOKEN_DECIMALS,
    tz: str = LOCAL_TIMEZONE,
    incomplete: str = "fail",
) -> DataFrame:
    """The ledger from raw tables.  ``incomplete="hold"`` leaves out transactions
    whose receipt and transfers whose block have not landed, instead of failing."""
    transactions = build_transactions(raw.blocks, raw.receipts, missing_receipt=incomplete)
    transfers = build_token_transfers(raw.logs, raw.blocks, contract, event, decimals, missing_block=incomplete)
    return build_ledger(transactions, transfers, tz)


def latest_block_number(blocks: DataFrame) -> int | None:
    """The highest landed block number (one scalar, resolved before planning the range)."""
    from chainlens.functions.hexcodec import hex_to_long

    return blocks.agg(F.max(hex_to_long("number"))).first()[0]


def block_range_ledger(raw: RawTables, lo: int, hi: int, **kwargs) -> DataFrame:
    """Ledger rows of blocks ``lo..hi``; data outside the range is never read into the plan."""
    return ledger_from_raw(restrict_to_blocks(raw, lo, hi), **kwargs)


def write_block_range(rows: DataFrame, output: str, lo: int, hi: int) -> DataFrame:
    """Replace the stored ledger rows of blocks ``lo..hi`` with ``rows`` and read them back.

    The table at ``output`` has one folder per ``BLOCKS_PER_FOLDER`` block
    numbers.  The folders that the range touches are staged in full (their rows
    outside the range and the new ones) and then replaced, so ranges may overlap
    or come back empty.  Read the table with ``read_block_range``.
    """
    spark = rows.sparkSession
    fresh = rows.withColumn("block_bucket", F.floor(F.col("block_number") / BLOCKS_PER_FOLDER).cast("bigint"))
    stored = read_or_none(spark, output)
    emptied: set[int] = set()
    if stored is not None:
        touched = stored.where(F.col("block_bucket").between(lo // BLOCKS_PER_FOLDER, hi // BLOCKS_PER_FOLDER))
        fresh = fresh.unionByName(touched.where(~F.col("block_number").between(lo, hi)))
        emptied = {r[0] for r in touched.select("block_bucket").distinct().collect()}
    staged = table_path(spark, "block-range")  # stays if the replacement fails, as it then holds the only copy
    fresh.hint("rebalance", "block_bucket").write.parquet(staged)
    fresh = spark.read.schema(fresh.schema).parquet(staged)
    emptied -= {r[0] for r in fresh.select("block_bucket").distinct().collect()}
    # Only a folder that is written to is replaced: one that lost all its rows gets a row without a block.
    blanks = spark.createDataFrame([(b,) for b in sorted(emptied)], "block_bucket bigint")
    fresh.unionByName(blanks, allowMissingColumns=True).hint("rebalance", "block_bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("block_bucket").parquet(output)
    discard_at_exit(spark, staged)
    return read_block_range(spark, output, lo, hi) if read_or_none(spark, output) is not None else rows.limit(0)


def read_block_range(spark: SparkSession, output: str, lo: int, hi: int) -> DataFrame:
    """Stored ledger rows of blocks ``lo..hi``; only their folders are read."""
    folders = F.col("block_bucket").between(lo // BLOCKS_PER_FOLDER, hi // BLOCKS_PER_FOLDER)
    return spark.read.parquet(output).where(folders & F.col("block_number").between(lo, hi)).select(*LEDGER_COLUMNS)


def latest_blocks_ledger(raw: RawTables, n: int = 10, **kwargs) -> DataFrame:
    """Ledger rows of the ``n`` highest block numbers up to the newest landed block."""
    top = latest_block_number(raw.blocks)
    if top is None:
        return block_range_ledger(raw, 1, 0, **kwargs)
    return block_range_ledger(raw, top - n + 1, top, **kwargs)


def restrict_to_blocks(raw: RawTables, lo: int, hi: int) -> RawTables:
    """The raw tables limited to blocks ``lo..hi`` before any decoding.

    The range is applied to the raw block numbers first, so data outside it
    (including records that would fail the run) is never read into the plan.
    """
    from chainlens.functions.hexcodec import hex_to_long

    def within(col: str):
        inside = hex_to_long(col).between(lo, hi)
        # Quantities of one length sort like their numbers, so text bounds let Parquet skip row groups.
        # Capital digits sort before small ones; other spellings (0X, leading zeros) are left to the exact test.
        if 0 <= lo <= hi and len(hex(lo)) == len(hex(hi)):
            usual = F.col(col).between(f"0x{lo:X}", hex(hi))
            inside = (usual | F.col(col).startswith("0x0") | F.col(col).startswith("0X")) & inside
        return inside

    return RawTables(
        blocks=raw.blocks.where(within("number")),
        receipts=raw.receipts.where(within("blockNumber")),
        logs=raw.logs.where(within("blockNumber")),
        watchlist=raw.watchlist,
    )


def _duck_round(expr: str, places: int) -> str:
    """DuckDB rounding of a double's shortest decimal form, half away from zero."""
    return f"CAST(CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,28)), {places}) AS VARCHAR) AS DOUBLE)"


def _ledger_sql() -> str:
    from chainlens.plans.transactions import TRANSACTIONS_SQL
    from chainlens.plans.transfers import TOKEN_TRANSFERS_SQL

    return (
        TRANSACTIONS_SQL.rstrip()
        + TOKEN_TRANSFERS_SQL.rstrip()
        + f""",
ledger AS (
    SELECT t.block_number, t."timestamp" AS unix_timestamp,
           CAST(timezone('Europe/Madrid', to_timestamp(t."timestamp")) AS TIMESTAMP) AS "timestamp",
           t.transaction_hash, t.from_address AS tx_from_address, t.to_address AS tx_to_address,
           {_duck_round('t.value', 2)} AS tx_value_eth,
           {_duck_round('t.gas_price', 12)} AS tx_gas_price_eth,
           t.gas_used AS tx_gas_used,
           {_duck_round('t.gas_fee', 12)} AS tx_gas_fee_eth,
           l.from_address AS log_from_address, l.to_address AS log_to_address,
           l.value_usdt AS log_value_usdt, l.log_index
    FROM transactions t
    LEFT JOIN token_transfers l
      ON t.transaction_hash = l.transaction_hash AND t.block_number = l.block_number AND t."timestamp" = l."timestamp"
),
token_ledger AS (
    SELECT * FROM ledger WHERE log_value_usdt IS NOT NULL
)
"""
    )


# DuckDB statement of the ledger and token ledger over the raw views: a WITH
# list that every ledger report's check statement starts from.
LEDGER_SQL = _ledger_sql()

BUILD_LEDGER_SQL = LEDGER_SQL + "SELECT * FROM ledger"
BUILD_TOKEN_LEDGER_SQL = LEDGER_SQL + "SELECT * FROM token_ledger"
LATEST_BLOCKS_LEDGER_SQL = LEDGER_SQL + """
SELECT * FROM ledger WHERE block_number > (SELECT max(CAST(number AS BIGINT)) FROM raw_blocks) - 10"""
