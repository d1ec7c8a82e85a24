"""Explicit schemas of the landed raw tables (JSON-RPC wire form).

Every quantity is a ``0x``-prefixed hex string; ``landed_at`` is when the record
was written to the landing area.  Reading with these schemas avoids inference
and lets Parquet prune the columns a plan does not use (for example the long
``input`` call data of transactions).
"""

from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

TRANSACTION_SCHEMA = StructType(
    [
        StructField("hash", StringType()),
        StructField("nonce", StringType()),
        StructField("transactionIndex", StringType()),
        StructField("from", StringType()),
        StructField("to", StringType()),
        StructField("value", StringType()),
        StructField("gas", StringType()),
        StructField("gasPrice", StringType()),
        StructField("input", StringType()),
    ]
)

RAW_BLOCKS_SCHEMA = StructType(
    [
        StructField("number", StringType()),
        StructField("hash", StringType()),
        StructField("parentHash", StringType()),
        StructField("timestamp", StringType()),
        StructField("miner", StringType()),
        StructField("transactions", ArrayType(TRANSACTION_SCHEMA)),
        StructField("landed_at", TimestampType()),
    ]
)

RAW_RECEIPTS_SCHEMA = StructType(
    [
        StructField("transactionHash", StringType()),
        StructField("blockNumber", StringType()),
        StructField("blockHash", StringType()),
        StructField("transactionIndex", StringType()),
        StructField("from", StringType()),
        StructField("to", StringType()),
        StructField("gasUsed", StringType()),
        StructField("cumulativeGasUsed", StringType()),
        StructField("effectiveGasPrice", StringType()),
        StructField("status", StringType()),
        StructField("contractAddress", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

RAW_LOGS_SCHEMA = StructType(
    [
        StructField("address", StringType()),
        StructField("topics", ArrayType(StringType())),
        StructField("data", StringType()),
        StructField("blockNumber", StringType()),
        StructField("blockHash", StringType()),
        StructField("transactionHash", StringType()),
        StructField("transactionIndex", StringType()),
        StructField("logIndex", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

RAW_HEADERS_SCHEMA = StructType(
    [
        StructField("number", StringType()),
        StructField("hash", StringType()),
        StructField("parentHash", StringType()),
        StructField("timestamp", StringType()),
        StructField("baseFeePerGas", StringType()),
        StructField("gasUsed", StringType()),
        StructField("gasLimit", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

WATCHLIST_SCHEMA = StructType(
    [
        StructField("address", StringType()),
        StructField("label", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

# Columns the landing area promises to be filled, per raw table.
REQUIRED_COLUMNS = {
    "raw_blocks": ["number", "hash", "parentHash", "timestamp", "miner", "transactions", "landed_at"],
    "raw_receipts": [
        "transactionHash",
        "blockNumber",
        "blockHash",
        "transactionIndex",
        "from",
        "gasUsed",
        "cumulativeGasUsed",
        "effectiveGasPrice",
        "status",
        "landed_at",
    ],
    "raw_logs": ["address", "topics", "data", "blockNumber", "blockHash", "transactionHash", "transactionIndex", "logIndex", "landed_at"],
}

# Block header columns kept by streaming state (blocks without their transactions).
BLOCK_HEADER_SCHEMA = StructType([f for f in RAW_BLOCKS_SCHEMA.fields if f.name in ("number", "timestamp", "landed_at")])
