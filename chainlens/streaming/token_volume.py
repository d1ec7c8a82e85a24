"""Token transfers and volume per minute of block time, with late transfers set aside.

A transfer is late when its log first landed more than ``lateness`` after the
end of its minute.  Late transfers are counted, not dropped, so a watermark
(which would discard them silently) does not fit; instead each micro-batch
stores its raw rows by block bucket and recomputes the per-minute partial
sums of the buckets it touched from all stored rows (earliest landed copy of
each log, block time from the stored headers).  The result sums the partials
of every bucket, so a minute split across two buckets is still one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.config import TOKEN_CONTRACT, TOKEN_DECIMALS, TRANSFER_TOPIC
from chainlens.functions.hexcodec import hex_to_long
from chainlens.plans.transfers import build_token_transfers
from chainlens.sources.bucket_store import DEFAULT_BUCKET_WIDTH, BucketStore, read_or_none
from chainlens.sources.schemas import BLOCK_HEADER_SCHEMA, RAW_LOGS_SCHEMA
from chainlens.streaming.ledger_stream import landed_union_stream, split_batch
from chainlens.streaming.sources import run_until_caught_up

VOLUME_SCHEMA = "window_start timestamp, n_transfers bigint, volume_usdt decimal(38,2), n_late bigint"


def minute_volumes(
    blocks: DataFrame, logs: DataFrame, lateness_s: int, contract: str, event: str, decimals: int, bucket_width: int
) -> DataFrame:
    """Per block bucket and UTC minute of block time: on-time transfer count and
    volume, and the count of late transfers."""
    first_landed = logs.groupBy(hex_to_long("blockNumber").alias("block_number"), hex_to_long("logIndex").alias("log_index")).agg(
        F.min(F.unix_micros("landed_at")).alias("first_landed")
    )
    transfers = build_token_transfers(logs, blocks, contract, event, decimals, missing_block="hold")
    t = transfers.join(first_landed, ["block_number", "log_index"])
    minute = F.floor(F.col("timestamp") / 60) * 60
    late = F.col("first_landed") > (minute + 60 + lateness_s) * 1000000
    bucket = F.floor(F.col("block_number") / F.lit(bucket_width)).cast("bigint")
    return t.groupBy(bucket.alias("block_bucket"), minute.alias("_minute")).agg(
        F.count(F.when(~late, 1)).alias("n_transfers"),
        F.sum(F.when(~late, F.col("value_usdt"))).alias("volume_usdt"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def read_minute_volumes(spark: SparkSession, partials_path: str) -> DataFrame:
    partials = read_or_none(spark, partials_path)
    if partials is None:
        return spark.createDataFrame([], VOLUME_SCHEMA)
    sums = partials.groupBy("_minute").agg(
        F.sum("n_transfers").cast("bigint").alias("n_transfers"),
        F.coalesce(F.sum("volume_usdt"), F.lit(0)).cast("decimal(38,2)").alias("volume_usdt"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )
    return sums.select(F.timestamp_seconds("_minute").alias("window_start"), "n_transfers", "volume_usdt", "n_late")


def stream_token_volume_per_minute(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    lateness_s: int = 3600,
    contract: str = TOKEN_CONTRACT,
    event: str = TRANSFER_TOPIC,
    decimals: int = TOKEN_DECIMALS,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    store = BucketStore(spark, f"{output}/_raw", bucket_width)
    partials_path = f"{output}/partials"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raw = split_batch(batch)
        token_logs = raw.logs.where((F.lower("address") == contract.lower()) & (F.lower(F.get("topics", 0)) == event.lower()))
        touched = set(store.append("raw_blocks", raw.blocks.select("number", "timestamp", "landed_at"), "number", batch_id))
        touched |= set(store.append("raw_logs", token_logs, "blockNumber", batch_id))
        if not touched:
            return
        buckets = sorted(touched)
        blocks = store.read("raw_blocks", BLOCK_HEADER_SCHEMA, buckets, batch_id)
        logs = store.read("raw_logs", RAW_LOGS_SCHEMA, buckets, batch_id)
        partial = minute_volumes(blocks, logs, lateness_s, contract, event, decimals, bucket_width)
        # Partials of the touched buckets are recomputed from all their stored rows and replace the old ones.
        partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block_bucket").parquet(partials_path)

    run_until_caught_up(landed_union_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(on_batch), checkpoint)
    return read_minute_volumes(spark, partials_path)


def _minute_volume_sql() -> str:
    from chainlens.plans.transactions import TRANSACTIONS_SQL
    from chainlens.plans.transfers import TOKEN_TRANSFERS_SQL

    return TRANSACTIONS_SQL.rstrip() + TOKEN_TRANSFERS_SQL.rstrip() + """,
first_landed AS (
    SELECT CAST(blockNumber AS BIGINT) AS block_number, CAST(logIndex AS BIGINT) AS log_index, epoch_us(min(landed_at)) AS first
    FROM raw_logs GROUP BY 1, 2
),
t AS (
    SELECT tt.*, (tt."timestamp" // 60) * 60 AS minute, first > ((tt."timestamp" // 60) * 60 + 60 + 3600) * CAST(1000000 AS BIGINT) AS late
    FROM token_transfers tt JOIN first_landed USING (block_number, log_index)
)
SELECT to_timestamp(minute) AS window_start, count(*) FILTER (WHERE NOT late) AS n_transfers,
       CAST(coalesce(sum(value_usdt) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS volume_usdt,
       count(*) FILTER (WHERE late) AS n_late
FROM t GROUP BY minute"""


# DuckDB statement of the final per-minute table over the raw views.
MINUTE_VOLUME_SQL = _minute_volume_sql()
