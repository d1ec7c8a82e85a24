"""Landed logs copied to a clean table, each log written once however often it lands.

A micro-batch keeps, per log (blockNumber, logIndex), its earliest landed
copy, drops logs already in the clean table (looking only at the block
buckets the batch touches) and appends the rest under its own
``batch=<id>`` folder.  A replayed batch rewrites that same folder, so a
restart writes nothing twice.  Streams are read in landing order, so a
log's first written copy is its earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import hex_digits, hex_to_long
from chainlens.operators.dedup import earliest_landed
from chainlens.sources.bucket_store import DEFAULT_BUCKET_WIDTH, read_or_none
from chainlens.sources.schemas import RAW_LOGS_SCHEMA
from chainlens.streaming.sources import landed_stream, run_until_caught_up

LOG_COLUMNS = [f.name for f in RAW_LOGS_SCHEMA.fields]


def _keyed(df: DataFrame, bucket_width: int) -> DataFrame:
    return df.select(
        *LOG_COLUMNS,
        hex_digits("blockNumber").alias("_bn"),
        hex_digits("logIndex").alias("_li"),
        F.floor(hex_to_long("blockNumber") / F.lit(bucket_width)).cast("bigint").alias("block_bucket"),
    )


def clean_logs(spark: SparkSession, output: str) -> DataFrame:
    stored = read_or_none(spark, output)
    if stored is None:
        return spark.createDataFrame([], RAW_LOGS_SCHEMA)
    return stored.select(*LOG_COLUMNS)


def stream_log_dedup(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = earliest_landed(_keyed(batch, bucket_width), ["_bn", "_li"]).persist()
        try:
            buckets = [r[0] for r in fresh.select("block_bucket").distinct().collect()]
            stored = read_or_none(spark, output)
            if stored is not None and buckets:
                seen = _keyed(stored.where(F.col("block_bucket").isin(buckets) & (F.col("batch") < batch_id)), bucket_width)
                fresh_rows = fresh.join(seen.select("_bn", "_li"), ["_bn", "_li"], "left_anti")
            else:
                fresh_rows = fresh
            fresh_rows.select(*LOG_COLUMNS, "block_bucket").write.mode("overwrite").partitionBy("block_bucket").parquet(
                f"{output}/batch={batch_id}"
            )
        finally:
            fresh.unpersist()

    stream = landed_stream(spark, folder, "raw_logs", RAW_LOGS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return clean_logs(spark, output)


# DuckDB statement of the final clean table over the raw views: each log's earliest copy.
CLEAN_LOGS_SQL = """
SELECT address, topics, data, blockNumber, blockHash, transactionHash, transactionIndex, logIndex, landed_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ltrim(lower(substr(blockNumber, 3)), '0'), ltrim(lower(substr(logIndex, 3)), '0') ORDER BY landed_at) AS rn
    FROM raw_logs
) WHERE rn = 1"""
