"""Bursts of activity per sender, kept current as blocks land in any order.

A watermark would drop blocks that land days late, so sessions are not held as
streaming state.  Each micro-batch stores the senders of its blocks by bucket of
block numbers and groups the buckets that it touches anew, each on its own.
Neighbouring parts of one session are then joined over these much fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chainlens.functions.hexcodec import hex_to_long
from chainlens.sources.bucket_store import DEFAULT_BUCKET_WIDTH, BucketStore, read_or_none
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA
from chainlens.streaming.sources import landed_stream, run_until_caught_up

SESSION_SCHEMA = "address string, session_start timestamp, session_end timestamp, n_transactions bigint"
SENDERS_SCHEMA = StructType([StructField("number", StringType()), StructField("timestamp", StringType()), StructField("senders", ArrayType(StringType()))])


def join_sessions(parts: DataFrame, gap_s: int, group: list[str]) -> DataFrame:
    """Join parts (``start``, ``end`` in seconds, ``n``) of a group that are at most ``gap_s`` apart."""
    ordered = Window.partitionBy(*group).orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.withColumn("_begins", F.coalesce(F.col("start") - reached > gap_s, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_session", F.sum("_begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "_session").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")).drop("_session")


def bucket_sessions(blocks: DataFrame, gap_s: int, bucket_width: int) -> DataFrame:
    """Sessions within each bucket of blocks.

    Transactions are first counted per sender and block time, so the rows of a
    busy sender are no more than the blocks of a bucket.
    """
    number = hex_to_long("number")
    once = blocks.select(number.alias("n"), hex_to_long("timestamp").alias("start"), "senders").dropDuplicates(["n"])
    bucket = F.floor(F.col("n") / bucket_width).cast("bigint").alias("block_bucket")
    sent = once.select(bucket, "start", F.explode("senders").alias("sender"))
    counted = sent.groupBy("block_bucket", F.lower("sender").alias("address"), "start").agg(F.count(F.lit(1)).alias("n"))
    return join_sessions(counted.withColumn("end", F.col("start")), gap_s, ["block_bucket", "address"])


def stream_address_sessions(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    gap_s: int = 600,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Write and return the table of sessions of all blocks landed so far.

    Two transactions of an address belong together when their block times are at
    most ``gap_s`` apart, or linked by others that are.  A replayed batch rewrites
    what it wrote, so a restart neither loses nor repeats a transaction.
    """
    store, parts_path, sessions_path = BucketStore(spark, f"{output}/_raw", bucket_width), f"{output}/parts", f"{output}/sessions"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        senders = batch.select("number", "timestamp", F.col("transactions.from").alias("senders"))
        touched = store.append("raw_blocks", senders, "number", batch_id)
        if touched:
            stored = store.read("raw_blocks", SENDERS_SCHEMA, touched, batch_id)
            parts = bucket_sessions(stored, gap_s, bucket_width).hint("rebalance", "block_bucket")
            parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block_bucket").parquet(parts_path)

    blocks = landed_stream(spark, folder, "raw_blocks", RAW_BLOCKS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(blocks.select("number", "timestamp", "transactions").writeStream.foreachBatch(on_batch), checkpoint)
    parts = read_or_none(spark, parts_path)
    if parts is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    sessions = join_sessions(parts.drop("block_bucket"), gap_s, ["address"])
    sessions.select(
        "address", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"), F.col("n").alias("n_transactions")
    ).write.mode("overwrite").parquet(sessions_path)
    return spark.read.parquet(sessions_path)


# DuckDB statement of the final table over the raw views.
ADDRESS_SESSIONS_SQL = """
WITH blk AS (SELECT DISTINCT ON (CAST(number AS BIGINT)) CAST("timestamp" AS BIGINT) AS ts, transactions FROM raw_blocks),
sent AS (SELECT ts, lower(t."from") AS address FROM (SELECT ts, unnest(transactions) AS t FROM blk)),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY address ORDER BY ts), 601) > 600 AS begins FROM sent),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT address, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end, count(*) AS n_transactions
FROM numbered GROUP BY address, session"""
