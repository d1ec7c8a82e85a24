"""Alerts raised as blocks land: watchlisted parties and slow blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.config import LOCAL_TIMEZONE, SLOW_BLOCK_SECONDS
from chainlens.functions.addresses import clean_watchlist
from chainlens.functions.hexcodec import digits_to_eth, hex_digits, hex_to_long, strip_hash
from chainlens.functions.timecols import epoch_to_local
from chainlens.operators.parties import by_party
from chainlens.sources.bucket_store import DEFAULT_BUCKET_WIDTH, read_or_none
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA
from chainlens.streaming.sources import landed_stream, run_until_caught_up

ALERT_SCHEMA = "transaction_hash string, role string, address string, block_number bigint, value_eth double"
SLOW_SCHEMA = "block_number bigint, timestamp timestamp_ntz, unix_timestamp bigint, unix_prev_timestamp bigint, time_diff_in_seconds bigint"


def watchlist_alerts(blocks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Alerts of a (streaming or static) block table against a static watchlist."""
    listed = clean_watchlist(watchlist)
    fields = ["hash", "from", "to", "value"]
    tx = blocks.select(
        hex_to_long("number").alias("block_number"),
        F.explode(F.arrays_zip(*[F.col(f"transactions.{f}").alias(f) for f in fields])).alias("t"),
    ).select(
        strip_hash("t.hash").alias("transaction_hash"),
        "block_number",
        F.lower("t.from").alias("sender"),
        F.lower("t.to").alias("receiver"),
        hex_digits("t.value").alias("_value_digits"),
    ).select("transaction_hash", "block_number", "sender", "receiver", digits_to_eth(F.col("_value_digits")).alias("value_eth"))
    role = F.when(F.col("is_sender"), "sender").otherwise("receiver").alias("role")
    return by_party(tx, "sender", "receiver").join(listed, "address").select("transaction_hash", role, "address", "block_number", "value_eth")


def stream_watchlist_alerts(spark: SparkSession, folder: str, watchlist: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """One alert per transaction and role, appended to a Parquet table.

    Landed copies of a block are dropped by streaming deduplication on
    (transaction_hash, role); the state holds one key per alert, and the file
    sink with its checkpoint writes each alert once across restarts.
    """
    blocks = landed_stream(spark, folder, "raw_blocks", RAW_BLOCKS_SCHEMA)
    alerts = watchlist_alerts(blocks, watchlist).dropDuplicates(["transaction_hash", "role"])
    run_until_caught_up(alerts.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    stored = read_or_none(spark, output)
    return stored.select(*[c.split()[0] for c in ALERT_SCHEMA.split(", ")]) if stored is not None else spark.createDataFrame([], ALERT_SCHEMA)


def stream_slow_block_alerts(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    threshold_s: int = SLOW_BLOCK_SECONDS,
    tz: str = LOCAL_TIMEZONE,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An alert for block n once n - 1 and n have both landed (in either order) more
    than ``threshold_s`` apart.

    Each micro-batch stores the times of blocks not seen before, by bucket of
    block numbers, and compares neighbours of which at least one is new; only
    the buckets it touches are read.  Copies that land later add nothing.  A
    replayed batch rewrites its own folders, so a restart repeats no alert.
    """
    times, alerts = f"{output}/times", f"{output}/alerts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select(hex_to_long("number").alias("n"), hex_to_long("timestamp").alias("ts")).where("n IS NOT NULL")
        landed = landed.groupBy("n").agg(F.min("ts").alias("ts")).withColumn("block_bucket", F.floor(F.col("n") / bucket_width).cast("bigint"))
        stored = read_or_none(spark, times)
        if stored is not None:
            landed = landed.join(stored.where(F.col("batch") < batch_id).select("block_bucket", "n"), ["block_bucket", "n"], "left_anti")
        landed.write.mode("overwrite").partitionBy("block_bucket").parquet(f"{times}/batch={batch_id}")
        fresh = read_or_none(spark, f"{times}/batch={batch_id}")
        if fresh is None:
            return
        touched = {r[0] + side for r in fresh.select("block_bucket").distinct().collect() for side in (-1, 0, 1)}
        known = spark.read.parquet(times).where(F.col("block_bucket").isin(sorted(touched)) & (F.col("batch") <= batch_id))
        before = known.select((F.col("n") + 1).alias("n"), F.col("ts").alias("unix_prev_timestamp"), F.col("batch").alias("prev_batch"))
        slow = known.join(before, "n").where(
            (F.greatest("batch", "prev_batch") == batch_id) & (F.col("ts") - F.col("unix_prev_timestamp") > threshold_s)
        )
        slow.select(
            F.col("n").alias("block_number"),
            epoch_to_local("ts", tz).alias("timestamp"),
            F.col("ts").alias("unix_timestamp"),
            "unix_prev_timestamp",
            (F.col("ts") - F.col("unix_prev_timestamp")).alias("time_diff_in_seconds"),
        ).write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    blocks = landed_stream(spark, folder, "raw_blocks", RAW_BLOCKS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(blocks.select("number", "timestamp").writeStream.foreachBatch(write_batch), checkpoint)
    raised = read_or_none(spark, alerts)
    if raised is None:
        return spark.createDataFrame([], SLOW_SCHEMA)
    return raised.select("block_number", "timestamp", "unix_timestamp", "unix_prev_timestamp", "time_diff_in_seconds")


# DuckDB statement of the final alert table over the raw views.
WATCHLIST_ALERTS_SQL = """
WITH listed AS (
    SELECT DISTINCT lower(trim(address)) AS address FROM watchlist
    WHERE regexp_full_match(lower(trim(address)), '0x[0-9a-f]{40}')
),
tx AS (
    SELECT lower(substr(t.hash, 3, 64)) AS transaction_hash, CAST(number AS BIGINT) AS block_number,
           lower(t."from") AS sender, lower(t."to") AS receiver,
           CAST(CAST(CAST(t."value" AS UHUGEINT) AS VARCHAR) || 'e-18' AS DOUBLE) AS value_eth
    FROM (SELECT number, unnest(transactions) AS t FROM raw_blocks)
)
SELECT DISTINCT transaction_hash, 'sender' AS role, sender AS address, block_number, value_eth FROM tx JOIN listed ON sender = listed.address
UNION
SELECT DISTINCT transaction_hash, 'receiver', receiver, block_number, value_eth FROM tx JOIN listed ON receiver = listed.address"""
