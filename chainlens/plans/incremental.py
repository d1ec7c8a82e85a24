"""A stored ledger kept current from newly landed raw records.

Layout under the store folder::

    raw/<table>/batch=<id>/block_bucket=<b>/   landed rows of each batch (``BucketStore``)
    ledger/block_bucket=<b>/                    the ledger, one folder per bucket of block numbers
    commits/batch=<id>/                         committed batches and their landed_at marks

A batch stores its raw rows, then recomputes every ledger bucket it touches
from all raw rows stored for that bucket (dynamic partition overwrite), and
only then commits its mark.  A ledger bucket is thus a pure function of the
stored raw rows: a run stopped at any point and started again converges to
the same table, with no row lost or repeated.  Transactions whose receipt or
block has not landed are held back and appear once it lands, because the
arrival touches the same bucket again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.plans.ledger import LEDGER_COLUMNS, ledger_from_raw
from chainlens.sources.bucket_store import DEFAULT_BUCKET_WIDTH, BucketStore, CommitLog, read_or_none
from chainlens.sources.landed import RawTables
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA

LEDGER_SCHEMA = (
    "block_number bigint, unix_timestamp bigint, timestamp timestamp_ntz, transaction_hash string, "
    "tx_from_address string, tx_to_address string, tx_value_eth double, tx_gas_price_eth double, tx_gas_used bigint, "
    "tx_gas_fee_eth double, log_from_address string, log_to_address string, log_value_usdt decimal(38,2), log_index bigint"
)


class LedgerStore:
    def __init__(self, spark: SparkSession, path: str, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.path = path.rstrip("/")
        self.raw = BucketStore(spark, f"{self.path}/raw", bucket_width)
        self.commits = CommitLog(spark, f"{self.path}/commits")

    def merge(self, batch: RawTables, batch_id: int, mark: int | None) -> None:
        """Merge one batch of landed raw rows, then commit it."""
        touched = set(self.raw.append("raw_blocks", batch.blocks, "number", batch_id))
        touched |= set(self.raw.append("raw_receipts", batch.receipts, "blockNumber", batch_id))
        touched |= set(self.raw.append("raw_logs", batch.logs, "blockNumber", batch_id))
        buckets = sorted(touched)
        if buckets:
            stored = RawTables(
                blocks=self.raw.read("raw_blocks", RAW_BLOCKS_SCHEMA, buckets, batch_id),
                receipts=self.raw.read("raw_receipts", RAW_RECEIPTS_SCHEMA, buckets, batch_id),
                logs=self.raw.read("raw_logs", RAW_LOGS_SCHEMA, buckets, batch_id),
            )
            rows = ledger_from_raw(stored, incomplete="hold")
            # A touched bucket's rows only grow as more records land, so every
            # touched bucket that had rows before is rewritten here.
            (
                rows.withColumn("block_bucket", self.raw.bucket_of(F.col("block_number")))
                .hint("rebalance", "block_bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("block_bucket")
                .parquet(f"{self.path}/ledger")
            )
        self.commits.commit(batch_id, mark)

    def ledger(self) -> DataFrame:
        stored = read_or_none(self.spark, f"{self.path}/ledger")
        if stored is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return stored.select(*LEDGER_COLUMNS)


def landed_between(raw: RawTables, after: int | None, upto: int) -> RawTables:
    """Raw rows landed in ``(after, upto]`` epoch microseconds (``after`` None: from the start)."""

    def cut(df: DataFrame) -> DataFrame:
        cond = F.col("landed_at") <= F.timestamp_micros(F.lit(upto))
        if after is not None:
            cond = cond & (F.col("landed_at") > F.timestamp_micros(F.lit(after)))
        return df.where(cond)

    return RawTables(blocks=cut(raw.blocks), receipts=cut(raw.receipts), logs=cut(raw.logs), watchlist=raw.watchlist)


def latest_landing(raw: RawTables) -> int | None:
    """The newest landed_at across the raw tables, in epoch microseconds (one scalar)."""
    marks = [df.agg(F.max(F.unix_micros("landed_at"))).first()[0] for df in (raw.blocks, raw.receipts, raw.logs)]
    marks = [m for m in marks if m is not None]
    return max(marks) if marks else None


def incremental_ledger_merge(store: LedgerStore, raw: RawTables, upto: int | None = None) -> DataFrame:
    """One run: merge the raw rows landed after the last committed mark (up to ``upto``,
    default the newest landed row) into the stored ledger, then commit the new mark."""
    last_id, last_mark = store.commits.last()
    upto = upto if upto is not None else latest_landing(raw)
    if upto is None or (last_mark is not None and upto <= last_mark):
        return store.ledger()
    store.merge(landed_between(raw, last_mark, upto), last_id + 1, upto)
    return store.ledger()
