"""Append-only store of landed raw rows, partitioned by batch and block bucket.

``<path>/<table>/batch=<id>/block_bucket=<b>/``.  Writing a batch rewrites
only its own ``batch=<id>`` folder, so replaying a batch after a stop is
harmless; reading a set of buckets prunes to their folders.  Stateful jobs
(incremental and streaming) keep their state here and recompute whatever a
batch touches from it, which makes every derived result a function of the
rows stored so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chainlens.functions.hexcodec import hex_to_long

DEFAULT_BUCKET_WIDTH = 10000


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder that is not there, or to which a batch without rows was written.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class BucketStore:
    def __init__(self, spark: SparkSession, path: str, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_width = bucket_width

    def bucket_of(self, block_number: F.Column) -> F.Column:
        return F.floor(block_number / F.lit(self.bucket_width)).cast("bigint")

    def append(self, table: str, rows: DataFrame, number_col: str, batch_id: int) -> list[int]:
        """Stores one batch of ``table`` rows; returns the block buckets it touched."""
        out = f"{self.path}/{table}/batch={batch_id}"
        rows.withColumn("block_bucket", self.bucket_of(hex_to_long(number_col))).write.mode("overwrite").partitionBy(
            "block_bucket"
        ).parquet(out)
        stored = read_or_none(self.spark, out)
        if stored is None:
            return []
        # The distinct buckets of one batch: a short list of integers.
        return sorted(r[0] for r in stored.select("block_bucket").distinct().collect() if r[0] is not None)

    def read(self, table: str, schema: StructType, buckets: list[int] | None = None, upto_batch: int | None = None) -> DataFrame:
        """Stored rows of ``table`` (all batches up to ``upto_batch``), limited to ``buckets``."""
        df = read_or_none(self.spark, f"{self.path}/{table}")
        if df is None:
            return self.spark.createDataFrame([], schema)
        if buckets is not None:
            df = df.where(F.col("block_bucket").isin(buckets))
        if upto_batch is not None:
            df = df.where(F.col("batch") <= upto_batch)
        return df.select(*[f.name for f in schema.fields])


class CommitLog:
    """Ids and landed_at marks of committed batches, written after a batch's output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last(self) -> tuple[int, int | None]:
        commits = read_or_none(self.spark, self.path)
        if commits is None:
            return -1, None
        row = commits.orderBy(F.col("batch").desc()).select("batch", "mark").first()
        return (row["batch"], row["mark"]) if row else (-1, None)

    def commit(self, batch_id: int, mark: int | None) -> None:
        self.spark.createDataFrame([(mark,)], "mark bigint").write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
