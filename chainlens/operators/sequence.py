"""Ordered operations over a whole table without a single-partition window.

An unpartitioned window (``LAG(...) OVER (ORDER BY block_number)``) moves every
row into one task.  These operators split the order key into fixed-width
buckets, run the window inside each bucket in parallel, and patch the first
rows of each bucket from a tiny one-row-per-bucket summary.  The result equals
the global window exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 8192


def _bucket(order_col: str, width: int):
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def global_lag(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    prefix: str = "prev_",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    group: list[str] | None = None,
) -> DataFrame:
    """Adds ``prefix + c`` for ``order_col`` and each value column: the previous row's value
    in ascending ``order_col`` (unique per row, within ``group`` if given), NULL for the first row.

    With ``group`` this is ``LAG`` partitioned by the group, but a group holding
    a large share of all rows is still spread over its buckets of ``order_col``.
    """
    keys = list(group or [])
    cols = [order_col] + [c for c in value_cols if c != order_col]
    d = df.withColumn("_bucket", _bucket(order_col, bucket_width))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))
    # One row per non-empty bucket: its last row, and the last row of the bucket before it.
    tails = d.groupBy(*keys, "_bucket").agg(F.max(F.struct(*cols)).alias("_tail"))
    tails = tails.withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_bucket")))
    d = d.join(tails.select(*keys, "_bucket", "_prev_tail"), [*keys, "_bucket"], "left")
    first_in_bucket = F.col(f"_lag_{order_col}").isNull()
    for c in cols:
        d = d.withColumn(prefix + c, F.when(first_in_bucket, F.col("_prev_tail")[c]).otherwise(F.col(f"_lag_{c}")))
    return d.drop("_bucket", "_prev_tail", *[f"_lag_{c}" for c in cols])


def global_row_index(df: DataFrame, order_col: str, index_col: str = "_idx", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Adds the 0-based position of each row in ascending ``order_col`` (unique per row)."""
    d = df.withColumn("_bucket", _bucket(order_col, bucket_width))
    counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col)
    d = d.join(counts, "_bucket", "left").withColumn(index_col, F.col("_offset") + F.row_number().over(in_bucket) - 1)
    return d.drop("_bucket", "_offset")


def running_totals(
    df: DataFrame, group: list[str], order: list[str], totals: dict[str, str], bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Adds, for each ``value column: total column`` of ``totals``, the sum of the group's rows
    up to and including each row in ascending ``order`` (unique within the group).

    The first order column is cut into buckets, so a group holding a large share
    of all rows is summed in many tasks.
    """
    d = df.withColumn("_bucket", _bucket(order[0], bucket_width))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = d.groupBy(*group, "_bucket").agg(*[F.sum(c).alias(f"_sum_{c}") for c in totals])
    starts = sums.select(*group, "_bucket", *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_start_{c}") for c in totals])
    d = d.join(starts, [*group, "_bucket"])
    upto = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return d.select(*df.columns, *[(F.col(f"_start_{c}") + F.sum(c).over(upto)).alias(total) for c, total in totals.items()])


def running_minimum(
    df: DataFrame, group: list[str], order: list[str], column: str, out_col: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Adds ``out_col``: the smallest value of ``column`` among the group's rows before each row
    in ascending ``order`` (unique within the group), NULL for the first.

    Cut into buckets like ``running_totals``.
    """
    d = df.withColumn("_bucket", _bucket(order[0], bucket_width))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lows = d.groupBy(*group, "_bucket").agg(F.min(column).alias("_low"))
    lows = lows.select(*group, "_bucket", F.min("_low").over(earlier).alias("_start"))
    before = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.join(lows, [*group, "_bucket"])
    return d.select(*df.columns, F.least("_start", F.min(column).over(before)).alias(out_col))


def rolling_mean_rows(
    df: DataFrame, order_col: str, value_col: str, n_rows: int, out_col: str, chunk_rows: int = 65536
) -> DataFrame:
    """Mean of ``value_col`` over each row and up to ``n_rows - 1`` rows before it in
    ascending ``order_col``.

    Rows are numbered globally, cut into chunks of ``chunk_rows`` and the last
    ``n_rows - 1`` rows of each chunk are copied into the next one as a halo, so
    every frame lies inside one chunk.
    """
    if n_rows > chunk_rows:
        chunk_rows = n_rows
    d = global_row_index(df, order_col, "_idx")
    d = d.withColumn("_chunk", F.floor(F.col("_idx") / F.lit(chunk_rows)).cast("bigint"))
    halo = d.where(F.pmod(F.col("_idx"), F.lit(chunk_rows)) >= chunk_rows - (n_rows - 1)).withColumn("_chunk", F.col("_chunk") + 1)
    both = d.withColumn("_own", F.lit(True)).unionByName(halo.withColumn("_own", F.lit(False)))
    frame = Window.partitionBy("_chunk").orderBy("_idx").rowsBetween(-(n_rows - 1), 0)
    out = both.withColumn(out_col, F.avg(value_col).over(frame)).where(F.col("_own"))
    return out.drop("_idx", "_chunk", "_own")
