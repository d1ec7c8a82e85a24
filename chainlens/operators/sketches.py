"""Approximate aggregates with stated error bounds, all mergeable across tasks.

``percentile_approx`` (Greenwald-Khanna) has rank error n / accuracy;
``approx_count_distinct`` (HyperLogLog++) has the given relative standard
deviation.  Both build per-task sketches and merge them, so a single pass
over any amount of data needs memory independent of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, column: str, quantiles: list[float], out_col: str, rank_error: float = 0.001) -> DataFrame:
    """One row per quantile: a value of ``column`` whose rank is within ``rank_error * n`` of q * n."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    sketch = df.agg(F.percentile_approx(column, quantiles, accuracy).alias("_values"))
    zipped = sketch.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_values").alias("v"))).alias("p"))
    return zipped.select(F.col("p.q").alias("quantile"), F.col("p.v").alias(out_col))


def approx_distinct(df: DataFrame, column: str, out_col: str, group: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    agg = F.approx_count_distinct(column, rsd).alias(out_col)
    return df.groupBy(*group).agg(agg) if group else df.agg(agg)
