"""Top-k building blocks.

``top_k_rows`` plans as ``TakeOrderedAndProject``: every task keeps only its k
best rows, so memory stays O(k) per task however large the input.
``per_group_top_k`` filters a ``row_number`` window, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task forwards at most
k rows per group, so even a group holding a third of all rows reaches its
final task as k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_counts(
    df: DataFrame,
    key: str,
    k: int,
    count_name: str = "n_transactions",
    min_count: int | None = None,
    count_expr: Column | None = None,
) -> DataFrame:
    """Groups by ``key`` with the k largest counts, ties by key ascending, NULL last."""
    agg = df.groupBy(key).agg((count_expr if count_expr is not None else F.count(F.lit(1))).alias(count_name))
    if min_count is not None:
        agg = agg.where(F.col(count_name) >= min_count)
    return agg.orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last()).limit(k)


def per_group_top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
