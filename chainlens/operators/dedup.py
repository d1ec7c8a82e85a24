"""Dropping landed copies.

Records can land more than once: as exact copies or again later with a newer
``landed_at``.  Copies agree on every other column, so a copy is identified by
the record's key alone.  Both operators are aggregations with a map-side
partial step, so even a record that landed a huge number of times is
collapsed inside each map task before anything is shuffled; the shuffle is on
the record key, which a later join on the same key reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_landed_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key (any one of its copies)."""
    return df.dropDuplicates(keys)


def earliest_landed(df: DataFrame, keys: list[str], landed_col: str = "landed_at") -> DataFrame:
    """One row per key: the copy with the earliest landing time."""
    others = [c for c in df.columns if c not in keys and c != landed_col]
    first = df.groupBy(*keys).agg(
        F.min(landed_col).alias(landed_col),
        *([F.min_by(F.struct(*others), F.col(landed_col)).alias("_copy")] if others else []),
    )
    return first.select(*[F.col(f"_copy.{c}") if c in others else F.col(c) for c in df.columns])
