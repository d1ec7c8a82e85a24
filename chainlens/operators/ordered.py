"""As-of and interval joins in one ordered pass, however unevenly the keys are spread.

Both joins put their two sides into one table, sort it and carry the last row of
each side forward.  The table is cut into ranges of keys and order values that
Spark samples to be of equal size, so a key holding a large share of all rows is
worked on by many tasks; the last values of each range are handed to the next.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import scratch_path


def forward_fill(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Each of ``columns`` as its last non-null value up to and including the row, within its key.

    ``order`` must be unique within a key.  The rows are written once, so ranges
    stay the same when a task runs again.
    """
    path = scratch_path(df.sparkSession, "ranges")
    df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = df.sparkSession.read.parquet(path)

    def last_of(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_value")))).alias(c)

    ends = ranges.groupBy("_range", *keys).agg(*map(last_of, columns))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = {c: f"_handed_{c}" for c in columns}
    handed_on = ends.select("_range", *keys, *(F.last(c, ignorenulls=True).over(earlier)["_value"].alias(h) for c, h in handed.items()))
    # Only keys that go on from an earlier range get values, which is one key per range at most.
    handed_on = handed_on.where(reduce(or_, (F.col(h).isNotNull() for h in handed.values())))
    upto = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranges.select(*(F.last(c, ignorenulls=True).over(upto).alias(c) if c in columns else c for c in ranges.columns))
    joined = filled.join(handed_on, ["_range", *keys], "left")
    return joined.select(*(F.coalesce(c, handed[c]).alias(c) if c in columns else c for c in df.columns))


def as_of_join(rows: DataFrame, events: DataFrame, keys: list[str], order: list[str], inclusive: bool = False) -> DataFrame:
    """``rows`` with ``latest``: the last event of the same keys before the row, or NULL.

    ``latest`` is a struct of all columns of ``events`` but the keys.  An event at
    the row's own place counts only if ``inclusive``.  Both sides have ``keys`` and
    ``order``, which is unique within the keys on each side.
    """
    others = [c for c in events.columns if c not in keys]
    sides = (0, 1) if inclusive else (1, 0)
    seen = events.select(*keys, *order, F.lit(sides[0]).alias("_side"), F.struct(*others).alias("latest"))
    asking = rows.select(*keys, *order, F.lit(sides[1]).alias("_side"), F.struct(*rows.columns).alias("_row"))
    filled = forward_fill(seen.unionByName(asking, allowMissingColumns=True), keys, [*order, "_side"], ["latest"])
    return filled.where("_row is not null").select("_row.*", "latest")


def overlaps(left: DataFrame, right: DataFrame, keys: list[str], start: str = "start", end: str = "end") -> DataFrame:
    """All pairs of a left and a right interval of the same keys that share more than a point.

    The intervals of one side, ``[start, end)``, must not overlap each other within
    a key; empty ones are left out.  Then a pair is found where the later of its two
    begins, and there are no more pairs than intervals.  Returns the keys, ``left``
    and ``right`` (structs of all columns but the keys) and ``length``, the shared part.
    """
    sides = {"left": left, "right": right}
    starts = [
        df.where(F.col(start) < F.col(end)).select(
            *keys, F.col(start).alias("_at"), F.lit(name).alias("_side"), F.struct(*(c for c in df.columns if c not in keys)).alias(name)
        )
        for name, df in sides.items()
    ]
    met = forward_fill(starts[0].unionByName(starts[1], allowMissingColumns=True), keys, ["_at", "_side"], [*sides])
    length = F.least(f"left.{end}", f"right.{end}") - F.greatest(f"left.{start}", f"right.{start}")
    return met.where("left is not null and right is not null").select(*keys, "left", "right", length.alias("length")).where("length > 0")
