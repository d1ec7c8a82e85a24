"""Rows seen from each of their two parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_party(df: DataFrame, sender: str, receiver: str) -> DataFrame:
    """Each row once for its sender and, when it has one, once for its receiver.

    Adds ``address`` and ``is_sender``.  The input is read once, unlike a union
    of both sides.
    """
    sides = F.array(
        F.struct(F.col(sender).alias("address"), F.lit(True).alias("is_sender")),
        F.struct(F.col(receiver).alias("address"), F.lit(False).alias("is_sender")),
    )
    exploded = df.withColumn("_side", F.explode(sides)).where("_side.is_sender OR _side.address IS NOT NULL")
    return exploded.select("_side.address", "_side.is_sender", *df.columns)
