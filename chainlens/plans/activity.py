"""Active addresses by day, size and direction, from stored daily summaries that can be merged.

A summary holds a HyperLogLog sketch of the addresses in each cell of a day, a few
kilobytes however many there are.  Sketches of any days, sizes and directions
merge without counting an address twice, so subtotals and longer periods are
answered without the transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.config import LOCAL_TIMEZONE
from chainlens.functions.timecols import epoch_to_local
from chainlens.operators.parties import by_party

#: log2 of the sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_summaries(transactions: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """Per local day, size class and direction, a sketch of the active addresses.

    ``transactions`` carry ``value_wei``.  The size class is the power of ten of the
    ether value, as text, or ``zero``.
    """
    wei = F.col("value_wei")
    size = F.when(wei == "0", "zero").otherwise((F.length(wei) - 19).cast("string"))
    moves = transactions.select("from_address", "to_address", F.to_date(epoch_to_local("timestamp", tz)).alias("day"), size.alias("size_class"))
    direction = F.when(F.col("is_sender"), "sent").otherwise("received")
    sides = by_party(moves, "from_address", "to_address").withColumn("direction", direction)
    return sides.groupBy("day", "size_class", "direction").agg(F.hll_sketch_agg("address", SKETCH_SIZE).alias("addresses"))


def write_daily_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries by day; the days given replace their earlier summaries, others stay."""
    summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_daily_summaries(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Stored summaries of a period; only its days are read."""
    stored = spark.read.schema("size_class string, direction string, addresses binary, day date").parquet(path)
    if first:
        stored = stored.where(F.col("day") >= F.lit(first))
    return stored.where(F.col("day") <= F.lit(last)) if last else stored


def activity_cube(summaries: DataFrame) -> DataFrame:
    """Distinct addresses of every cell and of every subtotal, where what is summed over is NULL."""
    cells = summaries.cube("day", "size_class", "direction")
    return cells.agg(F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("n_addresses")).where("n_addresses > 0")
