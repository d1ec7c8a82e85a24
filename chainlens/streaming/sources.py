"""Landed raw tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainlens.session import hadoop_path


def _is_file(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isFile()


def landed_stream(
    spark: SparkSession, folder: str, table: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of one landed table.

    ``<folder>/<table>.parquet`` may be a folder of Parquet files (files added
    as they land) or a single file; either way files are taken oldest first.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str):
    """Starts a query that processes everything landed so far, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
