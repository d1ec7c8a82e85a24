"""Batch readers for landed Parquet tables.

A landing folder holds one Parquet dataset per raw table
(``raw_blocks.parquet``, ``raw_receipts.parquet``, ``raw_logs.parquet``,
``raw_headers.parquet``, ``raw_logs_backfill.parquet``, ``watchlist.parquet``).
Paths always come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_HEADERS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA, WATCHLIST_SCHEMA


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Reads a landed table with its explicit schema; ``fmt`` is ``parquet`` or ``json`` (JSON lines)."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_raw_blocks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, RAW_BLOCKS_SCHEMA, fmt)


def read_raw_receipts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, RAW_RECEIPTS_SCHEMA, fmt)


def read_raw_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, RAW_LOGS_SCHEMA, fmt)


def read_raw_headers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, RAW_HEADERS_SCHEMA, fmt)


def read_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, WATCHLIST_SCHEMA, fmt)


@dataclass(frozen=True)
class RawTables:
    """The landed raw tables of one landing folder, as lazy DataFrames."""

    blocks: DataFrame
    receipts: DataFrame
    logs: DataFrame
    watchlist: DataFrame | None = None


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


class LandedTables:
    """The raw tables of a landing folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, folder: str, with_watchlist: bool, fmt: str):
        self._spark, self._folder, self._with_watchlist, self._fmt = spark, folder, with_watchlist, fmt

    def _open(self, read, name: str) -> DataFrame:
        return read(self._spark, table_path(self._folder, name, self._fmt), self._fmt)

    @cached_property
    def blocks(self) -> DataFrame:
        return self._open(read_raw_blocks, "raw_blocks")

    @cached_property
    def receipts(self) -> DataFrame:
        return self._open(read_raw_receipts, "raw_receipts")

    @cached_property
    def logs(self) -> DataFrame:
        return self._open(read_raw_logs, "raw_logs")

    @cached_property
    def headers(self) -> DataFrame:
        """Every announced block header, orphaned ones included."""
        return self._open(read_raw_headers, "raw_headers")

    @cached_property
    def all_logs(self) -> DataFrame:
        """The landed logs together with those of the backfilled block span."""
        return self.logs.unionByName(self._open(read_raw_logs, "raw_logs_backfill"))

    @cached_property
    def watchlist(self) -> DataFrame | None:
        return self._open(read_watchlist, "watchlist") if self._with_watchlist else None


def load_raw_tables(spark: SparkSession, folder: str, with_watchlist: bool = True, fmt: str = "parquet") -> LandedTables:
    """The raw tables of a landing folder: ``<name>.parquet`` (or ``<name>.json``) each."""
    return LandedTables(spark, folder, with_watchlist, fmt)
