"""Readers for landed raw chain tables, with explicit schemas."""

from chainlens.sources.landed import RawTables, load_raw_tables, read_raw_blocks, read_raw_logs, read_raw_receipts, read_watchlist
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA, TRANSACTION_SCHEMA, WATCHLIST_SCHEMA

__all__ = [
    "RawTables",
    "load_raw_tables",
    "read_raw_blocks",
    "read_raw_receipts",
    "read_raw_logs",
    "read_watchlist",
    "RAW_BLOCKS_SCHEMA",
    "RAW_RECEIPTS_SCHEMA",
    "RAW_LOGS_SCHEMA",
    "TRANSACTION_SCHEMA",
    "WATCHLIST_SCHEMA",
]
