"""The ledger maintained continuously from the three raw tables read as streams.

The three streams are unioned into one (each row tagged with its table), so a
micro-batch can hold blocks, receipts and logs that belong together.  Each
micro-batch is merged into a ``LedgerStore``: its raw rows are stored by block
bucket and every touched ledger bucket is recomputed from all stored rows.
Records may therefore arrive in any order and days apart; a transaction
written without transfers is replaced once they arrive, and landed copies
change nothing.  A replayed micro-batch (after a restart) is skipped if the
store already committed it and otherwise redone identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.plans.incremental import LedgerStore
from chainlens.sources.landed import RawTables
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA
from chainlens.streaming.sources import landed_stream, run_until_caught_up

_PARTS = (("raw_blocks", "b", RAW_BLOCKS_SCHEMA), ("raw_receipts", "r", RAW_RECEIPTS_SCHEMA), ("raw_logs", "l", RAW_LOGS_SCHEMA))


def landed_union_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of all three raw tables: ``_table``, ``_landed`` and one struct column per table."""
    out = None
    for table, col, schema in _PARTS:
        s = landed_stream(spark, folder, table, schema, max_files_per_trigger)
        s = s.select(F.lit(table).alias("_table"), F.unix_micros("landed_at").alias("_landed"), F.struct(*s.columns).alias(col))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def split_batch(batch: DataFrame) -> RawTables:
    return RawTables(
        blocks=batch.where(F.col("_table") == "raw_blocks").select("b.*"),
        receipts=batch.where(F.col("_table") == "raw_receipts").select("r.*"),
        logs=batch.where(F.col("_table") == "raw_logs").select("l.*"),
    )


def stream_ledger(spark: SparkSession, folder: str, store_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store = LedgerStore(spark, store_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        last_id, _ = store.commits.last()
        if batch_id <= last_id:
            return
        batch = batch.persist()
        try:
            mark = batch.agg(F.max("_landed")).first()[0]
            store.merge(split_batch(batch), batch_id, mark)
        finally:
            batch.unpersist()

    run_until_caught_up(landed_union_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(merge_batch), checkpoint)
    return store.ledger()
