"""A block range keeps every row of its blocks, however their numbers are spelled."""

import os

import oracle
import pytest
from pyspark.sql import functions as F

from chainlens.plans.ledger import block_range_ledger, latest_blocks_ledger, ledger_from_raw
from chainlens.sources.landed import RawTables, load_raw_tables

SPELLINGS = {
    "capital digits": lambda digits: F.concat(F.lit("0x"), F.upper(digits)),
    "some capital digits": lambda digits: F.concat(F.lit("0x"), F.upper(F.substring(digits, 1, 4)), F.substring(digits, 5, 99)),
    "capital X": lambda digits: F.concat(F.lit("0X"), digits),
    "leading zeros": lambda digits: F.concat(F.lit("0x00"), digits),
}


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return load_raw_tables(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("spelling", SPELLINGS)
def test_ranges_keep_numbers_in_any_spelling(raw, spelling):
    def respell(df, column):
        return df.withColumn(column, SPELLINGS[spelling](F.substring(column, 3, 99)))

    odd = RawTables(respell(raw.blocks, "number"), respell(raw.receipts, "blockNumber"), respell(raw.logs, "blockNumber"))
    whole = ledger_from_raw(raw)
    lo, hi = whole.agg(F.min("block_number"), F.max("block_number")).first()
    assert oracle.rows_of_spark(block_range_ledger(odd, lo, hi)) == oracle.rows_of_spark(whole)
    assert oracle.rows_of_spark(block_range_ledger(odd, lo + 1, hi - 1)) == oracle.rows_of_spark(whole.where(F.col("block_number").between(lo + 1, hi - 1)))
    assert oracle.rows_of_spark(latest_blocks_ledger(odd, 3)) == oracle.rows_of_spark(latest_blocks_ledger(raw, 3)) != []
