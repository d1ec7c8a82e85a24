"""Python work on whole columns of Arrow batches, and what it remembers between them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_columns(df: DataFrame, function: Callable[..., Sequence], schema: str, at_once: int | None = None) -> DataFrame:
    """Apply ``function`` to the columns of every Arrow batch of ``df``.

    It gets each column as a list and returns the columns of ``schema``, as
    lists or numpy arrays of one length, which may differ from the input's.  A
    function that returns many rows for each one gets at most ``at_once`` of them.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def batches(source):
        for batch in source:
            rows = at_once or max(batch.num_rows, 1)
            for start in range(0, max(batch.num_rows, 1), rows):
                columns = function(*(column.to_pylist() for column in batch.slice(start, rows).columns))
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return df.mapInArrow(batches, schema)


class Memo(dict):
    """A dict that computes missing values and starts afresh when it is full.

    Long keys are not kept, so its memory is bounded.
    """

    def __init__(self, compute, entries: int = 2_000_000, longest: int = 48):
        self.compute, self.entries, self.longest = compute, entries, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value
