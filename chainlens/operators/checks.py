"""Run-failing checks that travel inside the plan.

A check is a column expression that raises when a row breaks an invariant, so
the validation costs no extra pass over the data and fails the job before any
output is committed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value`` where ``condition`` is false; raises an error where it is true."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def require(condition: Column, message: Column) -> Column:
    """A row filter that raises an error where ``condition`` is not true.

    Unlike a check inside a value, it stays in the plan whichever columns are read.
    The partition id, always true here, keeps Spark from moving later filters
    below the check, where they would drop the rows that it is there to find.
    """
    return F.coalesce(F.when(condition & (F.spark_partition_id() >= 0), F.lit(True)), F.raise_error(message).cast("boolean"))
