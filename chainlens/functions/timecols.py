"""Epoch seconds to local wall-clock time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.config import LOCAL_TIMEZONE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc_ntz(epoch: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(epoch), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_local(epoch: Column | str, tz: str = LOCAL_TIMEZONE) -> Column:
    """Epoch seconds as the wall-clock TIMESTAMP_NTZ in ``tz``.

    Built on NTZ arithmetic and ``convert_timezone`` so the result is the same
    under any ``spark.sql.session.timeZone``.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_utc_ntz(epoch))


def truncate_to_hour(ts_ntz: Column | str) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour, staying NTZ."""
    ts = _col(ts_ntz)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def truncate_to_minute(ts_ntz: Column | str) -> Column:
    ts = _col(ts_ntz)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))
