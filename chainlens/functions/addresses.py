"""Address normalisation and the user watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import ADDRESS_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c: Column | str) -> Column:
    """Lower-case address; checksum (mixed-case) input compares equal to its plain form."""
    return F.lower(_col(c))


def topic_address(topic: Column) -> Column:
    """The address held in the low 20 bytes of a 32-byte topic word, lower case with ``0x``."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))


def _trimmed(c: Column | str) -> Column:
    """Lower case, without surrounding white space of any kind."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", ""))


def clean_watchlist(watchlist: DataFrame, label: str | None = None) -> DataFrame:
    """One row per distinct listed address: trimmed, lower-cased, valid ``0x`` + 40 hex only.

    Entries that are truncated or not addresses at all match nothing and are
    dropped; an address listed several times (with any labels) counts once.
    ``label`` keeps the addresses that carry this label at least once.
    """
    entries = watchlist if label is None else watchlist.where(_trimmed("label") == label)
    return entries.select(_trimmed("address").alias("address")).where(F.col("address").rlike(ADDRESS_PATTERN)).distinct()
