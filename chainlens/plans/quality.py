"""Landing-area data quality: validation, quarantine, deduplication, lateness, coverage.

Malformed rows (a promised column NULL, or a hex field of the wrong shape) go
to quarantine with a reason; among the other rows each record keeps its
earliest landed copy.  Records are keyed on normalised hex (lower case,
leading zeros dropped) so letter case never splits one record in two.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import ADDRESS_PATTERN, HASH_PATTERN, QUANTITY_PATTERN, hex_digits, hex_to_long, strip_hash
from chainlens.operators.dedup import earliest_landed
from chainlens.sources.landed import RawTables
from chainlens.sources.schemas import REQUIRED_COLUMNS

QUANTITY, HASH, ADDRESS = "quantity", "hash", "address"
_PATTERNS = {QUANTITY: QUANTITY_PATTERN, HASH: HASH_PATTERN, ADDRESS: ADDRESS_PATTERN}

# Hex shape of each top-level field; nullable fields are checked only when present.
FIELD_KINDS = {
    "raw_blocks": {"number": QUANTITY, "hash": HASH, "parentHash": HASH, "timestamp": QUANTITY, "miner": ADDRESS},
    "raw_receipts": {
        "transactionHash": HASH,
        "blockNumber": QUANTITY,
        "blockHash": HASH,
        "transactionIndex": QUANTITY,
        "from": ADDRESS,
        "to": ADDRESS,
        "gasUsed": QUANTITY,
        "cumulativeGasUsed": QUANTITY,
        "effectiveGasPrice": QUANTITY,
        "status": QUANTITY,
        "contractAddress": ADDRESS,
    },
    "raw_logs": {
        "address": ADDRESS,
        "blockNumber": QUANTITY,
        "blockHash": HASH,
        "transactionHash": HASH,
        "transactionIndex": QUANTITY,
        "logIndex": QUANTITY,
    },
}

# Hex shape of the nested transaction fields of a block ("to" may be NULL for a creation).
NESTED_TRANSACTION_KINDS = {
    "hash": HASH,
    "nonce": QUANTITY,
    "transactionIndex": QUANTITY,
    "from": ADDRESS,
    "to": ADDRESS,
    "value": QUANTITY,
    "gas": QUANTITY,
    "gasPrice": QUANTITY,
}
NULLABLE_NESTED = {"to"}


def record_key(table: str) -> list[Column]:
    """Columns identifying one record of a raw table."""
    if table == "raw_blocks":
        return [hex_digits("number").alias("_k1")]
    if table == "raw_receipts":
        return [strip_hash("transactionHash").alias("_k1")]
    return [hex_digits("blockNumber").alias("_k1"), hex_digits("logIndex").alias("_k2")]


def _is_bad(pattern: str, nullable: bool):
    def bad(value: Column) -> Column:
        if nullable:
            return value.isNotNull() & ~value.rlike(pattern)
        return value.isNull() | ~value.rlike(pattern)

    return bad


def _reasons(table: str) -> Column:
    checks: list[Column] = []
    for name in REQUIRED_COLUMNS[table]:
        checks.append(F.when(F.col(name).isNull(), F.lit(f"{name} is null")))
    for name, kind in FIELD_KINDS[table].items():
        c = F.col(name)
        checks.append(F.when(c.isNotNull() & ~c.rlike(_PATTERNS[kind]), F.lit(f"{name} is not a {kind}")))
    if table == "raw_logs":
        bad_topic = F.exists("topics", lambda t: t.isNull() | ~t.rlike(HASH_PATTERN))
        checks.append(F.when(F.col("topics").isNotNull() & bad_topic, F.lit("topics hold a malformed word")))
    if table == "raw_blocks":
        for name, kind in NESTED_TRANSACTION_KINDS.items():
            bad = F.exists(f"transactions.{name}", _is_bad(_PATTERNS[kind], name in NULLABLE_NESTED))
            checks.append(F.when(F.col("transactions").isNotNull() & bad, F.lit(f"transaction {name} is not a {kind}")))
    return F.concat_ws("; ", F.array_compact(F.array(*checks)))


def with_quarantine_reason(df: DataFrame, table: str) -> DataFrame:
    """Adds ``quarantine_reason``: empty for a well-formed row, else the broken rules."""
    return df.withColumn("quarantine_reason", _reasons(table))


@dataclass(frozen=True)
class Landing:
    """Result of validating one landing folder: clean tables, quarantined rows and counts."""

    clean: dict[str, DataFrame]
    quarantined: dict[str, DataFrame]
    counts: DataFrame


def land_raw_tables(raw: RawTables) -> Landing:
    tables = {"raw_blocks": raw.blocks, "raw_receipts": raw.receipts, "raw_logs": raw.logs}
    clean, quarantined, counts = {}, {}, []
    for name, df in tables.items():
        checked = with_quarantine_reason(df, name)
        good = checked.where(F.col("quarantine_reason") == "").drop("quarantine_reason")
        quarantined[name] = checked.where(F.col("quarantine_reason") != "")
        keyed = good.select("*", *record_key(name))
        keys = [c for c in keyed.columns if c.startswith("_k")]
        clean[name] = earliest_landed(keyed, keys).drop(*keys)
        ok = F.col("quarantine_reason") == ""
        key_cols = record_key(name)
        distinct_keys = F.count_distinct(*[F.when(ok, k) for k in key_cols]) if len(key_cols) > 1 else F.count_distinct(F.when(ok, key_cols[0]))
        stats = checked.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(~ok, 1)).alias("rows_quarantined"),
            distinct_keys.alias("rows_kept"),
        )
        counts.append(stats)
    all_counts = counts[0].unionByName(counts[1]).unionByName(counts[2])
    all_counts = all_counts.select(
        "table_name",
        "rows_read",
        "rows_quarantined",
        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_kept")).alias("copies_dropped"),
        "rows_kept",
    )
    return Landing(clean=clean, quarantined=quarantined, counts=all_counts)


def write_landing(landing: Landing, output: str, mode: str = "overwrite") -> None:
    """Writes ``clean/<table>`` and ``quarantine/<table>`` (with the reason) under ``output``."""
    for name, df in landing.clean.items():
        df.write.mode(mode).parquet(f"{output.rstrip('/')}/clean/{name}")
    for name, df in landing.quarantined.items():
        df.write.mode(mode).parquet(f"{output.rstrip('/')}/quarantine/{name}")


def _first_landings(df: DataFrame, table: str) -> DataFrame:
    """When each well-formed record of a raw table first landed, with its block and, for blocks, the block's time."""
    good = with_quarantine_reason(df, table).where(F.col("quarantine_reason") == "")
    is_block = table == "raw_blocks"
    keyed = good.select(
        *record_key(table),
        hex_digits("number" if is_block else "blockNumber").alias("_block"),
        "landed_at",
        *([hex_to_long("timestamp").alias("_block_ts")] if is_block else []),
    )
    return earliest_landed(keyed, [c for c in keyed.columns if c.startswith("_k")])


def late_arrivals(raw: RawTables, limit_s: int = 3600) -> DataFrame:
    """Per raw table: records with their block landed, how many landed more than
    ``limit_s`` after their block's time, and the worst delay in whole seconds."""
    blocks = _first_landings(raw.blocks, "raw_blocks")
    block_time = blocks.select("_block", "_block_ts")
    sources = {
        "raw_blocks": blocks.drop("_block_ts"),
        "raw_receipts": _first_landings(raw.receipts, "raw_receipts"),
        "raw_logs": _first_landings(raw.logs, "raw_logs"),
    }
    parts = []
    for name, recs in sources.items():
        delay = F.unix_micros("landed_at") - F.col("_block_ts") * 1000000
        timed = recs.join(block_time, "_block", "inner").withColumn("_delay", delay)
        parts.append(
            timed.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("n_records"),
                F.count(F.when(F.col("_delay") > limit_s * 1000000, 1)).alias("n_late"),
                F.floor(F.max("_delay") / 1000000).cast("bigint").alias("max_delay_seconds"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def receipt_coverage_check(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row: transactions without receipt, receipts without transaction, and
    matched pairs that disagree on block number or sender."""
    tx = (
        blocks.select(hex_to_long("number").alias("block_number"), F.explode(
            F.arrays_zip(F.col("transactions.hash").alias("hash"), F.col("transactions.from").alias("from"))
        ).alias("t"))
        .select(strip_hash("t.hash").alias("transaction_hash"), "block_number", F.lower("t.from").alias("sender"))
        .dropDuplicates(["transaction_hash"])
        .withColumn("_tx", F.lit(True))
    )
    rc = (
        receipts.select(
            strip_hash("transactionHash").alias("transaction_hash"),
            hex_to_long("blockNumber").alias("r_block_number"),
            F.lower("from").alias("r_sender"),
        )
        .dropDuplicates(["transaction_hash"])
        .withColumn("_rc", F.lit(True))
    )
    both = tx.join(rc, "transaction_hash", "full_outer")
    matched = F.col("_tx").isNotNull() & F.col("_rc").isNotNull()
    differs = (~F.col("block_number").eqNullSafe(F.col("r_block_number"))) | (~F.col("sender").eqNullSafe(F.col("r_sender")))
    return both.agg(
        F.count(F.when(F.col("_rc").isNull(), 1)).alias("n_tx_without_receipt"),
        F.count(F.when(F.col("_tx").isNull(), 1)).alias("n_receipt_without_tx"),
        F.count(F.when(matched & differs, 1)).alias("n_mismatched"),
    )


class DataQualityError(RuntimeError):
    pass


def require_receipt_coverage(coverage: DataFrame) -> DataFrame:
    """Raises ``DataQualityError`` when any coverage count is above zero; returns the row otherwise."""
    row = coverage.first()
    if row is not None and any(v and v > 0 for v in row.asDict().values()):
        raise DataQualityError(f"transactions and receipts do not match one to one: {row.asDict()}")
    return coverage


def alert_on_gaps(coverage: DataFrame) -> DataFrame:
    """Log an error when any coverage count is above zero, and return the row either way."""
    counts = coverage.first().asDict()
    if any(counts.values()):
        logging.getLogger(__name__).error("transactions and receipts do not match one to one: %s", counts)
    return coverage.sparkSession.createDataFrame([tuple(counts.values())], coverage.schema)


def unmatched_transfers(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    keys = ["transaction_hash", "block_number", "timestamp"]
    missing = transfers.join(transactions.select(*keys), keys, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("n_unmatched"))


# ---------------------------------------------------------------------------
# DuckDB statements of the jobs above, over the raw views.  The rules are
# generated from the same field tables as the Spark checks.

_SQL_PATTERNS = {k: _PATTERNS[k].removeprefix("^").removesuffix(r"\z") for k in _PATTERNS}


def _sql_bad(table: str) -> str:
    terms = [f'"{n}" IS NULL' for n in REQUIRED_COLUMNS[table]]
    for name, kind in FIELD_KINDS[table].items():
        terms.append(f"coalesce(NOT regexp_full_match(\"{name}\", '{_SQL_PATTERNS[kind]}'), false)")
    if table == "raw_logs":
        terms.append(
            f"coalesce(NOT list_bool_and(list_transform(topics, lambda w: coalesce(regexp_full_match(w, '{_SQL_PATTERNS[HASH]}'), false))), false)"
        )
    if table == "raw_blocks":
        parts = []
        for name, kind in NESTED_TRANSACTION_KINDS.items():
            match = f"coalesce(regexp_full_match(t.\"{name}\", '{_SQL_PATTERNS[kind]}'), false)"
            parts.append(f"(t.\"{name}\" IS NULL OR {match})" if name in NULLABLE_NESTED else match)
        terms.append(f"coalesce(NOT list_bool_and(list_transform(transactions, lambda t: {' AND '.join(parts)})), false)")
    return " OR ".join(terms)


def _hex_key(col: str) -> str:
    return f"ltrim(lower(substr({col}, 3)), '0')"


_CHECKED_SQL = f"""
WITH b AS (SELECT *, {_sql_bad('raw_blocks')} AS bad, {_hex_key('number')} AS k FROM raw_blocks),
r AS (SELECT *, {_sql_bad('raw_receipts')} AS bad, lower(substr(transactionHash, 3, 64)) AS k FROM raw_receipts),
l AS (SELECT *, {_sql_bad('raw_logs')} AS bad, {_hex_key('blockNumber')} AS k, {_hex_key('logIndex')} AS k2 FROM raw_logs)
"""

LAND_RAW_TABLES_SQL = _CHECKED_SQL + """
SELECT 'raw_blocks' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT k) FILTER (WHERE NOT bad) AS copies_dropped,
       count(DISTINCT k) FILTER (WHERE NOT bad) AS rows_kept FROM b
UNION ALL
SELECT 'raw_receipts', count(*), count(*) FILTER (WHERE bad),
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT k) FILTER (WHERE NOT bad), count(DISTINCT k) FILTER (WHERE NOT bad) FROM r
UNION ALL
SELECT 'raw_logs', count(*), count(*) FILTER (WHERE bad),
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT (k, k2)) FILTER (WHERE NOT bad), count(DISTINCT (k, k2)) FILTER (WHERE NOT bad) FROM l"""

LATE_ARRIVALS_SQL = _CHECKED_SQL + """,
block_time AS (SELECT DISTINCT k AS blk, CAST(('0x' || ltrim(lower(substr("timestamp", 3)), '0')) AS BIGINT) AS ts FROM b WHERE NOT bad),
recs AS (
    SELECT 'raw_blocks' AS table_name, k AS blk, min(landed_at) AS landed FROM b WHERE NOT bad GROUP BY k
    UNION ALL
    SELECT 'raw_receipts', any_value(""" + _hex_key("blockNumber") + """), min(landed_at) FROM r WHERE NOT bad GROUP BY k
    UNION ALL
    SELECT 'raw_logs', k, min(landed_at) FROM l WHERE NOT bad GROUP BY k, k2
),
timed AS (SELECT table_name, epoch_us(landed) - ts * 1000000 AS delay FROM recs JOIN block_time USING (blk))
SELECT t.table_name, count(timed.delay) AS n_records, count(*) FILTER (WHERE timed.delay > CAST(3600 AS BIGINT) * 1000000) AS n_late,
       CAST(floor(max(timed.delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (VALUES ('raw_blocks'), ('raw_receipts'), ('raw_logs')) t(table_name) LEFT JOIN timed USING (table_name)
GROUP BY t.table_name"""

RECEIPT_COVERAGE_CHECK_SQL = """
WITH tx AS (
    SELECT DISTINCT ON (h) * FROM (
        SELECT lower(substr(t.hash, 3, 64)) AS h, CAST(number AS BIGINT) AS bn, lower(t."from") AS snd
        FROM (SELECT number, unnest(transactions) AS t FROM raw_blocks))
),
rc AS (
    SELECT DISTINCT ON (h) lower(substr(transactionHash, 3, 64)) AS h, CAST(blockNumber AS BIGINT) AS bn, lower("from") AS snd
    FROM raw_receipts
)
SELECT count(*) FILTER (WHERE rc.h IS NULL) AS n_tx_without_receipt,
       count(*) FILTER (WHERE tx.h IS NULL) AS n_receipt_without_tx,
       count(*) FILTER (WHERE tx.h IS NOT NULL AND rc.h IS NOT NULL AND (tx.bn IS DISTINCT FROM rc.bn OR tx.snd IS DISTINCT FROM rc.snd)) AS n_mismatched
FROM tx FULL OUTER JOIN rc ON tx.h = rc.h"""


def _unmatched_transfers_sql() -> str:
    from chainlens.plans.transactions import TRANSACTIONS_SQL
    from chainlens.plans.transfers import TOKEN_TRANSFERS_SQL

    return TRANSACTIONS_SQL.rstrip() + TOKEN_TRANSFERS_SQL.rstrip() + """
SELECT count(*) AS n_unmatched FROM token_transfers tt
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_hash = tt.transaction_hash
                  AND t.block_number = tt.block_number AND t."timestamp" = tt."timestamp")"""


UNMATCHED_TRANSFERS_SQL = _unmatched_transfers_sql()
