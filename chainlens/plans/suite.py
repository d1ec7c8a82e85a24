"""The report suite: the typed tables published for SQL and every report run in one go.

The ledger is built once and written as a Parquet table in the shared
checkpoint folder, so the reports share one scan and one join instead of
recomputing them per report, each report reads only the ledger columns it
uses, and a lost executor never sends a report back to the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.plans import ledger_reports as lr
from chainlens.plans.ledger import build_ledger, token_ledger
from chainlens.plans.transactions import build_transactions
from chainlens.plans.transfers import build_token_transfers
from chainlens.session import scratch_path
from chainlens.sources.landed import RawTables

# View names under which the typed tables are published for SQL.
VIEW_NAMES = ["transactions", "logs_tether", "df_transactions_complete", "df_logs_tether_clean", "block_times"]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh table under the checkpoint folder and reads it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_views(spark: SparkSession, raw: RawTables) -> dict[str, DataFrame]:
    """Registers the five typed tables as temporary views and returns them by name."""
    transactions = materialize(build_transactions(raw.blocks, raw.receipts), "transactions")
    transfers = materialize(build_token_transfers(raw.logs, raw.blocks), "token-transfers")
    ledger = materialize(build_ledger(transactions, transfers), "ledger")
    views = {
        "transactions": transactions,
        "logs_tether": transfers,
        "df_transactions_complete": ledger,
        "df_logs_tether_clean": token_ledger(ledger),
        "block_times": lr.block_intervals(ledger),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession, names: list[str] = VIEW_NAMES) -> DataFrame:
    """One row per registered view: its name and the number of rows a full scan returns."""
    out = None
    for name in names:
        part = spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def general_reports(ledger: DataFrame, watchlist: DataFrame | None) -> dict[str, DataFrame]:
    block_times = lr.block_intervals(ledger)
    reports = {
        "total_transactions": lr.total_transactions(ledger),
        "top_by_value": lr.top_by_value(ledger),
        "duplicated_hashes": lr.duplicated_hashes(ledger),
        "activity_peaks": lr.activity_peaks(ledger),
        "top_by_gas_fee": lr.top_by_gas_fee(ledger),
        "block_intervals": block_times,
        "slow_blocks": lr.slow_blocks(block_times),
        "frequent_senders": lr.frequent_senders(ledger),
        "frequent_receivers": lr.frequent_receivers(ledger),
    }
    if watchlist is not None:
        reports["watchlist_senders"] = lr.watchlist_senders(ledger, watchlist)
        reports["watchlist_receivers"] = lr.watchlist_receivers(ledger, watchlist)
    return reports


def token_reports(ledger: DataFrame) -> dict[str, DataFrame]:
    tl = token_ledger(ledger)
    return {
        "token_total_transfers": lr.token_total_transfers(tl),
        "token_top_by_value": lr.token_top_by_value(tl),
        "token_activity_peaks": lr.token_activity_peaks(tl),
        "token_frequent_senders": lr.token_frequent_senders(tl),
        "token_frequent_receivers": lr.token_frequent_receivers(tl),
        "gas_fee_comparison": lr.gas_fee_comparison(ledger),
        "token_burn_count": lr.token_burn_count(tl),
    }


def report_suite(raw: RawTables) -> dict[str, DataFrame]:
    """Every general and token report over one persisted ledger, by name."""
    ledger = build_ledger(build_transactions(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks))
    ledger = materialize(ledger, "ledger")
    return {**general_reports(ledger, raw.watchlist), **token_reports(ledger)}


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The contents of all reports in one table: the report's name and each row as JSON."""
    out = None
    for name, df in reports.items():
        part = df.select(F.lit(name).alias("report"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def write_reports(reports: dict[str, DataFrame], output: str, writer: Callable[[DataFrame, str], None] | None = None) -> None:
    """Writes each report to ``<output>/<name>`` (Parquet by default)."""
    for name, df in reports.items():
        path = f"{output.rstrip('/')}/{name}"
        if writer is None:
            df.write.mode("overwrite").parquet(path)
        else:
            writer(df, path)


def _publish_views_sql() -> str:
    from chainlens.plans.ledger import LEDGER_SQL

    return LEDGER_SQL + """
SELECT 'transactions' AS view_name, count(*) AS n_rows FROM transactions
UNION ALL SELECT 'logs_tether', count(*) FROM token_transfers
UNION ALL SELECT 'df_transactions_complete', count(*) FROM ledger
UNION ALL SELECT 'df_logs_tether_clean', count(*) FROM token_ledger
UNION ALL SELECT 'block_times', count(DISTINCT block_number) FROM ledger"""


# DuckDB statement of the published views' row counts over the raw views.
PUBLISH_VIEWS_SQL = _publish_views_sql()
