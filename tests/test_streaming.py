"""Streams over a landing folder that fills up in several steps equal their batch results."""

import os
import tempfile

import oracle
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.plans import jobs
from chainlens.plans.block_reports import block_intervals_from_headers, slow_blocks_from_headers
from chainlens.plans.ledger import ledger_from_raw
from chainlens.sources.landed import load_raw_tables
from chainlens.streaming.alerts import stream_slow_block_alerts, stream_watchlist_alerts, watchlist_alerts
from chainlens.streaming.ledger_stream import stream_ledger
from chainlens.streaming.log_dedup import stream_log_dedup
from chainlens.streaming.token_volume import stream_token_volume_per_minute
from oracle import data_folder

TABLES = ["raw_blocks", "raw_receipts", "raw_logs"]
N_FILES = 3


def _land_in_steps(source: str, target: str, steps: range):
    """Copies each raw table as landing-ordered files ``part-<i>`` for the given steps."""
    for t in TABLES:
        pdf = pd.read_parquet(os.path.join(source, f"{t}.parquet")).sort_values("landed_at", kind="stable")
        os.makedirs(os.path.join(target, f"{t}.parquet"), exist_ok=True)
        size = -(-len(pdf) // N_FILES)
        for i in steps:
            path = os.path.join(target, f"{t}.parquet", f"part-{i}.parquet")
            pdf.iloc[i * size : (i + 1) * size].to_parquet(path, index=False)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
    wl = os.path.join(target, "watchlist.parquet")
    if not os.path.exists(wl):
        pd.read_parquet(os.path.join(source, "watchlist.parquet")).to_parquet(wl, index=False)


@pytest.fixture(scope="module")
def landing(data_root):
    source = data_folder(data_root, "odd")
    target = tempfile.mkdtemp(prefix="landing-")
    return source, target


def test_streams_with_restart_equal_batch(spark, landing):
    source, target = landing
    work = tempfile.mkdtemp(prefix="streams-")
    paths = {k: (f"{work}/{k}/out", f"{work}/{k}/ckpt") for k in ["ledger", "logs", "alerts", "slow", "volume"]}
    raw_source = load_raw_tables(spark, source)
    listed = raw_source.watchlist

    def run_all():
        return {
            "ledger": stream_ledger(spark, target, *paths["ledger"], max_files_per_trigger=1),
            "logs": stream_log_dedup(spark, target, *paths["logs"], max_files_per_trigger=1),
            "alerts": stream_watchlist_alerts(spark, target, listed, *paths["alerts"]),
            "slow": stream_slow_block_alerts(spark, target, *paths["slow"], max_files_per_trigger=1),
            "volume": stream_token_volume_per_minute(spark, target, *paths["volume"], max_files_per_trigger=1),
        }

    # First only part of the data has landed; the streams stop, then resume when the rest lands.
    _land_in_steps(source, target, range(0, 1))
    run_all()
    _land_in_steps(source, target, range(1, N_FILES))
    out = run_all()

    raw = load_raw_tables(spark, target)
    assert oracle.rows_of_spark(out["ledger"]) == oracle.rows_of_spark(ledger_from_raw(raw))

    logs = pd.read_parquet(os.path.join(source, "raw_logs.parquet"))
    key = [logs["blockNumber"].str.lower(), logs["logIndex"].str.lower()]
    earliest = logs.loc[logs.groupby(key)["landed_at"].idxmin()]
    got = out["logs"].toPandas()
    assert len(got) == len(earliest)
    want_first = earliest.landed_at.dt.tz_convert("UTC").dt.tz_localize(None)
    assert set(zip(got.blockNumber, got.logIndex, got.landed_at)) == set(zip(earliest.blockNumber, earliest.logIndex, want_first))

    want_alerts = watchlist_alerts(raw.blocks, listed).distinct()
    assert oracle.rows_of_spark(out["alerts"]) == oracle.rows_of_spark(want_alerts)

    want_slow = slow_blocks_from_headers(block_intervals_from_headers(raw.blocks))
    assert oracle.rows_of_spark(out["slow"]) == oracle.rows_of_spark(want_slow)

    transfers = jobs.token_transfers(spark, source)
    first = raw.logs.groupBy(F.lower("blockNumber").alias("bn"), F.lower("logIndex").alias("li")).agg(
        F.min(F.unix_micros("landed_at")).alias("first")
    )
    first = first.select(F.conv(F.substring("bn", 3, 20), 16, 10).cast("bigint").alias("block_number"), F.conv(F.substring("li", 3, 20), 16, 10).cast("bigint").alias("log_index"), "first")
    t = transfers.join(first, ["block_number", "log_index"])
    minute = F.floor(F.col("timestamp") / 60) * 60
    late = F.col("first") > (minute + 60 + 3600) * 1000000
    want_volume = t.groupBy(F.timestamp_seconds(minute).alias("window_start")).agg(
        F.count(F.when(~late, 1)).alias("n_transfers"),
        F.coalesce(F.sum(F.when(~late, F.col("value_usdt"))), F.lit(0)).cast("decimal(38,2)").alias("volume_usdt"),
        F.count(F.when(late, 1)).alias("n_late"),
    )
    assert oracle.rows_of_spark(out["volume"]) == oracle.rows_of_spark(want_volume)
