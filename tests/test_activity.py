"""Sessions and the activity cube against DuckDB and exact counts, with data that lands in steps."""

import datetime as dt
import itertools
import os
from collections import defaultdict

import oracle
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.plans import activity, jobs
from chainlens.streaming.sessions import ADDRESS_SESSIONS_SQL, stream_address_sessions
from oracle import data_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sessions_of_blocks_that_land_in_steps(spark, data_root, tmp_path, name):
    source = data_folder(data_root, name)
    blocks = pd.read_parquet(os.path.join(source, "raw_blocks.parquet")).sort_values("landed_at", kind="stable")
    landing = tmp_path / "raw_blocks.parquet"
    landing.mkdir()
    paths = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for step in range(3):
        blocks.iloc[step::3].to_parquet(landing / f"part-{step}.parquet", index=False)  # neighbours land apart
        if step != 1:
            found = stream_address_sessions(spark, str(tmp_path), *paths, bucket_width=5, max_files_per_trigger=1)
    con = oracle.duck(source)
    assert oracle.rows_of_spark(found) == oracle.rows_of_duck(con, ADDRESS_SESSIONS_SQL)
    again = stream_address_sessions(spark, str(tmp_path), *paths, bucket_width=5)
    assert oracle.rows_of_spark(again) == oracle.rows_of_duck(con, ADDRESS_SESSIONS_SQL)


def exact_cube(rows):
    """``rows``: day, size class, direction, address."""
    cells = defaultdict(set)
    for *cell, address in rows:
        for kept in itertools.product([True, False], repeat=3):
            cells[tuple(c if k else None for c, k in zip(cell, kept))].add(address)
    return {cell: len(addresses) for cell, addresses in cells.items()}


def test_activity_cube_counts_each_address_once(spark, data_root):
    folder = data_folder(data_root, "sf0.01")
    sides = []
    for r in jobs.transactions(spark, folder).select("*", F.to_date(activity.epoch_to_local("timestamp")).alias("day")).collect():
        wei = round(r.value * 10**18)
        size = "zero" if not wei else str(len(str(wei)) - 19)
        sides += [(r.day, size, "sent", r.from_address)] + [(r.day, size, "received", r.to_address)] * bool(r.to_address)
    want = exact_cube(sides)
    found = {(r.day, r.size_class, r.direction): r.n_addresses for r in jobs.activity_cube(spark, folder).collect()}
    assert found.keys() == want.keys()
    assert all(abs(n - want[cell]) <= max(1, 0.05 * want[cell]) for cell, n in found.items())


def test_stored_days_answer_for_periods_and_are_replaced(spark, tmp_path):
    """Made-up transactions of three days."""
    day = lambda n: int(dt.datetime(2026, 1, n, 12, tzinfo=dt.timezone.utc).timestamp())
    rows = [(day(1 + i % 3), f"a{i % 40}", None if i % 5 else "b", "0" if i % 2 else "1" + "0" * 18) for i in range(300)]
    tx = spark.createDataFrame(rows, "timestamp long, from_address string, to_address string, value_wei string")
    path = str(tmp_path / "days")
    summaries = activity.daily_summaries(tx)
    activity.write_daily_summaries(summaries, path)
    activity.write_daily_summaries(summaries.where("day = '2026-01-02'"), path)
    period = activity.read_daily_summaries(spark, path, dt.date(2026, 1, 2), dt.date(2026, 1, 3))
    found = {(r.day, r.size_class, r.direction): r.n_addresses for r in activity.activity_cube(period).collect()}
    sides = [(dt.datetime.fromtimestamp(t, dt.timezone.utc).date(), "zero" if w == "0" else "0", d, a) for t, s, r, w in rows for d, a in (("sent", s), ("received", r)) if a]
    assert found == exact_cube(s for s in sides if s[0].day > 1)
    assert activity.activity_cube(summaries.limit(0)).count() == 0
