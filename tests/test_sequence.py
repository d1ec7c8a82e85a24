"""Bucketed ordered operators equal their single-partition window forms."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlens.operators.sequence import global_lag, global_row_index, rolling_mean_rows


def _numbers(spark):
    random.seed(7)
    # Sparse keys with empty buckets between them, plus a run of consecutive keys and a negative one.
    keys = sorted(set(random.sample(range(0, 5000), 300)) | set(range(100, 140)) | {-3})
    return spark.createDataFrame([(k, float(k % 17)) for k in keys], "k bigint, v double")


def test_global_lag_equals_plain_lag(spark):
    df = _numbers(spark)
    got = global_lag(df, "k", ["v"], bucket_width=64).select("k", "prev_k", "prev_v").orderBy("k").collect()
    w = Window.orderBy("k")
    want = df.select("k", F.lag("k").over(w).alias("prev_k"), F.lag("v").over(w).alias("prev_v")).orderBy("k").collect()
    assert got == want


def test_global_row_index(spark):
    df = _numbers(spark)
    got = [r[0] for r in global_row_index(df, "k", bucket_width=50).orderBy("k").select("_idx").collect()]
    assert got == list(range(df.count()))


def test_rolling_mean_equals_window(spark):
    df = _numbers(spark)
    got = rolling_mean_rows(df, "k", "v", 10, "avg10", chunk_rows=37).select("k", "avg10").orderBy("k").collect()
    w = Window.orderBy("k").rowsBetween(-9, 0)
    want = df.select("k", F.avg("v").over(w).alias("avg10")).orderBy("k").collect()
    assert [r.k for r in got] == [r.k for r in want]
    assert all(abs(a.avg10 - b.avg10) < 1e-12 for a, b in zip(got, want))


def test_grouped_lag_equals_partitioned_lag(spark):
    random.seed(11)
    # One hot group with most rows, a few small ones, and a group of one row.
    rows = [("hot", k, float(k)) for k in random.sample(range(0, 20000), 900)]
    rows += [(f"g{i}", k, float(k)) for i in range(5) for k in random.sample(range(0, 3000), 40)]
    rows += [("single", 7, 7.0)]
    df = spark.createDataFrame(rows, "g string, k bigint, v double")
    got = global_lag(df, "k", ["v"], bucket_width=128, group=["g"]).select("g", "k", "prev_k", "prev_v").orderBy("g", "k").collect()
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("g", "k", F.lag("k").over(w).alias("prev_k"), F.lag("v").over(w).alias("prev_v")).orderBy("g", "k").collect()
    assert got == want
