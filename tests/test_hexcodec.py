"""Hex decoding agrees with Python's unbounded integers and Decimal arithmetic."""

import decimal
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlens.functions import hex_to_decimal38, hex_to_decimal_text, hex_to_long, scale_token_amount, wei_to_eth

decimal.getcontext().prec = 200

EDGES = [0, 1, 15, 16, 2**52 - 1, 2**52, 2**63 - 1, 2**64 - 1, 2**64, 2**124 - 1, 2**124, 10**38 - 1, 10**38, 2**128 - 1, 2**128, 2**255, 2**256 - 1]


def _midpoints():
    """Amounts whose ether value is exactly halfway between two doubles, and their neighbours."""
    out = []
    for e in (60, 80, 120, 150, 190):
        for m in (2**52 + 1, 2**52 + 2, 2**53 - 1, 3 * 2**51 + 5):
            mid = (2 * m + 1) * 2 ** (e - 1)  # halfway between m * 2^e and (m + 1) * 2^e
            for v in (mid * 10**18 - 1, mid * 10**18, mid * 10**18 + 1):
                if v < 2**256:
                    out.append(v)
    return out


def _check(spark, values):
    rows = [(hex(v), "0x" + format(v, "064x"), "0x" + format(v, "X")) for v in values]
    df = spark.createDataFrame(rows, "h string, padded string, upper string")
    out = df.select(
        "h",
        hex_to_decimal_text("h").alias("t"),
        hex_to_decimal_text("padded").alias("tp"),
        hex_to_decimal_text("upper").alias("tu"),
        hex_to_decimal38("padded").alias("d"),
        wei_to_eth("h").alias("e"),
    ).collect()
    for r in out:
        v = int(r.h, 16)
        assert r.t == r.tp == r.tu == str(v)
        assert r.d == (Decimal(v) if v < 10**38 else None)
        assert r.e == float(Decimal(v) / Decimal(10**18))


def test_edges(spark):
    _check(spark, EDGES)


def test_rounding_midpoints(spark):
    _check(spark, _midpoints())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=50, max_size=200))
def test_random_256_bit(spark, values):
    _check(spark, values)


def test_empty_data_reads_as_zero_and_null_stays_null(spark):
    df = spark.createDataFrame([("0x",), (None,)], "h string")
    assert [tuple(r) for r in df.select(hex_to_decimal_text("h"), wei_to_eth("h")).collect()] == [("0", 0.0), (None, None)]


def test_small_quantities(spark):
    df = spark.createDataFrame([("0x16694e0",), ("0x0",)], "h string")
    assert [r[0] for r in df.select(hex_to_long("h")).collect()] == [23500000, 0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**36 - 1), min_size=50, max_size=200), st.sampled_from([0, 2, 6, 18]))
def test_token_scaling_rounds_half_even(spark, values, decimals):
    values = values + [5 * 10 ** max(decimals - 3, 0), 15 * 10 ** max(decimals - 3, 0), 25 * 10 ** max(decimals - 3, 0)]
    df = spark.createDataFrame([("0x" + format(v, "064x"),) for v in values], "h string")
    got = [r[0] for r in df.select(scale_token_amount(hex_to_decimal38("h"), decimals)).collect()]
    want = [(Decimal(v) / Decimal(10**decimals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for v in values]
    assert got == want


def test_round_half_away_from_zero_on_shortest_form(spark):
    # The ledger rounds the double's shortest decimal form: 0.145 becomes 0.15.
    df = spark.createDataFrame([(0.145,), (2.675,), (1.005,)], "x double")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [0.15, 2.68, 1.01]


def test_amount_too_large_fails_the_run_even_without_ansi(spark):
    import pytest
    from pyspark.sql.utils import AnalysisException

    from chainlens.plans.transfers import build_token_transfers
    from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA
    import datetime as dt

    t0 = dt.datetime(2026, 10, 10)
    word = "0x" + "00" * 12 + "ab" * 20
    # Made-up log of the token whose raw amount (10^38) does not fit decimal(38,0).
    logs = spark.createDataFrame(
        [("0xdac17f958d2ee523a2206206994597c13d831ec7",
          ["0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef", word, word],
          "0x" + format(10**38, "064x"), "0x10", "0x" + "11" * 32, "0x" + "22" * 32, "0x0", "0x0", t0)],
        RAW_LOGS_SCHEMA,
    )
    blocks = spark.createDataFrame([("0x10", "0x" + "33" * 32, "0x" + "44" * 32, "0x6ac98005", "0x" + "55" * 20, [], t0)], RAW_BLOCKS_SCHEMA)
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception) as err:
                build_token_transfers(logs, blocks).collect()
            assert not isinstance(err.value, AnalysisException)
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
