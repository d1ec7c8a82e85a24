"""A five-transaction chain built by hand, with every original report's expected answer.

All rows are made up for the test.  Blocks 100-104 (102 empty); block 104 has
the same Madrid wall-clock time as block 100 because clocks go back in between.
"""

import datetime as dt

import pytest

from chainlens.config import APPROVAL_TOPIC, TOKEN_CONTRACT, TRANSFER_TOPIC, ZERO_ADDRESS
from chainlens.plans import ledger_reports as lr
from chainlens.plans.block_reports import block_intervals_from_headers, slow_blocks_from_headers
from chainlens.plans.ledger import ledger_from_raw, token_ledger
from chainlens.sources.landed import RawTables
from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA, WATCHLIST_SCHEMA

A, B, C = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "c" * 40
W_MIXED, W = "0x" + "Dd" * 20, "0x" + "d" * 40
OTHER_CONTRACT = "0x" + "e" * 40
T = {i: "0x" + str(i) * 64 for i in range(1, 6)}
LANDED = dt.datetime(2024, 10, 27, 3, 0, 0)
GWEI = 10**9


def _word(v: int) -> str:
    return "0x" + format(v, "064x")


def _addr_word(a: str) -> str:
    return "0x" + "0" * 24 + a[2:].lower()


def _tx(h, frm, to, wei, gas_price_gwei):
    return (h, "0x1", "0x0", frm, to, hex(wei), hex(90000), hex(gas_price_gwei * GWEI), "0x")


def _receipt(h, block, frm, to, gas_used):
    return (h, hex(block), "0x" + "9" * 64, "0x0", frm.lower(), to.lower() if to else None, hex(gas_used), hex(gas_used), hex(gas_used), "0x1", None, LANDED)


def _log(h, block, index, frm, to, amount, contract=TOKEN_CONTRACT, topic=TRANSFER_TOPIC):
    return (contract, [topic, _addr_word(frm), _addr_word(to)], _word(amount), hex(block), "0x" + "9" * 64, h, "0x0", hex(index), LANDED)


@pytest.fixture(scope="module")
def chain(spark):
    txs = {
        100: [_tx(T[1], A, B, 145 * 10**15, 10), _tx(T[2], A, TOKEN_CONTRACT, 0, 20)],
        101: [_tx(T[3], W_MIXED, None, 0, 10)],
        102: [],
        103: [_tx(T[4], B, TOKEN_CONTRACT, 0, 30)],
        104: [_tx(T[5], A, W_MIXED, 20 * 10**18, 10)],
    }
    times = {100: 1729989000, 101: 1729989012, 102: 1729989024, 103: 1729989036, 104: 1729992600}
    blocks = [(hex(n), "0x" + format(n, "064x"), "0x" + format(n - 1, "064x"), hex(times[n]), A, txs[n], LANDED) for n in sorted(txs)]
    blocks.append(blocks[0][:-1] + (LANDED + dt.timedelta(hours=5),))  # a later landed copy of block 100
    receipts = [
        _receipt(T[1], 100, A, B, 21000),
        _receipt(T[2], 100, A, TOKEN_CONTRACT, 50000),
        _receipt(T[3], 101, W, None, 100000),
        _receipt(T[4], 103, B, TOKEN_CONTRACT, 60000),
        _receipt(T[5], 104, A, W, 21000),
    ]
    receipts.append(receipts[1])  # an exact landed copy
    logs = [
        _log(T[2], 100, 0, A, B, 125000),
        _log(T[2], 100, 1, A, C, 135000),
        _log(T[4], 103, 0, B, ZERO_ADDRESS, 4999),
        _log(T[4], 103, 1, ZERO_ADDRESS, ZERO_ADDRESS, 1000000),
        _log(T[5], 104, 0, A, W, 777, contract=OTHER_CONTRACT),
        _log(T[5], 104, 1, A, W, 2**256 - 1, topic=APPROVAL_TOPIC),
    ]
    logs.append(logs[0][:-1] + (LANDED + dt.timedelta(days=2),))  # the same log landed again later
    raw = RawTables(
        blocks=spark.createDataFrame(blocks, RAW_BLOCKS_SCHEMA),
        receipts=spark.createDataFrame(receipts, RAW_RECEIPTS_SCHEMA),
        logs=spark.createDataFrame(logs, RAW_LOGS_SCHEMA),
        watchlist=spark.createDataFrame([(W, "mixer", LANDED)], WATCHLIST_SCHEMA),
    )
    ledger = ledger_from_raw(raw)
    return raw, ledger, token_ledger(ledger)


def _h(i):
    return T[i][2:]


def _ts(hms):
    h, m, s = hms
    return dt.datetime(2024, 10, 27, h, m, s)


def test_counts(chain):
    _, ledger, tl = chain
    assert lr.total_transactions(ledger).first()[0] == 7
    assert lr.total_transactions_distinct(ledger).first()[0] == 5
    assert lr.token_total_transfers(tl).first()[0] == 4
    assert lr.token_burn_count(tl).first()[0] == 1
    assert lr.token_mint_count(tl).first()[0] == 0


def test_top_rows(chain):
    _, ledger, tl = chain
    assert [(r.transaction_hash, r.tx_value_eth) for r in lr.top_by_value(ledger).collect()] == [
        (_h(5), 20.0), (_h(1), 0.15), (_h(2), 0.0), (_h(2), 0.0), (_h(3), 0.0), (_h(4), 0.0), (_h(4), 0.0)
    ]
    assert [(r.transaction_hash, r.tx_gas_fee_eth) for r in lr.top_by_gas_fee(ledger).collect()] == [
        (_h(4), 0.0018), (_h(4), 0.0018), (_h(2), 0.001), (_h(2), 0.001), (_h(3), 0.001), (_h(1), 0.00021), (_h(5), 0.00021)
    ]
    assert [str(r.log_value_usdt) for r in lr.token_top_by_value(tl).collect()] == ["1.00", "0.14", "0.12", "0.00"]


def test_grouped_counts(chain):
    raw, ledger, tl = chain
    assert [tuple(r) for r in lr.duplicated_hashes(ledger).collect()] == [(_h(2), 2), (_h(4), 2)]
    assert [tuple(r) for r in lr.activity_peaks(ledger).collect()] == [(_ts((2, 30, 0)), 4), (_ts((2, 30, 36)), 2), (_ts((2, 30, 12)), 1)]
    assert [tuple(r) for r in lr.activity_peaks_by_instant(ledger).collect()] == [(1729989000, 3), (1729989036, 2), (1729989012, 1), (1729992600, 1)]
    assert [tuple(r) for r in lr.frequent_senders(ledger).collect()] == [(A, 4), (B, 2)]
    assert [tuple(r) for r in lr.frequent_receivers(ledger).collect()] == [(TOKEN_CONTRACT, 4)]
    assert [tuple(r) for r in lr.token_activity_peaks(tl).collect()] == [(_ts((2, 30, 0)), 2), (_ts((2, 30, 36)), 2)]
    assert [tuple(r) for r in lr.token_frequent_senders(tl).collect()] == [(A, 2)]
    assert [tuple(r) for r in lr.token_frequent_receivers(tl).collect()] == [(ZERO_ADDRESS, 2)]
    assert [tuple(r) for r in lr.watchlist_senders(ledger, raw.watchlist).collect()] == [(W, 1)]
    assert [tuple(r) for r in lr.watchlist_receivers(ledger, raw.watchlist).collect()] == [(W, 1)]


def test_block_gaps(chain):
    raw, ledger, _ = chain
    rows = lr.block_intervals(ledger).orderBy("block_number").collect()
    assert [(r.block_number, r.unix_prev_timestamp is None, r.time_diff_in_seconds) for r in rows] == [
        (100, True, 0), (101, False, 12), (103, False, 24), (104, False, 3564)
    ]
    assert sorted(r.block_number for r in lr.slow_blocks(lr.block_intervals(ledger)).collect()) == [103, 104]
    assert [r.block_number for r in slow_blocks_from_headers(block_intervals_from_headers(raw.blocks)).collect()] == [104]


def test_fee_comparison(chain):
    _, ledger, _ = chain
    rows = {r.table: r for r in lr.gas_fee_comparison(ledger).collect()}
    general, token = rows["general_transactions"], rows["tether_transactions"]
    assert (general.min_gas_fee, general.max_gas_fee) == (0.00021, 0.001)
    assert general.avg_gas_fee == pytest.approx(0.000473333333, abs=1e-12)
    assert general.stddev_gas_fee == pytest.approx(0.000456106713, abs=1e-12)
    assert (token.min_gas_fee, token.max_gas_fee) == (0.001, 0.0018)
    assert token.avg_gas_fee == pytest.approx(0.0014, abs=1e-15)
    assert token.stddev_gas_fee == pytest.approx(0.000461880215, abs=1e-12)


def test_no_transfers_keeps_a_null_token_row(spark, chain):
    raw, _, _ = chain
    no_logs = RawTables(raw.blocks, raw.receipts, raw.logs.limit(0), raw.watchlist)
    ledger = ledger_from_raw(no_logs)
    assert lr.token_total_transfers(token_ledger(ledger)).first()[0] == 0
    assert lr.token_burn_count(token_ledger(ledger)).first()[0] == 0
    rows = {r.table: r for r in lr.gas_fee_comparison(ledger).collect()}
    assert rows["tether_transactions"].avg_gas_fee is None and rows["tether_transactions"].stddev_gas_fee is None


def test_session_time_zone_does_not_change_results(spark, chain):
    _, ledger, _ = chain
    before = [tuple(r) for r in lr.activity_peaks(ledger).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in lr.activity_peaks(ledger).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
