"""Runnable jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

The landing folder holds ``raw_blocks.parquet``, ``raw_receipts.parquet``,
``raw_logs.parquet`` and ``watchlist.parquet``, and for some jobs also
``raw_headers.parquet`` and ``raw_logs_backfill.parquet``.  Jobs are lazy: nothing runs
until the caller acts on the returned DataFrame (``show``, ``write``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import hex_to_long
from chainlens.plans import activity as ac
from chainlens.plans import activity_shifts as sh
from chainlens.plans import address_reports as ar
from chainlens.plans import approx_reports as xr
from chainlens.plans import graph_reports as gr
from chainlens.plans import quality as qa
from chainlens.plans import block_reports as br
from chainlens.plans import ledger_reports as lr
from chainlens.plans import token_prices as tp
from chainlens.plans import token_reports as tr
from chainlens.plans import chain_health as ch
from chainlens.plans import incremental as inc
from chainlens.plans import ledger as lg
from chainlens.plans import money_flows as mf
from chainlens.plans import screening as sc
from chainlens.plans.ledger import ledger_from_raw, token_ledger
from chainlens.plans.transactions import build_transactions, transactions_with_receipts
from chainlens.plans.transfers import all_token_transfers as decode_all_transfers
from chainlens.plans.transfers import build_token_transfers, oversized_token_amounts as oversized
from chainlens.session import table_path, tune
from chainlens.sources.landed import RawTables, load_raw_tables


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    tune(spark)
    return load_raw_tables(spark, folder)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from_raw(raw_tables(spark, folder))


def tledger(spark: SparkSession, folder: str) -> DataFrame:
    return token_ledger(ledger(spark, folder))


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table, written to a fresh folder under the session's shared one and read back."""
    path = table_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def write_transactions(spark, folder):
    return _written(transactions(spark, folder), "transactions")


def write_token_transfers(spark, folder):
    return _written(token_transfers(spark, folder), "token-transfers")


def write_ledger(spark, folder):
    return _written(ledger(spark, folder), "ledger")


def write_token_ledger(spark, folder):
    return _written(tledger(spark, folder), "token-ledger")


# Reports over the ledger --------------------------------------------------


def total_transactions(spark, folder):
    return lr.total_transactions(ledger(spark, folder))


def total_transactions_distinct(spark, folder):
    return lr.total_transactions_distinct(ledger(spark, folder))


def top_by_value(spark, folder):
    return lr.top_by_value(ledger(spark, folder))


def duplicated_hashes(spark, folder):
    return lr.duplicated_hashes(ledger(spark, folder))


def activity_peaks(spark, folder):
    return lr.activity_peaks(ledger(spark, folder))


def activity_peaks_by_instant(spark, folder):
    return lr.activity_peaks_by_instant(ledger(spark, folder))


def top_by_gas_fee(spark, folder):
    return lr.top_by_gas_fee(ledger(spark, folder))


def watchlist_senders(spark, folder):
    raw = raw_tables(spark, folder)
    return lr.watchlist_senders(ledger_from_raw(raw), raw.watchlist)


def watchlist_receivers(spark, folder):
    raw = raw_tables(spark, folder)
    return lr.watchlist_receivers(ledger_from_raw(raw), raw.watchlist)


def block_intervals(spark, folder):
    return lr.block_intervals(ledger(spark, folder))


def slow_blocks(spark, folder):
    return lr.slow_blocks(lr.block_intervals(ledger(spark, folder)))


def frequent_senders(spark, folder):
    return lr.frequent_senders(ledger(spark, folder))


def frequent_receivers(spark, folder):
    return lr.frequent_receivers(ledger(spark, folder))


def frequent_senders_by_transaction(spark, folder):
    return lr.frequent_senders_by_transaction(ledger(spark, folder))


def hourly_activity(spark, folder):
    return lr.hourly_activity(ledger(spark, folder))


def time_of_day_profile(spark, folder):
    return lr.time_of_day_profile(ledger(spark, folder))


def gas_fee_comparison(spark, folder):
    return lr.gas_fee_comparison(ledger(spark, folder))


def gas_fee_comparison_by_transaction(spark, folder):
    return lr.gas_fee_comparison_by_transaction(ledger(spark, folder))


# Reports over the token ledger --------------------------------------------


def token_total_transfers(spark, folder):
    return lr.token_total_transfers(tledger(spark, folder))


def token_top_by_value(spark, folder):
    return lr.token_top_by_value(tledger(spark, folder))


def token_activity_peaks(spark, folder):
    return lr.token_activity_peaks(tledger(spark, folder))


def token_frequent_senders(spark, folder):
    return lr.token_frequent_senders(tledger(spark, folder))


def token_frequent_receivers(spark, folder):
    return lr.token_frequent_receivers(tledger(spark, folder))


def token_burn_count(spark, folder):
    return lr.token_burn_count(tledger(spark, folder))


def token_mint_count(spark, folder):
    return lr.token_mint_count(tledger(spark, folder))


def token_supply_change(spark, folder):
    return lr.token_supply_change(tledger(spark, folder))


def watchlist_token_parties(spark, folder):
    raw = raw_tables(spark, folder)
    return lr.watchlist_token_parties(token_ledger(ledger_from_raw(raw)), raw.watchlist)


# Token analytics ------------------------------------------------------------


def daily_token_volume(spark, folder):
    return tr.daily_token_volume(tledger(spark, folder))


def daily_top_transfers(spark, folder):
    return tr.daily_top_transfers(tledger(spark, folder))


def whale_transfers(spark, folder):
    return tr.whale_transfers(tledger(spark, folder))


def transfer_size_histogram(spark, folder):
    return tr.transfer_size_histogram(tledger(spark, folder))


def token_net_flows(spark, folder):
    return tr.token_net_flows(tledger(spark, folder))


def top_token_senders_by_amount(spark, folder):
    return tr.top_token_senders_by_amount(tledger(spark, folder))


def top_token_receivers_by_amount(spark, folder):
    return tr.top_token_receivers_by_amount(tledger(spark, folder))


def sender_fan_out(spark, folder):
    return tr.sender_fan_out(tledger(spark, folder))


def largest_transfer_per_sender(spark, folder):
    return tr.largest_transfer_per_sender(tledger(spark, folder))


def token_pair_flows(spark, folder):
    return tr.token_pair_flows(tledger(spark, folder))


def zero_amount_transfers(spark, folder):
    return tr.zero_amount_transfers(tledger(spark, folder))


# Transactions and addresses ---------------------------------------------------


def transactions(spark, folder):
    raw = raw_tables(spark, folder)
    return build_transactions(raw.blocks, raw.receipts)


def transactions_full(spark, folder, with_wei=False):
    raw = raw_tables(spark, folder)
    return transactions_with_receipts(raw.blocks, raw.receipts, with_wei=with_wei)


def token_transfers(spark, folder):
    raw = raw_tables(spark, folder)
    return build_token_transfers(raw.logs, raw.blocks)


def address_activity(spark, folder):
    return ar.address_activity(transactions(spark, folder))


def address_first_last_seen(spark, folder):
    return ar.address_first_last_seen(transactions(spark, folder))


def new_addresses_per_day(spark, folder):
    return ar.new_addresses_per_day(transactions(spark, folder))


def watchlist_daily_flows(spark, folder):
    raw = raw_tables(spark, folder)
    return ar.watchlist_daily_flows(build_transactions(raw.blocks, raw.receipts), raw.watchlist)


def watchlist_counterparties(spark, folder):
    raw = raw_tables(spark, folder)
    return ar.watchlist_counterparties(build_transactions(raw.blocks, raw.receipts), raw.watchlist)


def top_fee_payers(spark, folder):
    return ar.top_fee_payers(transactions(spark, folder))


def gas_guzzlers(spark, folder):
    return ar.gas_guzzlers(transactions(spark, folder))


def failed_fee_summary(spark, folder):
    return ar.failed_fee_summary(transactions_full(spark, folder))


def contract_creations(spark, folder):
    return ar.contract_creations(transactions_full(spark, folder))


def eth_value_histogram(spark, folder):
    return ar.eth_value_histogram(transactions_full(spark, folder, with_wei=True))


# Blocks -------------------------------------------------------------------------


def block_summary(spark, folder):
    raw = raw_tables(spark, folder)
    return br.block_summary(raw.blocks, build_transactions(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks))


def busiest_blocks(spark, folder):
    return br.busiest_blocks(raw_tables(spark, folder).blocks)


def gas_price_percentiles_by_block(spark, folder):
    return br.gas_price_percentiles_by_block(transactions(spark, folder))


def rolling_gas_price(spark, folder):
    return br.rolling_gas_price(br.gas_price_percentiles_by_block(transactions(spark, folder)))


def block_intervals_from_headers(spark, folder):
    return br.block_intervals_from_headers(raw_tables(spark, folder).blocks)


def slow_blocks_from_headers(spark, folder):
    return br.slow_blocks_from_headers(br.block_intervals_from_headers(raw_tables(spark, folder).blocks))


def interblock_time_stats(spark, folder):
    return br.interblock_time_stats(br.block_intervals_from_headers(raw_tables(spark, folder).blocks))


def missing_block_ranges(spark, folder):
    return br.missing_block_ranges(raw_tables(spark, folder).blocks)


# Every token's transfers ----------------------------------------------------------


def all_token_transfers(spark, folder):
    return decode_all_transfers(raw_tables(spark, folder).logs)


def oversized_token_amounts(spark, folder):
    return oversized(decode_all_transfers(raw_tables(spark, folder).logs))


# Data quality -----------------------------------------------------------------------


def land_raw_tables(spark, folder):
    """Write the clean and quarantined tables to the session's shared folder; returns the counts."""
    landing = qa.land_raw_tables(raw_tables(spark, folder))
    qa.write_landing(landing, table_path(spark, "landing"))
    return landing.counts


def late_arrivals(spark, folder):
    return qa.late_arrivals(raw_tables(spark, folder))


def receipt_coverage_check(spark, folder):
    raw = raw_tables(spark, folder)
    return qa.alert_on_gaps(qa.receipt_coverage_check(raw.blocks, raw.receipts))


def unmatched_transfers(spark, folder):
    raw = raw_tables(spark, folder)
    return qa.unmatched_transfers(build_token_transfers(raw.logs, raw.blocks), build_transactions(raw.blocks, raw.receipts))


# Approximate reports ------------------------------------------------------------------


def gas_fee_quantiles_approx(spark, folder):
    return xr.gas_fee_quantiles_approx(transactions(spark, folder))


def distinct_addresses_approx(spark, folder):
    raw = raw_tables(spark, folder)
    return xr.distinct_addresses_approx(build_transactions(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks))


def daily_active_addresses_approx(spark, folder):
    raw = raw_tables(spark, folder)
    return xr.daily_active_addresses_approx(build_transactions(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks))


def frequent_senders_approx(spark, folder):
    return xr.frequent_senders_approx(ledger(spark, folder))


# Graphs -----------------------------------------------------------------------------------


def watchlist_exposure_hops(spark, folder):
    raw = raw_tables(spark, folder)
    return gr.watchlist_exposure_hops(
        build_transactions(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks), raw.watchlist
    )


def address_components(spark, folder):
    raw = raw_tables(spark, folder)
    return gr.address_components(build_token_transfers(raw.logs, raw.blocks))


# Block ranges and stored ledgers -------------------------------------------------------


def latest_blocks_ledger(spark, folder, n: int = 10):
    return lg.latest_blocks_ledger(raw_tables(spark, folder), n)


def block_range_ledger(spark, folder, lo: int | None = None, hi: int | None = None, output: str | None = None):
    """Ledger of blocks ``lo..hi`` (default: the whole landed span).  The rows replace
    that range's slice of the ledger stored at ``output`` (default: a new table in the
    session's shared folder) and are read back."""
    raw = raw_tables(spark, folder)
    if lo is None or hi is None:
        first, last = raw.blocks.agg(F.min(hex_to_long("number")), F.max(hex_to_long("number"))).first()
        if first is None:
            lo, hi = 1, 0  # nothing has landed: an empty range
        else:
            lo = first if lo is None else lo
            hi = last if hi is None else hi
    return lg.write_block_range(lg.block_range_ledger(raw, lo, hi), output or table_path(spark, "ledger-ranges"), lo, hi)


def incremental_ledger_merge(spark, folder, store_path: str | None = None, runs: int = 4):
    """Keeps a stored ledger current by merging the landed rows in ``runs`` successive
    landing-time slices (each slice one run, as a scheduler would trigger them)."""
    raw = raw_tables(spark, folder)
    store = inc.LedgerStore(spark, store_path or table_path(spark, "ledger-store"))
    cuts = [i / runs for i in range(1, runs)]
    marks = raw.receipts.agg(F.percentile_approx(F.unix_micros("landed_at"), cuts)).first()[0] or []
    for upto in list(marks) + [None]:
        inc.incremental_ledger_merge(store, raw, upto)
    return store.ledger()


# Streams (run until caught up with everything landed) -----------------------------------


def _stream_paths(spark, name):
    root = table_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_ledger(spark, folder):
    from chainlens.streaming.ledger_stream import stream_ledger as run

    out, ckpt = _stream_paths(spark, "stream-ledger")
    tune(spark)
    return run(spark, folder, out, ckpt)


def stream_log_dedup(spark, folder):
    from chainlens.streaming.log_dedup import stream_log_dedup as run

    out, ckpt = _stream_paths(spark, "stream-log-dedup")
    tune(spark)
    return run(spark, folder, out, ckpt)


def stream_watchlist_alerts(spark, folder):
    from chainlens.streaming.alerts import stream_watchlist_alerts as run

    out, ckpt = _stream_paths(spark, "stream-watchlist-alerts")
    return run(spark, folder, raw_tables(spark, folder).watchlist, out, ckpt)


def stream_slow_block_alerts(spark, folder):
    from chainlens.streaming.alerts import stream_slow_block_alerts as run

    out, ckpt = _stream_paths(spark, "stream-slow-blocks")
    tune(spark)
    return run(spark, folder, out, ckpt)


def stream_token_volume_per_minute(spark, folder):
    from chainlens.streaming.token_volume import stream_token_volume_per_minute as run

    out, ckpt = _stream_paths(spark, "stream-token-volume")
    tune(spark)
    return run(spark, folder, out, ckpt)


# Views, the report suite and models --------------------------------------------------------


def publish_views(spark, folder):
    from chainlens.plans import suite

    suite.publish_views(spark, raw_tables(spark, folder))
    return suite.view_row_counts(spark)


def report_suite(spark, folder):
    from chainlens.plans import suite

    return suite.report_rows(suite.report_suite(raw_tables(spark, folder)))


def address_behavior_clusters(spark, folder):
    from chainlens.plans import models

    raw = raw_tables(spark, folder)
    return models.address_behavior_clusters(build_transactions(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks))


def gas_price_forecast(spark, folder):
    from chainlens.plans import models

    raw = raw_tables(spark, folder)
    recent = lg.restrict_to_blocks(raw, *models.recent_span(raw.blocks))
    return models.gas_price_forecast(br.gas_price_percentiles_by_block(build_transactions(recent.blocks, recent.receipts)))


def unlimited_approvals(spark, folder):
    return tr.unlimited_approvals(raw_tables(spark, folder).logs)


def miner_concentration(spark, folder):
    raw = raw_tables(spark, folder)
    return br.miner_concentration(raw.blocks, build_transactions(raw.blocks, raw.receipts))


def nonce_gaps(spark, folder):
    return ar.nonce_gaps(raw_tables(spark, folder).blocks)


def method_selector_counts(spark, folder):
    raw = raw_tables(spark, folder)
    return ar.method_selector_counts(raw.blocks, raw.receipts)


# Chain health and screening -----------------------------------------------------------------


def landing_completeness(spark, folder):
    """Write the table to the session's shared folder, alert on incomplete blocks and return it."""
    raw = raw_tables(spark, folder)
    return ch.alert_on_incomplete(_written(ch.landing_completeness(raw.blocks, raw.receipts, raw.logs), "landing-completeness"))


def canonical_chain(spark, folder):
    return ch.canonical_chain(raw_tables(spark, folder).headers)


def fee_burn_and_tip(spark, folder):
    raw = raw_tables(spark, folder)
    return ch.fee_burn_and_tip(raw.receipts, raw.headers)


def sender_retention(spark, folder):
    return ar.sender_retention(transactions(spark, folder))


def address_poisoning_pairs(spark, folder):
    return sc.address_poisoning_pairs(sc.token_payments(raw_tables(spark, folder).all_logs))


def deposit_address_entities(spark, folder):
    raw = raw_tables(spark, folder)
    return sc.deposit_address_entities(sc.token_payments(raw.all_logs), raw.watchlist)


def watchlist_statements(spark, folder):
    raw = raw_tables(spark, folder)
    return sc.watchlist_statements(sc.ether_moves(raw.blocks, raw.receipts), build_token_transfers(raw.logs, raw.blocks), raw.watchlist)


def mixer_withdrawal_candidates(spark, folder):
    raw = raw_tables(spark, folder)
    return sc.mixer_withdrawal_candidates(sc.ether_moves(raw.blocks, raw.receipts), raw.watchlist)


# Origins of token money -----------------------------------------------------------------------


def allowance_at_transfer(spark, folder):
    return mf.allowance_at_transfer(raw_tables(spark, folder).logs)


def tainted_flows(spark, folder):
    raw = raw_tables(spark, folder)
    return mf.tainted_flows(sc.token_payments(raw.all_logs), raw.watchlist)


# Activity of addresses ------------------------------------------------------------------------


def activity_cube(spark, folder):
    """Store the summary of each day in the session's shared folder, and answer from there."""
    path = table_path(spark, "daily-activity")
    ac.write_daily_summaries(ac.daily_summaries(transactions_full(spark, folder, with_wei=True)), path)
    return ac.activity_cube(ac.read_daily_summaries(spark, path))


def stream_address_sessions(spark, folder):
    from chainlens.streaming.sessions import stream_address_sessions as run

    out, ckpt = _stream_paths(spark, "stream-address-sessions")
    tune(spark)
    return run(spark, folder, out, ckpt)


def activity_shifts(spark, folder):
    return sh.activity_shifts(sc.token_payments(raw_tables(spark, folder).all_logs))


def address_rank(spark, folder):
    return gr.address_rank(sc.token_payments(raw_tables(spark, folder).all_logs))


def flow_cores(spark, folder):
    return gr.flow_cores(sc.token_payments(raw_tables(spark, folder).all_logs))


def wallet_origins(spark, folder):
    raw = raw_tables(spark, folder)
    return gr.wallet_origins(sc.ether_moves(raw.blocks, raw.receipts))


# Token prices ---------------------------------------------------------------------------------


def token_price_candles(spark, folder):
    raw = raw_tables(spark, folder)
    return tp.token_price_candles(tp.trades(tp.placed_transfers(raw.logs, raw.blocks)))


def token_value_per_day(spark, folder):
    raw = raw_tables(spark, folder)
    return tp.token_value_per_day(tp.placed_transfers(raw.logs, raw.blocks))
