"""Where token amounts come from and go: approvals behind transfers, and the origin of spent money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.config import APPROVAL_TOPIC, TOKEN_DECIMALS, ZERO_ADDRESS
from chainlens.functions.addresses import clean_watchlist
from chainlens.operators.ordered import as_of_join, overlaps
from chainlens.operators.parties import by_party
from chainlens.operators.sequence import running_minimum, running_totals
from chainlens.plans.screening import value_moves
from chainlens.plans.transfers import all_token_transfers
from chainlens.session import scratch_path


def allowance_at_transfer(logs: DataFrame) -> DataFrame:
    """Every transfer of every token with the approval that its owner had last given for it.

    Any spender and any amount count, 0 included; transfers use up no allowance.
    The approval's columns are NULL where there is none before the transfer.
    """
    transfers = all_token_transfers(logs).select("block_number", "log_index", "contract", "from_address", "to_address", "amount_text")
    approvals = all_token_transfers(logs, APPROVAL_TOPIC).select(
        "contract", "from_address", "block_number", "log_index", F.col("to_address").alias("spender_address"), F.col("amount_text").alias("allowance_text")
    )
    joined = as_of_join(transfers, approvals, ["contract", "from_address"], ["block_number", "log_index"])
    return joined.select(
        *transfers.columns,
        "latest.spender_address",
        "latest.allowance_text",
        F.col("latest.block_number").alias("approval_block_number"),
        F.col("latest.log_index").alias("approval_log_index"),
    )


def tainted_flows(payments: DataFrame, watchlist: DataFrame, decimals: int = TOKEN_DECIMALS) -> DataFrame:
    """Which received amounts each payment spends, first in, first out.

    On a line of money, an address's receipts lie end to end, and so do the parts
    of its payments that they cover; a payment spends the receipts that it
    overlaps.  With R received and P paid in total, the payments up to one cover
    P + min(0, the lowest R - P so far): what was missing at some time was money
    from before the data, and later receipts don't make up for it.

    ``payments`` are the token's transfers as given by ``token_payments``.
    ``source_listed`` marks money that came straight from a watchlisted address.
    """
    spark = payments.sparkSession
    nothing = F.lit(0).cast("decimal(38,0)")
    entries = by_party(value_moves(payments).select("at.*", "sender", "receiver", "amount"), "sender", "receiver").where(F.col("address") != ZERO_ADDRESS)
    entries = entries.select(
        "address", "block_number", "log_index", "is_sender", "sender",
        F.when(F.col("is_sender"), nothing).otherwise(F.col("amount")).alias("received"),
        F.when(F.col("is_sender"), F.col("amount")).otherwise(nothing).alias("paid"),
    )
    path = scratch_path(spark, "account-entries")
    place = ["block_number", "log_index"]
    running_totals(entries, ["address"], place, {"received": "in_total", "paid": "out_total"}).write.parquet(path)
    accounts = spark.read.parquet(path)

    receipts = accounts.where("not is_sender").select(
        "address", F.col("block_number").alias("source_block_number"), F.col("log_index").alias("source_log_index"),
        F.col("sender").alias("source_address"), _money(F.col("in_total") - F.col("received")).alias("start"), _money(F.col("in_total")).alias("end"),
    )
    left = accounts.where("is_sender").withColumn("left", _money(F.col("in_total") - F.col("out_total")))
    missing = running_minimum(left, ["address"], place, "left", "lowest_before").withColumn("before", F.least(F.coalesce("lowest_before", nothing), nothing))
    covered = missing.select(
        "address", *place,
        _money(F.col("out_total") - F.col("paid") + F.col("before")).alias("start"),
        _money(F.col("out_total") + F.least("before", "left")).alias("end"),
    )
    spent = overlaps(covered, receipts, ["address"])
    listed = clean_watchlist(watchlist).select(F.col("address").alias("source_address"), F.lit(True).alias("source_listed"))
    return (
        spent.select(
            "left.block_number", "left.log_index", "right.source_block_number", "right.source_log_index",
            F.col("address").alias("spender_address"), "right.source_address",
            F.concat(F.col("length").cast("string"), F.lit(f"e-{decimals}")).cast(f"decimal(38,{decimals})").alias("spent_usdt"),
        )
        .join(listed, "source_address", "left")
        .select(
            *place, "source_block_number", "source_log_index", "spender_address", "source_address", "spent_usdt",
            F.coalesce("source_listed", F.lit(False)).alias("source_listed"),
        )
    )


def _money(amount):
    return amount.cast("decimal(38,0)")
