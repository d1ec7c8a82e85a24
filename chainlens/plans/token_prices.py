"""Token prices from trades against the dollar token, and the value of all transfers at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.config import TOKEN_CONTRACT, TOKEN_DECIMALS
from chainlens.functions.hexcodec import hex_to_long, strip_hash
from chainlens.functions.timecols import epoch_to_local
from chainlens.operators.checks import require
from chainlens.operators.ordered import as_of_join
from chainlens.plans.transfers import all_token_transfers
from chainlens.session import scratch_path

PLACE = ["block_number", "transaction_index", "log_index"]


def placed_transfers(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every token transfer with its transaction's place, sender and local day.

    A transfer whose transaction has not landed fails the run.
    """
    fields = ["hash", "transactionIndex", "from"]
    exploded = blocks.select(
        epoch_to_local(hex_to_long("timestamp")).cast("date").alias("day"),
        F.explode(F.arrays_zip(*[F.col(f"transactions.{f}").alias(f) for f in fields])).alias("t"),
    )
    transactions = exploded.select(
        strip_hash("t.hash").alias("transaction_hash"), hex_to_long("t.transactionIndex").alias("transaction_index"), F.lower("t.from").alias("trader"), "day"
    ).dropDuplicates(["transaction_hash"])
    joined = all_token_transfers(logs).join(transactions, "transaction_hash", "left")
    return joined.where(require(F.col("day").isNotNull(), F.concat(F.lit("transfer of a transaction that has not landed: 0x"), F.col("transaction_hash"))))


def trades(transfers: DataFrame, currency: str = TOKEN_CONTRACT, decimals: int = TOKEN_DECIMALS) -> DataFrame:
    """Transactions whose sender exchanged a token for the currency with one other address.

    Self-transfers aside, the sender pays once and is paid once, by the address that it
    paid; one of the two amounts is in the currency and neither is 0.  ``price`` is in
    whole units of the currency for one raw unit of the token, whose decimals are unknown.
    """
    pays = F.col("from_address") == F.col("trader")
    own = transfers.where((F.col("from_address") != F.col("to_address")) & (pays | (F.col("to_address") == F.col("trader"))))
    in_currency = F.col("contract") == currency
    amount = F.struct("contract", "amount_text", "raw_amount")
    sides = own.groupBy("transaction_hash").agg(
        F.count_if(pays).alias("n_paid"),
        F.count_if(~pays).alias("n_received"),
        F.count_if(in_currency).alias("n_currency"),
        F.count_if(F.col("amount_text") == "0").alias("n_empty"),
        F.max(F.when(pays, F.col("to_address"))).alias("partner"),
        F.max(F.when(~pays, F.col("from_address"))).alias("payer"),
        F.max(F.when(in_currency, amount)).alias("money"),
        F.max(F.when(~in_currency, amount)).alias("token"),
        *(F.first(c).alias(c) for c in ("block_number", "transaction_index", "day")),
    )
    found = sides.where("n_paid = 1 and n_received = 1 and n_currency = 1 and n_empty = 0 and partner = payer")
    found = found.where(require(F.col("money.raw_amount").isNotNull(), F.concat(F.lit("currency amount of 10^38 or more in transaction 0x"), F.col("transaction_hash"))))
    price = F.col("money.amount_text").cast("double") / F.lit(10.0**decimals) / F.col("token.amount_text").cast("double")
    return found.select("token.contract", "block_number", "transaction_index", "day", price.alias("price"), F.col("money.raw_amount").alias("paid"))


def token_price_candles(traded: DataFrame, decimals: int = TOKEN_DECIMALS) -> DataFrame:
    """Opening, highest, lowest and closing price of each token and local day with a trade."""
    at = F.struct("block_number", "transaction_index")
    return traded.groupBy("contract", "day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.min_by("price", at).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", at).alias("close_price"),
        F.concat(F.sum("paid").cast("decimal(38,0)").cast("string"), F.lit(f"e-{decimals}")).cast(f"decimal(38,{decimals})").alias("volume_usdt"),
    )


def token_value_per_day(transfers: DataFrame, currency: str = TOKEN_CONTRACT, decimals: int = TOKEN_DECIMALS) -> DataFrame:
    """Transfers of each token and local day, valued at the token's last price.

    A trade's price already holds for the transfers of its own transaction; transfers
    before a token's first trade have none.  ``transfers`` are given by
    ``placed_transfers``; they are stored once, as they are both traded and valued.
    """
    path = scratch_path(transfers.sparkSession, "placed-transfers")
    transfers.write.parquet(path)
    placed = transfers.sparkSession.read.parquet(path)
    # A trade stands before all logs of its transaction.
    prices = trades(placed, currency, decimals).select("contract", "block_number", "transaction_index", F.lit(-1).cast("long").alias("log_index"), "price")
    moved = placed.select("contract", *PLACE, "day", F.col("amount_text").cast("double").alias("amount"))
    tokens = as_of_join(moved.where(F.col("contract") != currency), prices, ["contract"], PLACE).withColumn("price", F.col("latest.price")).drop("latest")
    money = moved.where(F.col("contract") == currency).withColumn("price", F.lit(10.0**-decimals))
    return tokens.unionByName(money).groupBy("contract", "day").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.count("price").alias("n_priced"), F.sum(F.col("amount") * F.col("price")).alias("value_usdt")
    )
