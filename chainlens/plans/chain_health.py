"""Jobs that judge whether the landed chain is complete, which blocks it kept and where its fees went."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.config import LOCAL_TIMEZONE
from chainlens.functions.hexcodec import hex_to_decimal38, hex_to_long, strip_hash
from chainlens.functions.timecols import epoch_to_local
from chainlens.operators.checks import require
from chainlens.operators.graph import highest_descendant


def landing_completeness(blocks: DataFrame, receipts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per block number seen in any table: whether the block landed, and its missing receipts and logs.

    A block numbers its logs from 0, so every hole below its highest log is a missing one.
    """
    number = hex_to_long("number").alias("block_number")
    landed = blocks.select(number, F.lit(True).alias("landed"))
    transactions = blocks.select(number, F.explode("transactions.hash").alias("hash")).select(
        "block_number", strip_hash("hash").alias("transaction_hash")
    )
    with_receipt = receipts.select(strip_hash("transactionHash").alias("transaction_hash"))
    unreceipted = transactions.distinct().join(with_receipt, "transaction_hash", "left_anti")
    log_holes = (
        logs.select(hex_to_long("blockNumber").alias("block_number"), hex_to_long("logIndex").alias("log_index"))
        .distinct()
        .groupBy("block_number")
        .agg((F.max("log_index") + 1 - F.count(F.lit(1))).alias("missing_logs"))
    )
    parts = [
        landed.distinct(),
        receipts.select(hex_to_long("blockNumber").alias("block_number")).distinct(),
        unreceipted.groupBy("block_number").agg(F.count(F.lit(1)).alias("missing_receipts")),
        log_holes,
    ]
    seen = parts[0]
    for part in parts[1:]:
        seen = seen.unionByName(part, allowMissingColumns=True)
    per_block = seen.groupBy("block_number").agg(
        F.coalesce(F.max("landed"), F.lit(False)).alias("block_landed"),
        F.coalesce(F.max("missing_receipts"), F.lit(0)).cast("bigint").alias("n_missing_receipts"),
        F.coalesce(F.max("missing_logs"), F.lit(0)).cast("bigint").alias("n_missing_logs"),
    )
    complete = F.col("block_landed") & (F.col("n_missing_receipts") == 0) & (F.col("n_missing_logs") == 0)
    return per_block.withColumn("complete", complete)


def alert_on_incomplete(completeness: DataFrame) -> DataFrame:
    """Log an error when any block is incomplete, and return the table either way."""
    n = completeness.where(~F.col("complete")).count()
    if n:
        logging.getLogger(__name__).error("%d blocks have not landed completely", n)
    return completeness


def canonical_chain(headers: DataFrame) -> DataFrame:
    """Each announced header with the highest block built on it, and whether the chain kept it.

    Of the headers that share a number, the one whose branch grew highest is
    ``canonical`` and the others are ``orphaned``; branches of the same height
    are ``undecided``.
    """
    distinct = headers.select(
        F.lower("hash").alias("node"),
        F.lower("parentHash").alias("parent"),
        F.col("hash").alias("block_hash"),
        hex_to_long("number").alias("value"),
    ).dropDuplicates(["node"])
    reach = highest_descendant(distinct)
    at_number = Window.partitionBy("block_number")
    rivals = (
        distinct.join(reach, "node")
        .select("block_hash", F.col("value").alias("block_number"), F.col("best").alias("reach"))
        .withColumn("_highest", F.col("reach") == F.max("reach").over(at_number))
        .withColumn("_n_highest", F.count_if("_highest").over(at_number))
    )
    status = F.when(~F.col("_highest"), "orphaned").when(F.col("_n_highest") == 1, "canonical").otherwise("undecided")
    return rivals.select("block_hash", "block_number", "reach", status.alias("status"))


def _wei_as_ether(wei: Column) -> Column:
    """An exact decimal amount of wei as the nearest double in ether."""
    return F.concat(wei.cast("string"), F.lit("e-18")).cast("double")


def fee_burn_and_tip(receipts: DataFrame, headers: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """Per local day, gas fees split into the burned base fee and the tip.

    Receipts are summed per block first, so the join with the headers carries
    one row per block.  A receipt whose block header is missing fails the run.
    """
    per_block = (
        receipts.select(
            strip_hash("transactionHash").alias("transaction_hash"),
            F.lower("blockHash").alias("block_hash"),
            hex_to_decimal38("gasUsed").alias("gas"),
            hex_to_decimal38("effectiveGasPrice").alias("price"),
        )
        .dropDuplicates(["transaction_hash"])
        .groupBy("block_hash")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("gas").alias("gas"), F.sum(F.col("gas") * F.col("price")).alias("fees"))
    )
    base_fees = headers.select(
        F.lower("hash").alias("block_hash"), hex_to_long("timestamp").alias("timestamp"), hex_to_decimal38("baseFeePerGas").alias("base_fee")
    ).dropDuplicates(["block_hash"])
    known = per_block.join(base_fees, "block_hash", "left").where(
        require(F.col("timestamp").isNotNull(), F.concat(F.lit("receipts of a block without header: "), F.coalesce("block_hash", F.lit("null"))))
    )
    daily = known.groupBy(F.to_date(epoch_to_local("timestamp", tz)).alias("day")).agg(
        F.sum("n").alias("n_transactions"), F.sum("fees").alias("fees"), F.sum(F.col("gas") * F.col("base_fee")).alias("burned")
    )
    return daily.select(
        "day",
        "n_transactions",
        _wei_as_ether(F.col("fees")).alias("fees_eth"),
        _wei_as_ether(F.col("burned")).alias("burned_eth"),
        _wei_as_ether(F.col("fees") - F.col("burned")).alias("tips_eth"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the jobs above, over the raw views.

LANDING_COMPLETENESS_SQL = """
WITH blk AS (SELECT DISTINCT ON (n) CAST(number AS BIGINT) AS n, transactions FROM raw_blocks),
tx AS (SELECT n, lower(t.hash) AS h FROM (SELECT n, unnest(transactions) AS t FROM blk)),
lacking AS (SELECT n, count(*) AS k FROM tx WHERE h NOT IN (SELECT lower(transactionHash) FROM raw_receipts) GROUP BY n),
lg AS (SELECT CAST(blockNumber AS BIGINT) AS n, max(CAST(logIndex AS BIGINT)) + 1 - count(DISTINCT CAST(logIndex AS BIGINT)) AS k
       FROM raw_logs GROUP BY 1),
seen AS (SELECT n FROM blk UNION SELECT n FROM lg UNION SELECT CAST(blockNumber AS BIGINT) FROM raw_receipts)
SELECT s.n AS block_number, blk.n IS NOT NULL AS block_landed, coalesce(lacking.k, 0) AS n_missing_receipts,
       coalesce(lg.k, 0) AS n_missing_logs,
       blk.n IS NOT NULL AND coalesce(lacking.k, 0) = 0 AND coalesce(lg.k, 0) = 0 AS complete
FROM seen s LEFT JOIN blk ON blk.n = s.n LEFT JOIN lacking ON lacking.n = s.n LEFT JOIN lg ON lg.n = s.n"""
CANONICAL_CHAIN_SQL = """
WITH RECURSIVE h AS (SELECT DISTINCT hash, parentHash, CAST(number AS BIGINT) AS n FROM raw_headers),
below AS (
    SELECT hash AS top, hash, n FROM h
    UNION
    SELECT b.top, c.hash, c.n FROM below b JOIN h c ON c.parentHash = b.hash
),
reached AS (SELECT top, max(n) AS reach FROM below GROUP BY top),
ranked AS (SELECT hash, n, reach, max(reach) OVER (PARTITION BY n) AS best FROM h JOIN reached ON top = hash)
SELECT hash AS block_hash, n AS block_number, reach,
       CASE WHEN reach < best THEN 'orphaned'
            WHEN count(*) FILTER (WHERE reach = best) OVER (PARTITION BY n) = 1 THEN 'canonical' ELSE 'undecided' END AS status
FROM ranked"""
FEE_BURN_AND_TIP_SQL = """
WITH rc AS (SELECT DISTINCT transactionHash, blockHash, CAST(gasUsed AS HUGEINT) AS gas, CAST(effectiveGasPrice AS HUGEINT) AS price
            FROM raw_receipts),
h AS (SELECT DISTINCT hash, CAST("timestamp" AS BIGINT) AS ts, CAST(baseFeePerGas AS HUGEINT) AS base FROM raw_headers),
daily AS (
    SELECT CAST(timezone('Europe/Madrid', to_timestamp(ts)) AS DATE) AS day, count(*) AS n,
           CAST(sum(gas * price) AS HUGEINT) AS fees, CAST(sum(gas * base) AS HUGEINT) AS burned
    FROM rc JOIN h ON hash = blockHash GROUP BY 1
)
SELECT day, n AS n_transactions, CAST(CAST(fees AS VARCHAR) || 'e-18' AS DOUBLE) AS fees_eth,
       CAST(CAST(burned AS VARCHAR) || 'e-18' AS DOUBLE) AS burned_eth,
       CAST(CAST(fees - burned AS VARCHAR) || 'e-18' AS DOUBLE) AS tips_eth
FROM daily"""
