"""When the rate of an address's token payments changed, by an optimal division into periods.

A period of L spans with S payments costs S ln(L / S), what a steady rate leaves
unexplained, and each further period a penalty.  The cheapest division is exact:
since the cost of a period is concave in its length, a change can only lie right
before or after a span with payments, so an address's few active spans decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.config import ZERO_ADDRESS

BLOCKS_PER_SPAN = 7200
PENALTY = 10.0
SAME_COST = 1e-9


def cheapest_periods(active: np.ndarray, counts: np.ndarray, n_spans: int, penalty: float = PENALTY) -> list[tuple[int, int, int]]:
    """First span, last span and payments of each period; ``active`` spans, ascending, have ``counts``.

    Of equally cheap divisions the one of fewest periods is taken, then the one
    whose periods start earliest.
    """
    edges = np.unique(np.concatenate([[0, n_spans], active, active + 1]))
    paid = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(active, edges)]
    cost = np.zeros(len(edges))
    starts: list[tuple[int, ...]] = [()]
    for j in range(1, len(edges)):
        n, length = paid[j] - paid[:j], edges[j] - edges[:j]
        total = cost[:j] + np.where(n, n * np.log(length / np.maximum(n, 1)), 0) + penalty * (np.arange(j) > 0)
        cost[j] = total.min()
        ties = np.flatnonzero(total <= cost[j] + SAME_COST).tolist()
        starts.append(min(((*starts[i], i) for i in ties), key=lambda s: (len(s), s)))
    cuts = [*starts[-1], len(edges) - 1]
    return [(int(edges[a]), int(edges[b]) - 1, int(paid[b] - paid[a])) for a, b in zip(cuts, cuts[1:])]


def activity_shifts(payments: DataFrame, penalty: float = PENALTY, blocks_per_span: int = BLOCKS_PER_SPAN) -> DataFrame:
    """One row per sender and period of steady activity.

    ``payments`` are the token's transfers as given by ``token_payments``; amounts
    of 0 and mints are left out.  Spans in which nobody paid are skipped, as if their
    neighbours followed each other.  Payments are counted per sender and span first,
    so what is gathered for one sender is bounded by the number of spans.
    """
    span = F.floor(F.col("at.block_number") / blocks_per_span).alias("span")
    sent = payments.where(F.col("paid") & (F.col("sender") != ZERO_ADDRESS)).groupBy(F.col("sender").alias("address"), span).agg(F.count(F.lit(1)).alias("n"))
    # One row per span (about a day) with payments, so one task can number them.
    spans = sent.select("span").distinct().select("span", (F.row_number().over(Window.orderBy("span")) - 1).alias("place"))
    n_spans = spans.count()

    @F.pandas_udf("array<struct<first:int,last:int,n:bigint>>")
    def periods(active: pd.Series) -> pd.Series:
        rows = (np.array([(a["place"], a["n"]) for a in spans_of_one], np.int64).T for spans_of_one in active)
        return pd.Series([[{"first": a, "last": b, "n": n} for a, b, n in cheapest_periods(*row, n_spans, penalty)] for row in rows], dtype=object)

    gathered = sent.join(spans, "span").groupBy("address").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("active"))
    found = gathered.select("address", F.explode(periods("active")).alias("p")).select("address", "p.*")
    return (
        found.join(spans.select(F.col("place").alias("first"), F.col("span").alias("first_span")), "first")
        .join(spans.select(F.col("place").alias("last"), F.col("span").alias("last_span")), "last")
        .select("address", "first_span", "last_span", F.col("n").alias("n_transfers"), (F.col("n") / (F.col("last") - F.col("first") + 1)).alias("mean_transfers"))
    )
