"""Mining of hard negatives: near vectors of another label, for contrastive training.

Scores are exact integer inner products of scaled vectors.  They come from
Kronecker-packed products: the components of several candidates, biased so that
none is negative, lie in separate bit fields of one wide integer, so each
component of an anchor is multiplied once for all of them, and the fields of the
sum are their scores.

Anchors and candidates meet as blocks of rows.  Each pair of blocks keeps only
the best candidates of every anchor, so little is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.arrow import map_columns
from chainlens.session import scratch_path

ANCHOR_ROWS = 4096  # in a block of anchors
SCORES = 1 << 22  # held at a time
EXACT_BITS = 53  # of an integer held by a double
NO_SCORE = np.iinfo(np.int64).min


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows`` (matrices of int64), exactly."""
    anchor_bias, row_bias = anchors.min(initial=0), rows.min(initial=0)
    left, right = anchors - anchor_bias, rows - row_bias
    width = max(1, (int(left.max(initial=0)) * int(right.max(initial=0)) * rows.shape[1]).bit_length())
    # Wide integers are doubles where these are exact, and Python's integers beyond.
    fields, kind = (EXACT_BITS // width, float) if width <= EXACT_BITS else (2, object)
    words = -(-len(rows) // fields)
    places = np.array([1 << width * f for f in range(fields)], dtype=kind)
    packed = np.tensordot(places, np.pad(right, ((0, words * fields - len(rows)), (0, 0))).astype(kind).reshape(words, fields, rows.shape[1]), (0, 1))
    products = left.astype(kind) @ packed.T
    if kind is float:
        products = products.astype(np.int64)
    scores = np.stack([products >> width * f & (1 << width) - 1 for f in range(fields)], axis=2).reshape(len(anchors), words * fields)
    scores = scores[:, : len(rows)] + anchor_bias * right.sum(axis=1) + row_bias * anchors.sum(axis=1)[:, None]
    return scores.astype(np.int64)


def best(scores: np.ndarray, eligible: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest eligible scores of each row; of equal ones the first columns."""
    found = np.where(eligible, scores, NO_SCORE)
    if found.shape[1] > k:
        eligible = eligible & (found >= np.partition(found, -k, axis=1)[:, [-k]])
    row, column = np.nonzero(eligible)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < k], column[nth < k]


def _blocks(df: DataFrame, name: str) -> DataFrame:
    """The rows of each Arrow batch in one cell."""

    def pack(batches):
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])

    return df.mapInArrow(pack, f"{name} binary")


def _unpacked(cell: bytes) -> pa.Table:
    """Rows in the order of their ids."""
    return pa.ipc.open_stream(cell).read_all().sort_by("id")


def _components(table: pa.Table, width: int, scale: int) -> np.ndarray:
    """Scaled vectors as a matrix; shorter ones end in zeros."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return matrix


def _meet(anchors: DataFrame, vectors: DataFrame, scale: int, choose: Callable, schema: str) -> DataFrame:
    """Score all ``anchors`` against all ``vectors`` and keep what ``choose`` picks.

    ``choose(anchors, rows, scores)`` gets two tables and returns the columns of
    ``schema``.
    """
    spark = anchors.sparkSession
    path = scratch_path(spark, "anchors")
    parts = -(-anchors.count() // ANCHOR_ROWS)
    _blocks(anchors.repartition(max(1, parts)), "anchors").withColumn("part", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    numbers = [r.part for r in stored.select("part").collect()]  # one number per thousands of anchors
    met = _blocks(vectors, "rows").withColumn("part", F.explode(F.lit(numbers).cast("array<bigint>"))).join(stored, "part")

    def score(anchor_blocks, row_blocks):
        columns = []
        for left, right in zip(map(_unpacked, anchor_blocks), map(_unpacked, row_blocks)):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), default=0) for t in (left, right))
            rows, step = _components(right, width, scale), max(1, SCORES // max(1, len(right)))
            for start in range(0, len(left), step):
                part = left.slice(start, step)
                columns.append(choose(part, right, packed_scores(_components(part, width, scale), rows)))
        return [np.concatenate(c) for c in zip(*columns)] or [[]] * len(schema.split(","))

    return map_columns(met.select("anchors", "rows"), score, schema)


def _first(df: DataFrame, group: list[str], score: str, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest score, then the smallest id; ``rank`` counts from 1."""
    ordered = Window.partitionBy(*group).orderBy(F.desc(score), by)
    return df.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and each of its nearest positives.

    ``vectors``: ``vec_id``, ``embedding``, ``label``; ``is_anchor`` is a condition
    on them.  Components count as ``floor(scale * x)``.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; negatives
    have another label and a score between the two percentages of the positive's.
    Of equal scores the smaller id comes first.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  Of several rows with one id, the one with the smallest label,
    then vector, counts.  Shorter vectors count as if they ended in zeros; an empty
    table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    one = F.min(F.struct("label", F.col("embedding").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    path = scratch_path(spark, "vectors")
    usable.groupBy(F.col("vec_id").alias("id")).agg(one.alias("v")).select("id", "v.*").write.parquet(path)
    stored = spark.read.parquet(path)
    anchors, rows = stored.where("is_anchor").drop("is_anchor"), stored.drop("is_anchor")

    def same_label(left, right, scores):
        a, b = (t["id"].to_numpy() for t in (left, right))
        same = left["label"].to_numpy()[:, None] == right["label"].to_numpy()
        i, j = best(scores, same & (a[:, None] != b), positives)
        return a[i], b[j], scores[i, j]

    near = _meet(anchors, rows, scale, same_label, "id long, positive_id long, positive_score long")
    path = scratch_path(spark, "positives")
    _first(near, ["id"], "positive_score", "positive_id", positives).drop("rank").write.parquet(path)
    wanted = spark.read.parquet(path).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("positives"))

    def in_band(left, right, scores):
        a, b = (t["id"].to_numpy() for t in (left, right))
        other = left["label"].to_numpy()[:, None] != right["label"].to_numpy()
        given = left["positives"].to_pylist()
        found = []
        for nth in range(positives):
            held = np.array([i for i, p in enumerate(given) if len(p) > nth], int)
            positive = np.array([(given[i][nth]["positive_id"], given[i][nth]["positive_score"]) for i in held], np.int64).reshape(-1, 2)
            least, most = -(-least_percent * positive[:, [1]] // 100), most_percent * positive[:, [1]] // 100
            own = scores[held]
            i, j = best(own, other[held] & (own >= least) & (own <= most), negatives)
            found.append((a[held[i]], positive[i, 0], positive[i, 1], b[j], own[i, j]))
        return [np.concatenate(c) for c in zip(*found)]

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = _meet(anchors.join(wanted, "id"), rows, scale, in_band, schema)
    ranked = _first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
