"""Packing tokenised documents into training sequences with best-two-fit.

Only lengths decide how documents fit together, so the plan is made from the
number of documents of each length: at most one row per length up to the
sequence length, however many documents there are.  Each sequence is filled
greedily; then its smallest document gives way to two unpacked ones that fill
the gap more tightly.  Equal sequences are planned at once, and every document
finds its place by its rank among the documents of its length.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm.arrow import map_columns
from chainlens.llm.word_bpe import shared_encoder
from chainlens.session import scratch_path

END_OF_DOCUMENT = 1


def tokenise(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, close it with an end mark and cut what is too long.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, with ``ids`` (array of int) on request.  Null counts as empty:
    such a document is its end mark.  Strings of special tokens are ordinary text.
    """
    encoder = shared_encoder(docs, tokenizer_file, special_tokens=False)

    def cut(keys, texts):
        rows = []
        for key, ids in zip(keys, encoder.value.encode(texts)):
            ids = np.append(ids, np.int32(END_OF_DOCUMENT)).astype("<i4")
            for piece, start in enumerate(range(0, len(ids), sequence_length)):
                part = ids[start : start + sequence_length]
                rows.append((key, piece, start, len(part), zlib.crc32(part), *([part] if keep_ids else [])))
        return list(zip(*rows)) or [[]] * (5 + keep_ids)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_columns(docs.select("doc_id", "text"), cut, schema)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Plan bins for ``counts[length]`` items: what a bin holds, and how many such bins.

    A bin starts with the largest item left and takes the largest that fits
    until none does.  Its smallest item is then exchanged for the two unpacked
    items that fill most of the gap this leaves, if they fill more than it did.
    """
    left = {length: n for length, n in counts.items() if n}
    free = sum(1 << length for length in left)  # bit per length that is left

    def largest(most: int) -> int:
        return (free & ((1 << (most + 1)) - 1)).bit_length() - 1

    bins = []
    while left:
        held: dict[int, int] = {}
        room = capacity

        def move(length: int, n: int) -> None:
            nonlocal free, room
            held[length] = held.get(length, 0) + n
            left[length] -= n
            room -= n * length
            free = free | 1 << length if left[length] else free & ~(1 << length)

        while (length := largest(room)) > 0:
            move(length, min(left[length], room // length))
        smallest = min(held)
        if room:
            gap, best, a = room + smallest, (smallest, 0), largest(room + smallest - 1)
            while 2 * a > best[0]:
                b = largest(min(a - (left[a] < 2), gap - a))
                if b > 0 and a + b > best[0]:
                    best = (a + b, a)
                if best[0] == gap:
                    break
                a = largest(a - 1)
            if best[1]:
                move(smallest, -1)
                move(best[1], 1)
                move(best[0] - best[1], 1)
        held = {length: n for length, n in held.items() if n}
        # The same choices follow as long as every length lasts.
        more = min(left[length] // n for length, n in held.items())
        for length, n in held.items():
            move(length, n * more)
            held[length] -= n * more
            if not left[length]:
                del left[length]
        bins.append((held, more + 1))
    return bins


def place(pieces: DataFrame, sequence_length: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there, gapless from 0.

    ``pieces`` (``doc_id``, ``piece``, ``length`` and any others) is read several
    times; pass a stored table.  Its columns stay.
    """
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length at most
    slots, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for held, times in best_two_fit(counts, sequence_length):
        offset = 0
        for length, n in held.items():
            slots.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    # Both tables are bounded by the sequence length, not by the documents.
    slots = F.broadcast(spark.createDataFrame(slots, "length long, first long, stop long, each long, sequence long, at long"))
    # Ranks within a length are counted in about sqrt(n) groups of sqrt(n) pieces.
    shares = F.broadcast(spark.createDataFrame([(length, int(n**0.5) + 1) for length, n in counts.items()], "length long, shares long"))
    dealt = pieces.join(shares, "length").withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), "shares")).drop("shares")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("first")
    found = ranked.join(slots, "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop")))
    return found.select(
        *(pieces[c] for c in pieces.columns),
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into few sequences.

    One row per piece: the columns of ``tokenise`` with ``sequence_id`` and
    ``offset``.  Repeated rows are packed each; other columns are ignored; no
    documents give no rows.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    tokenise(docs, tokenizer_file, sequence_length, keep_ids).write.parquet(path)
    return place(docs.sparkSession.read.parquet(path), sequence_length)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
