"""Near-duplicate documents by SimHash, joined through a covering code.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
To find all fingerprints within two bits of each other without comparing every
pair, the codewords of a covering code serve as anchors: no fingerprint is
farther from an anchor than the covering radius.  Each fingerprint is at home
at its nearest anchor and is copied to every anchor within the covering radius
plus the threshold where a neighbour could be at home; only fingerprints that
meet at an anchor are compared.

The code is the perfect binary Golay code (23 bits, radius 3) on each of the
two lowest blocks of 23 bits: 2^24 anchors with about 61 copies a fingerprint.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.arrow import map_columns
from chainlens.operators.graph import connected_components
from chainlens.session import scratch_path

HASH_SEED = 42
NAMELESS = 1 << 62  # documents have smaller ids

_GOLAY = 0b101011100011  # generator polynomial of the Golay code
_BITS, _RADIUS = 23, 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, A-Z in lower case, as a signed integer.

    Repeated shingles count each time.  A text of fewer words than a shingle is
    one shingle; a text without words, or null, gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - k + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[k - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


class GolayAnchors:
    """Codewords near a 64-bit word, for two blocks of 23 bits.

    Words with the same remainder by the generator polynomial (the syndrome)
    differ from their near codewords by the same patterns.  ``patterns[e]``
    lists, by syndrome, those of weight ``radius + e`` (up to the radius for e = 0).
    """

    def __init__(self, threshold: int):
        self.threshold = threshold
        of_bit = []
        for bit in range(_BITS):
            word = 1 << bit
            for high in range(bit, 10, -1):
                if word >> high & 1:
                    word ^= _GOLAY << (high - 11)
            of_bit.append(word)
        self.of_bit = np.array(of_bit)
        self.patterns = []
        for excess in range(threshold + 1):
            weights = range(_RADIUS + 1) if excess == 0 else [_RADIUS + excess]
            chosen = [list(c) for w in weights for c in combinations(range(_BITS), w)]
            masks = np.array([sum(1 << b for b in c) for c in chosen])
            syndromes = self._syndrome(masks)
            order = np.argsort(syndromes, kind="stable")
            counts = np.bincount(syndromes, minlength=1 << 11)
            self.patterns.append((masks[order], np.cumsum(counts) - counts, counts))

    def _syndrome(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        for bit in range(_BITS):
            out ^= np.where(words >> bit & 1, self.of_bit[bit], 0)
        return out

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, anchors, and whether the anchor is the row's home."""
        blocks = [words >> (_BITS * i) & ((1 << _BITS) - 1) for i in range(2)]
        syndromes = [self._syndrome(b) for b in blocks]
        rows, anchors, home = [], [], []
        for first in range(self.threshold + 1):
            for second in range(self.threshold + 1 - first):
                (p1, start1, n1), (p2, start2, n2) = self.patterns[first], self.patterns[second]
                many = n1[syndromes[0]] * n2[syndromes[1]]
                row = np.repeat(np.arange(len(words)), many)
                k = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                s1, s2 = syndromes[0][row], syndromes[1][row]
                c1 = blocks[0][row] ^ p1[start1[s1] + k // n2[s2]]
                c2 = blocks[1][row] ^ p2[start2[s2] + k % n2[s2]]
                rows.append(row)
                anchors.append(c1 >> 11 | c2 >> 11 << 12)  # the upper 12 bits name a codeword
                home.append(np.full(len(row), first + second == 0))
        return np.concatenate(rows), np.concatenate(anchors), np.concatenate(home)


def close_pairs(fingerprints: DataFrame, threshold: int = 2) -> DataFrame:
    """All pairs of distinct fingerprints that differ in 1 to ``threshold`` bits.

    ``fingerprints``: ``node``, ``fingerprint`` (long), each fingerprint once.
    Returns ``src`` and ``dst``, each pair once.
    """
    anchors = GolayAnchors(threshold)

    def place(nodes, words):
        nodes, words = np.array(nodes, np.int64), np.array(words, np.int64)
        row, anchor, home = anchors.near(words)
        return nodes[row], words[row], anchor, home

    placed = map_columns(fingerprints.select("node", "fingerprint"), place, "node long, fingerprint long, anchor int, home boolean")
    at_home = placed.where("home").select("anchor", F.col("node").alias("src"), F.col("fingerprint").alias("own"))
    near = F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint"))) <= threshold
    # Spark takes the copies to be as small as the fingerprints and would broadcast them all through the driver.
    return at_home.join(placed.hint("merge"), "anchor").where(near & (F.col("own") < F.col("fingerprint"))).select("src", F.col("node").alias("dst"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, threshold: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few bits.

    One row per row of ``docs``: the id column, ``fingerprint`` (long) and
    ``component_id``, the smallest id that links reach.  Texts without words
    share fingerprint zero and link like any other.  Rows with a null id link too;
    a group without any id has a null component.  Other columns are ignored.
    """
    component = F.when(F.col("component_id") < NAMELESS, F.col("component_id")).alias("component_id")
    return _grouped(docs, shingle_words, threshold, id_column, text_column).select(F.col("id").alias(id_column), "fingerprint", component)


def _grouped(docs: DataFrame, shingle_words: int, threshold: int, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text_hash``, ``fingerprint`` and ``component_id`` of each row; a group without ids gets one from ``NAMELESS`` on."""
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    texts = docs.select(F.col(id_column).cast("long"), F.xxhash64(text_column), text_column)
    map_columns(texts, lambda ids, hashes, texts: (ids, hashes, [fingerprint(t, shingle_words) for t in texts]), "id long, text_hash long, fingerprint long").write.parquet(path)
    rows = spark.read.parquet(path)
    # Equal fingerprints form one node, named by its smallest id, or else by a number above all ids.
    nameless = F.xxhash64("fingerprint").bitwiseAND(F.lit(NAMELESS - 1)) + F.lit(NAMELESS)
    nodes = rows.groupBy("fingerprint").agg(F.coalesce(F.min("id"), nameless).alias("node"))
    pairs = close_pairs(nodes, threshold)
    components = connected_components(pairs, nodes.select("node"))
    # Either join would otherwise broadcast a row per document or fingerprint through the driver.
    labels = nodes.join(components.hint("merge"), "node", "left").select("fingerprint", F.col("component").alias("component_id"))
    return rows.hint("merge").join(labels, "fingerprint").select("id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, threshold: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One text of each group of ``docs``: that of the smallest id, a null id coming last.

    Different texts may share an id or have none; then a hash decides.  Rows that
    repeat both id and text stay or go together.
    """
    groups = _grouped(docs, shingle_words, threshold, id_column, text_column)
    row = F.struct(F.col("id").isNull().alias("nameless"), F.coalesce("id", F.lit(0)).alias("id"), "text_hash")
    stays = groups.groupBy("component_id").agg(F.min(row).alias("stays"))
    copies = groups.join(stays, "component_id").where(row != F.col("stays"))
    copies = copies.select(F.col("id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).distinct()
    return docs.join(copies, docs[id_column].eqNullSafe(F.col("copy_id")) & (F.xxhash64(docs[text_column]) == F.col("copy_hash")), "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a folder."""
    groups = group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
