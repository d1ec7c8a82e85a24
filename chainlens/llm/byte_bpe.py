"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by a pattern, and each pre-token becomes the ids
of a rank file.  The lookup has two tiers: a minimal perfect hash over the
vocabulary answers for pre-tokens that are one token, and all others are merged
pair by pair, lowest rank first, with a heap over a linked list of their bytes.
Both answers are remembered per worker in memos of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from chainlens.llm.arrow import Memo, map_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before visible text always starts a pre-token, so texts may be cut
# there and each part encoded (and remembered) alone.
_BEFORE_WORD = re.compile(r" (?=\S)")

_MASK = (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash: n keys to the slots 0..n-1, without collisions.

    Hash and displace: keys fall into small buckets; each bucket, largest
    first, gets the first displacement that puts all its keys on free slots.
    Buckets of one key take the slots that are left (stored as ``-slot - 1``).
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: list[list[int]] = [[] for _ in range(self.size // 2 + 1)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(buckets)].append(h)
        self.displacements = [0] * len(buckets)
        taken = bytearray(self.size)
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in order:
            if len(buckets[b]) < 2:
                break
            d = 1
            while True:
                slots = {self._slot(h, d) for h in buckets[b]}
                if len(slots) == len(buckets[b]) and not any(taken[s] for s in slots):
                    break
                d += 1
            self.displacements[b] = d
            for s in slots:
                taken[s] = 1
        free = (s for s in range(self.size) if not taken[s])
        for b in order:
            if len(buckets[b]) == 1:
                self.displacements[b] = -next(free) - 1

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * 0x9E3779B97F4A7C15)) & _MASK) * 0xD6E8FEB86659FD93 & _MASK) % self.size

    def __call__(self, key: bytes) -> int:
        """The key's slot; a stranger gets the slot of some key."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacements[h % len(self.displacements)]
        return -d - 1 if d < 0 else self._slot(h, d)


class BytePairEncoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, bytes]] = [(b"", b"")] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.hash(token)] = (token, rank.to_bytes(4, "little"))
        self._prepare()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def _prepare(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.find = regex.compile(self.pattern).findall
        self.pre_tokens = Memo(self._encode_pre_token)
        self.words = Memo(self._encode_word)

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("ranks", "pattern", "hash", "slots")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def encode(self, text: str) -> bytes:
        parts = _BEFORE_WORD.split(text)
        return self._encode_part(parts[0]) + b"".join(map(self.words.__getitem__, islice(parts, 1, None)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, self.find(part)))

    def _encode_word(self, word: str) -> bytes:
        """Encode a word that follows a space, which belongs to it."""
        pre_tokens = [" " + word] if word.isalpha() else self.find(" " + word)
        if len(pre_tokens) == 1:
            return self._encode_pre_token(pre_tokens[0])
        return b"".join([self.words[p[1:]] if p[0] == " " and len(p) > 1 else self.pre_tokens[p] for p in pre_tokens])

    def _encode_pre_token(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        token, token_id = self.slots[self.hash(data)]
        return token_id if token == data else self._merge(data)

    def _merge(self, data: bytes) -> bytes:
        """Merge neighbouring symbols, lowest rank and then leftmost first.

        Symbols are linked by where they start: ``end`` leads to the next one
        and ``previous`` back.  ``pair`` is the rank of a symbol joined with its
        next; heap entries that no longer agree with it are stale.
        """
        n, rank = len(data), self.ranks.get
        end, previous = list(range(1, n + 1)), list(range(-1, n))
        pair = [rank(data[i : i + 2]) for i in range(n - 1)]
        pair.append(None)
        heap = [(r, i) for i, r in enumerate(pair) if r is not None]
        heapify(heap)
        while heap:
            r, i = heappop(heap)
            if pair[i] != r:
                continue
            j = end[i]
            end[i] = stop = end[j]
            pair[j] = None
            previous[stop] = i
            if stop < n:
                pair[i] = r = rank(data[i : end[stop]])
                if r is not None:
                    heappush(heap, (r, i))
            else:
                pair[i] = None
            p = previous[i]
            if p >= 0:
                pair[p] = r = rank(data[p:stop])
                if r is not None:
                    heappush(heap, (r, p))
        ids, i = array("I"), 0
        while i < n:
            ids.append(self.ranks[data[i : end[i]]])
            i = end[i]
        return ids.tobytes()


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: the id column and ``ids`` (array of int).

    Null and empty texts give an empty array; repeated rows give a row each;
    other columns are ignored.  The rank file is read once, by the caller, and
    sent to the workers, so it bounds what is broadcast.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder.from_file(rank_file))

    def encode(keys, texts):
        return keys, [np.frombuffer(encoder.value.encode(t or ""), "<i4") for t in texts]

    return map_columns(docs.select(id_column, text_column), encode, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Decode arrays of ids: the id column and ``bytes``; null gives no bytes."""
    encoder = encoded.sparkSession.sparkContext.broadcast(BytePairEncoder.from_file(rank_file))

    def decode(keys, ids):
        return keys, [encoder.value.decode(np.array(x or [], "<u4").tobytes()) for x in ids]

    return map_columns(encoded.select(id_column, ids_column), decode, f"`{id_column}` {encoded.schema[id_column].dataType.simpleString()}, bytes binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text, keeping counts and digests instead of ids.

    One row per row of ``docs`` (``doc_id``, ``text``): ``n_tokens``,
    ``ids_sha256`` over the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` over the bytes they decode to.  Null counts as empty.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder.from_file(rank_file))

    def digest(keys, texts):
        counts, ids_sha256, decoded_sha256 = [], [], []
        for text in texts:
            ids = encoder.value.encode(text or "")
            counts.append(len(ids) // 4)
            ids_sha256.append(hashlib.sha256(ids).hexdigest())
            decoded_sha256.append(hashlib.sha256(encoder.value.decode(ids)).hexdigest())
        return keys, counts, ids_sha256, decoded_sha256

    return map_columns(docs.select("doc_id", "text"), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents of a folder."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
