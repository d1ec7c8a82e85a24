"""BPE encoding with word ends, cut at forced boundaries, and decoding.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged, so a word may be cut there: its fragments are encoded independently and
their ids joined.  Words that were not met before are collected over many
texts; all of their fragments are then merged together, one merge in each
fragment at a time, as rows of a matrix.

The tokenizer file is one of the ``tokenizers`` library: a byte-level BPE model
whose tokens may carry a word-end suffix.  Ids equal those of that library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from chainlens.llm.arrow import map_columns

#: Characters whose classes all Unicode versions agree on; other words are split by the library.
SETTLED = re.compile("[\0-ԯ]*")
WIDEST = 32  # bytes of a fragment that is merged in a matrix
ROWS = 1 << 14
CHARS = 1 << 22  # of texts that are encoded together
NO_MERGE = np.int32(2**31 - 1)


def _byte_of_letter() -> dict[str, int]:
    """The letters that byte-level tokens are written in: printable bytes stand for themselves, others follow U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordPieceMerger:
    """Merges the bytes of words into token ids."""

    def __init__(self, model: dict):
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        byte_of = _byte_of_letter()
        self.size = max(vocabulary.values()) + 2
        self.blank = self.size - 1  # fills rows; no token has this id
        self.first, self.last = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for letter, byte in byte_of.items():
            self.first[byte], self.last[byte] = vocabulary[letter], vocabulary[letter + suffix]
        self.inside = np.zeros((256, 256), bool)
        for token in vocabulary:
            data = [byte_of[c] for c in token.removesuffix(suffix)]
            self.inside[data[:-1], data[1:]] = True
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b] if not suffix else vocabulary[a.removesuffix(suffix) + b]) for a, b in map(tuple, model["merges"])]
        left, right, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left * self.size + right
        self.rank_by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_by_key]
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        # Ranks of neighbouring bytes; bytes that end a word are the upper half.
        single = np.concatenate([self.first, self.last])
        self.byte_ranks = self.ranks(single[:, None], single)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_by_key[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each of them has; no word is empty."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        codes = data.astype(np.int16)
        codes[starts + lengths - 1] += 256
        symbols = np.concatenate([self.first, self.last])[codes]
        ranks = np.append(self.byte_ranks[codes[:-1], codes[1:]], NO_MERGE)
        forced = np.ones(len(data), bool)
        forced[1:] = ~self.inside[data[:-1], data[1:]]
        forced[starts] = True
        at = np.flatnonzero(forced)
        sizes = np.diff(at, append=len(data))
        out = np.full(len(data), -1, np.int32)
        alone = at[sizes == 1]
        out[alone] = symbols[alone]
        low = 1
        for width in (4, 8, 12, 16, WIDEST):
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            for part in range(0, len(chosen), ROWS):
                rows = chosen[part : part + ROWS]
                self._merge_rows(symbols, ranks, at[rows], sizes[rows], width, out)
            low = width
        for i in np.flatnonzero(sizes > WIDEST).tolist():
            ids = self._merge_long(symbols[at[i] : at[i] + sizes[i]].tolist())
            out[at[i] : at[i] + len(ids)] = ids
        return out[out >= 0], np.add.reduceat(out >= 0, starts, dtype=np.int64) if len(words) else lengths

    def _merge_rows(self, symbols: np.ndarray, ranks: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, out: np.ndarray) -> None:
        """One fragment a row: the leftmost pair of lowest rank of every row is merged until none is left."""
        columns = np.arange(width + 1)
        places = np.minimum(starts[:, None] + columns, len(symbols) - 1)
        rows = np.where(columns < sizes[:, None], symbols[places], np.int32(self.blank))
        ranks = np.where(columns < sizes[:, None] - 1, ranks[places], NO_MERGE)
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            best = ranks[each, at]
            live = best != NO_MERGE
            if not live.all():
                row, column = np.nonzero((rows != self.blank) & ~live[:, None])
                out[starts[row] + column] = rows[row, column]
                rows, ranks, starts, at, best = rows[live], ranks[live], starts[live], at[live], best[live]
                each = np.arange(len(rows))
            rows[each, at] = self.merged[best]
            source = np.minimum(columns + (columns > at[:, None]), width)
            rows, ranks = np.take_along_axis(rows, source, 1), np.take_along_axis(ranks, source, 1)
            ranks[each, at] = self.ranks(rows[each, at], rows[each, np.minimum(at + 1, width)])
            later = np.flatnonzero(at)
            ranks[later, at[later] - 1] = self.ranks(rows[later, at[later] - 1], rows[later, at[later]])

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long fragment, with a heap over linked symbols."""
        n, rank = len(symbols), self.rank_of.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank(a * self.size + b)) is not None]
        heapify(heap)
        while heap:
            r, i, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j == n or symbols[j] != b:
                continue  # one of the two was merged since
            symbols[i], symbols[j] = int(self.merged[r]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (r := rank(symbols[left] * self.size + symbols[right])) is not None:
                    heappush(heap, (r, left, symbols[left], symbols[right]))
        return [s for s in symbols if s >= 0]


class WordEncoder:
    """Encodes texts to arrays of ids, and decodes them.

    ``definition`` is the content of a tokenizer file.  Strings of special
    tokens in a text become those tokens, unless ``special_tokens`` is false.
    At most ``entries`` encoded words are remembered, long ones never.
    """

    def __init__(self, definition: str, special_tokens: bool = True, entries: int = 1_000_000, longest: int = 48):
        self.settings = definition, special_tokens, entries, longest
        self._prepare()

    def __getstate__(self):
        return self.settings

    def __setstate__(self, settings):
        self.settings = settings
        self._prepare()

    def _prepare(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        definition, special_tokens, self.entries, self.longest = self.settings
        parts = json.loads(definition)
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.normalise = Tokenizer.from_str(definition).normalizer.normalize_str
        self.find = regex.compile(pattern).findall
        self.library_split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.merger = WordPieceMerger(parts["model"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True) if special_tokens else []
        self.cut_special = re.compile("(" + "|".join(map(re.escape, names)) + ")").split if names else None
        self.tokens = {i: t for t, i in (parts["model"]["vocab"] | self.special).items()}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty."""
        first, chars = 0, 0
        for i, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= CHARS or i == len(texts):
                yield from self._encode_some(texts[first:i])
                first, chars = i, 0

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def _encode_some(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        met = set().union(*split)
        new = met.difference(self.words)
        if len(self.words) + len(new) > self.entries:
            self.words, new = {}, met
        self.words.update(self._encode_words(new))
        for words in split:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
        for word in [word for word in new if len(word) > self.longest]:
            del self.words[word]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        if self.cut_special and (mixed := {w: parts for w in words if "<" in w and len(parts := self.cut_special(w)) > 1}):
            plain = (words - mixed.keys()).union(*(parts[::2] for parts in mixed.values()))
            ids = self._encode_words(plain) | {t: np.int32(i).tobytes() for t, i in self.special.items()}
            return ids | {w: b"".join(map(ids.__getitem__, parts)) for w, parts in mixed.items()}
        order = [word for word in words if word.isascii()]
        normal = [word.lower() for word in order]
        others = [word for word in words if not word.isascii()]
        order += others
        # One call for all of them; a word that holds the mark itself gets its own.
        joined = "\0".join(others)
        normal += self.normalise(joined).split("\0") if joined.count("\0") < len(others) else map(self.normalise, others)
        pieces = [self._pieces(word) for word in normal]
        ids, counts = self.merger.merge([piece.encode() for piece in chain.from_iterable(pieces)])
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum([*map(len, pieces)], dtype=np.int64)])].tolist()
        data = ids.tobytes()
        return {word: data[4 * start : 4 * end] for word, start, end in zip(order, ends, ends[1:])}

    def _pieces(self, word: str) -> list[str]:
        if SETTLED.fullmatch(word):
            return [word] if word.isalpha() else self.find(word)
        return [piece for piece, _ in self.library_split(word)]


def shared_encoder(docs: DataFrame, tokenizer_file: str, special_tokens: bool = True):
    """A broadcast encoder; the tokenizer file is read by the caller and bounds its size."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read(), special_tokens))


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: the id column and ``ids`` (array of int).

    Null and empty texts give an empty array; repeated rows give a row each;
    other columns are ignored.
    """
    encoder = shared_encoder(docs, tokenizer_file)
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, ids array<int>"
    return map_columns(docs.select(id_column, text_column), lambda keys, texts: (keys, list(encoder.value.encode(texts))), schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Decode arrays of ids: the id column and ``text``, the tokens joined by blanks; null gives an empty text."""
    encoder = shared_encoder(encoded, tokenizer_file)

    def decode(keys, ids):
        return keys, [encoder.value.decode(np.array(x or [], np.int32)) for x in ids]

    schema = f"`{id_column}` {encoded.schema[id_column].dataType.simpleString()}, text string"
    return map_columns(encoded.select(id_column, ids_column), decode, schema)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text, keeping counts and digests instead of ids.

    One row per row of ``docs`` (``doc_id``, ``text``): ``n_tokens``,
    ``ids_sha256`` over the decimal ids joined by blanks and ``decoded_sha256``
    over the decoded text.  Null counts as empty.
    """
    encoder = shared_encoder(docs, tokenizer_file)

    def digest(keys, texts):
        counts, ids_sha256, decoded_sha256 = [], [], []
        for ids in encoder.value.encode(texts):
            counts.append(len(ids))
            ids_sha256.append(hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest())
            decoded_sha256.append(hashlib.sha256(encoder.value.decode(ids).encode()).hexdigest())
        return keys, counts, ids_sha256, decoded_sha256

    return map_columns(docs.select("doc_id", "text"), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents of a folder."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
