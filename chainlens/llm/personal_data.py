"""Personal data in texts: strict patterns, and a conditional random field.

Patterns find well-formed e-mail and IP addresses, card and phone numbers.  A
linear-chain conditional random field over word shapes adds forms that they
miss, such as "anna at example dot com" or a phone number without a plus.  It is
trained from a small labelled table and decoded by Viterbi in numpy batches, on
the words around every digit, ``@`` or spelled-out sign of a text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from functools import cache
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainlens.llm.arrow import Memo, map_columns
from chainlens.llm.labelled_contacts import SENTENCES

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, kind, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive and anchored at the start of a run of digits: linear on long texts.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SIGN = re.compile(r"[0-9@]+|\bdot\b|\bpunkt\b|\bpunto\b|\barroba\b|[(\[]at[)\]]", re.IGNORECASE)
AROUND = 60  # characters on each side of a sign that the random field reads
WORD = re.compile(r"\S+")
#: Words with a letter and few digits, such as "pump12", are no part of a card or phone number.
NAMED = re.compile(r"(?=\S*[^\W\d_])(?:[^\s0-9]*[0-9]){0,6}[^\s0-9]*")
#: Digits of a whole number, by state of the random field.
NUMBERS = {KINDS.index("card") + 1: (14, 19), KINDS.index("phone") + 1: (10, 15)}
CUES = frozenset("at dot punkt punto arroba com org net mail email phone call tel telefon ring number fax card visa host server".split())
#: Characters of the longest e-mail and IP addresses, by state of the random field.
LONGEST = {KINDS.index("email") + 1: 320, KINDS.index("ip") + 1: 45}


def _luhn(digits: str) -> bool:
    doubled = (d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and without overlap within a kind."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            spans.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) <= 37 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def word_features(word: str) -> tuple[str, ...]:
    """What the random field sees of a word: its shape, and cue words themselves."""
    bare = word.strip(".,;:!?\"'").lower()
    if bare in CUES:
        return "cue", bare
    if not re.search(r"[0-9@\[(]", word):
        return ("plain",)
    shape = re.sub(r"[^\W\d_]+", "a", word.strip(".,;:!?\"'")[:48])
    shape = re.sub(r"\d+", lambda m: str(min(len(m[0]), 5)), shape)
    hexadecimal = "colons" if re.fullmatch(r"[0-9a-fA-F]*(:[0-9a-fA-F]*){3,7}", word) else "no colons"
    digits = re.sub("[^0-9]", "", word)
    checked = "card sum" if 14 <= len(digits) <= 19 and _luhn(digits) else "no card sum"
    return "shape " + shape[:16], f"digits {min(12, len(digits))}", hexadecimal, checked


class RandomField:
    """Linear-chain conditional random field; state 0 is no personal data."""

    def __init__(self, sentences: list[tuple[list[str], list[int]]], steps: int = 600, rate: float = 0.15, decay: float = 0.0003):
        self.rows: dict[tuple[str, ...], int] = {}
        vocabulary: dict[str, int] = {}
        words = [[word_features(w) for w in sentence] for sentence, _ in sentences]
        for found in (f for sentence in words for w in sentence for f in w):
            vocabulary.setdefault(found, len(vocabulary))
        n, longest, k = len(sentences), max(len(s) for s, _ in sentences), len(KINDS) + 1
        x, gold, real = np.zeros((n, longest + 2, len(vocabulary))), np.zeros((n, longest, k)), np.zeros((n, longest), bool)
        for s, (sentence, (_, states)) in enumerate(zip(words, sentences)):
            for t, (found, state) in enumerate(zip(sentence, states)):
                x[s, t + 1, [vocabulary[f] for f in found]] = 1
                gold[s, t, state], real[s, t] = 1, True
        # Features of the word itself, the word before and the word after.
        x = np.concatenate([x[:, 1:-1], x[:, :-2], x[:, 2:]], axis=2)
        weights, change = np.zeros((x.shape[2], k)), np.zeros((k, k))
        steps_taken = np.einsum("sti,stj->ij", gold[:, :-1], gold[:, 1:])
        squares = [np.full_like(weights, 1e-8), np.full_like(change, 1e-8)]
        for _ in range(steps):
            one, two = self._expected(x @ weights, change, real)
            gradients = np.einsum("stf,stk->fk", x, gold - one) - decay * n * weights, steps_taken - two - decay * n * change
            for value, gradient, square in zip((weights, change), gradients, squares):
                square += gradient**2
                value += rate * gradient / np.sqrt(square) * 2
        self.vocabulary, self.change = vocabulary, change.astype(np.float32)
        self.weights = weights.reshape(3, len(vocabulary), k).astype(np.float32)
        self.table: list[np.ndarray] = []
        self.known = Memo(self._row)

    @staticmethod
    def _expected(emit: np.ndarray, change: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected states and transitions, by forward and backward messages."""
        n, longest, k = emit.shape
        forward, backward = emit.copy(), np.zeros_like(emit)
        add = lambda v, axis: np.log(np.exp(v - v.max(axis=axis, keepdims=True)).sum(axis=axis)) + v.max(axis=axis)
        for t in range(1, longest):
            forward[:, t] += add(forward[:, t - 1, :, None] + change, 1)
        for t in range(longest - 2, -1, -1):
            backward[:, t] = np.where(real[:, t + 1, None], add(change + (emit + backward)[:, t + 1, None, :], 2), 0)
        one = forward + backward
        total = add(one, 2)[..., None]
        two = np.exp(forward[:, :-1, :, None] + change + (emit + backward)[:, 1:, None, :] - total[:, :-1, None]) * real[:, 1:, None, None]
        return np.exp(one - total) * real[..., None], two.sum(axis=(0, 1))

    def _row(self, word: str) -> int:
        found = word_features(word)
        if found not in self.rows:
            known = [self.vocabulary[f] for f in found if f in self.vocabulary]
            self.rows[found] = len(self.table)
            self.table.append(self.weights[:, known].sum(axis=1))
        return self.rows[found]

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest states of every sequence; all advance a word at a time."""
        if not sequences:
            return []
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sequences that have a word t
        starts = np.cumsum([0, *active])
        rows = np.zeros(starts[-1], np.int64)
        for rank, i in enumerate(order):
            rows[starts[: lengths[rank]] + rank] = [self.known[w] for w in sequences[i]]
        own, before, after = np.array(self.table).transpose(1, 0, 2)
        emit, back = own[rows], np.zeros((len(rows), len(self.change)), np.int8)
        for t in range(1, len(active)):
            now, last = slice(starts[t], starts[t + 1]), slice(starts[t - 1], starts[t - 1] + active[t])
            emit[now] += before[rows[last]]
            emit[last] += after[rows[now]]
        best = emit  # becomes the score of the best path to each state
        for t in range(1, len(active)):
            paths = best[starts[t - 1] : starts[t - 1] + active[t], :, None] + self.change
            back[starts[t] : starts[t + 1]] = paths.argmax(axis=1)
            best[starts[t] : starts[t + 1]] += paths.max(axis=1)
        states, follow = np.zeros(len(rows), np.int8), np.zeros(len(order), np.int8)
        for t in range(len(active) - 1, -1, -1):
            here, going_on = slice(starts[t], starts[t + 1]), active[t + 1] if t + 1 < len(active) else 0
            follow[going_on : active[t]] = best[here][going_on:].argmax(axis=1)
            states[here] = follow[: active[t]]
            follow[: active[t]] = back[here][np.arange(active[t]), follow[: active[t]]]
        out = [np.zeros(0)] * len(order)
        for rank, i in enumerate(order):
            out[i] = states[starts[: lengths[rank]] + rank]
        return out


@cache
def trained_field() -> RandomField:
    """The field of the labelled sentences; each process trains it once, alike."""
    labelled = []
    for line in SENTENCES.strip().splitlines():
        words, states = [], []
        for kind, inside, outside in re.findall(r"\{(\w+):([^}]*)\}|([^{]+)", line):
            new = (inside or outside).split()
            words += new
            states += [KINDS.index(kind) + 1 if kind else 0] * len(new)
        labelled.append((words, states))
    return RandomField(labelled)


def _windows(text: str) -> list[tuple[int, int]]:
    """The parts of a text that the random field reads, cut at blanks if there are any."""
    out: list[tuple[int, int]] = []
    for sign in SIGN.finditer(text):
        if out and sign.end() + AROUND // 2 <= out[-1][1]:
            continue
        start, end = max(0, sign.start() - AROUND), sign.end() + AROUND
        start = max(start, text.find(" ", start, sign.start()) + 1) if start else 0
        end = max(text.rfind(" ", sign.end(), end), sign.end()) if end < len(text) else len(text)
        if out and start <= out[-1][1]:
            start = out.pop()[0]
        out.append((start, end))
    return out


def _single_numbers(text: str, words: list[tuple[int, int]], state: int) -> list[tuple[int, int]]:
    """Cut neighbouring words of one state into single card or phone numbers.

    A number ends with its line, and a phone number where the next one opens with
    a bracket, a plus or a zero.  More digits than a number can have are a table or
    a list, of which only words that are whole numbers by themselves count.
    """
    least, most = NUMBERS[state]
    digits = [sum(map(str.isdigit, text[start:end])) for start, end in words]
    out, first, held = [], 0, 0
    for i in range(1, len(words) + 1):
        held += digits[i - 1]
        if i < len(words):
            opens = KINDS[state - 1] == "phone" and held >= 7 and text[words[i][0]] in "(+0"
            if not opens and "\n" not in text[words[i - 1][1] : words[i][0]]:
                continue
        if held <= most:
            out.append((words[first][0], words[i - 1][1]))
        else:
            out += [word for word, n in zip(words[first:i], digits[first:i]) if least <= n <= most]
        first, held = i, 0
    return out


def find_spans(texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those with what the field adds.

    Words that a pattern's span touches are cut out of the field's spans.
    """
    found, words, owners = [], [], []
    for k, text in enumerate(texts):
        text = text or ""
        windows = _windows(text)
        found.append((pattern_spans(text) if windows else [], []))
        for window in windows:
            words.append([(m.start(), m.end()) for m in WORD.finditer(text, *window)])
            owners.append(k)
    # Where the patterns' spans start, and how far those up to each one reach.
    reaches = [([a for a, _, _ in base], list(accumulate((b for _, _, b in base), max))) for base, _ in found]
    states = trained_field().decode([[texts[k][a:b] for a, b in own] for k, own in zip(owners, words)])
    for k, own, state in zip(owners, words, states):
        starts, reach = reaches[k]
        state = [0 if s and (before := bisect_left(starts, end)) and reach[before - 1] > start else s for s, (start, end) in zip(state, own)]
        state = [0 if s in NUMBERS and NAMED.fullmatch(texts[k], start, end) else s for s, (start, end) in zip(state, own)]
        t = 0
        while t < len(own):
            first = t
            while t + 1 < len(own) and state[t + 1] == state[first]:
                t += 1
            if kind := int(state[first]):
                words_of_kind = own[first : t + 1]
                if kind in NUMBERS:
                    pieces = _single_numbers(texts[k], words_of_kind, kind)
                else:
                    pieces = words_of_kind if KINDS[kind - 1] == "ip" else [(words_of_kind[0][0], words_of_kind[-1][1])]
                    pieces = [(start, end) for start, end in pieces if end - start <= LONGEST[kind]]
                for start, end in pieces:
                    end -= len(texts[k][start:end]) - len(texts[k][start:end].rstrip(".,;:!?"))
                    if any(map(str.isalnum, texts[k][start:end])):
                        found[k][1].append((start, kind - 1, end))
            t += 1
    return [(base, sorted(base + added)) for base, added in found]


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    One row per row: ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what
    the patterns find and ``base_sha256`` digests it; ``spans`` lists all spans as
    kind:start:end, in code points.  Null counts as empty; other columns are ignored.
    """

    def find(ids, texts):
        found = find_spans(texts)
        counts = [[sum(kind == k for _, kind, _ in base) for base, _ in found] for k in range(len(KINDS))]
        return ids, *counts, [hashlib.sha256(spans_text(base).encode()).hexdigest() for base, _ in found], [spans_text(every) for _, every in found]

    return map_columns(docs.select("doc_id", "text"), find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redacted(text: Column) -> Column:
    """The text with personal data replaced by its kind, as ``<email>``; null stays."""

    @F.pandas_udf(StringType())
    def redact(texts):
        import pandas as pd

        out = []
        for text, (_, spans) in zip(texts, find_spans(texts.tolist())):
            parts, at = [], 0
            for start, kind, end in spans:
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if spans else text)
        return pd.Series(out, dtype=object)

    return redact(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
