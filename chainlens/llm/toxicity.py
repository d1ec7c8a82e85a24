"""Toxic documents, found by abusive terms and the words around them.

The lexicon is learned from labelled documents: whole words and stems that
occur in toxic documents only, and stems that clean documents use in passing but
toxic ones again and again.  It is kept as a trie, and Levenshtein automata
for its terms are intersected with the trie, so one pass over a word's letters
finds listed terms, inflected stems and misspellings.  Each hit is weighed by
its context window: a term in quotation marks or after a reporting word counts
less than one that is used.  A logistic model turns the hits into a score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chainlens.llm.arrow import Memo, map_columns
from chainlens.llm.labelled import fold, sample
from chainlens.llm.simhash_dedup import fingerprint

WORD = re.compile(r"[^\W\d_]+")
#: Words joined by single digits or signs, as in "id1ot" or "st*pid".
JOINED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:(?:[^\w\s]|[\d_])[^\W\d_]++)+")
STEM_LETTERS = range(4, 7)
MISSPELLED_FROM = 5  # letters a word or stem needs before one of them may be wrong

EXACT, MISSPELLED, HABITUAL = 1, 2, 3
EXPLANATIONS = 3
HABIT_USES, HABIT_WORDS = 2, 100  # habitual stems count from two uses on, if at least one word in 100 has one

#: Words that introduce what somebody else said.
REPORTING = re.compile(r"\b(said|says|wrote|writes|quoted?|called|the word|the term|dijo|llamó|a dit|le mot|sagte|schrieb|das Wort)\b", re.I)
QUOTES = "\"'“”„«»‘’"
WINDOW = 40  # characters on each side of a hit
WORDS_KEPT = 300_000  # whose kind a worker remembers
NEAR_BITS = 6  # texts whose fingerprints differ in no more bits say the same


def context(text: str, start: int, end: int) -> tuple[bool, bool]:
    """Whether a word stands in quotation marks, and whether a reporting word is before it."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    opened = any(before.count(q) % 2 or q in "“„«‘" and q in before for q in QUOTES if q in before)
    return opened and any(q in after for q in QUOTES), REPORTING.search(before) is not None


def disguised(text: str) -> list[tuple[int, int]]:
    """Where two neighbouring words are joined by one digit or sign, which may stand for or between letters of a term."""
    places = []
    for joined in JOINED.finditer(text):
        words = [m.span() for m in WORD.finditer(text, *joined.span())]
        places += [(start, end) for (start, _), (_, end) in zip(words, words[1:])]
    return places


def readings(text: str) -> set[str]:
    """All words of a text, and those that a digit or sign may disguise."""
    return {*WORD.findall(text), *(text[start:end] for start, end in disguised(text))}


class TermAutomaton:
    """The lexicon trie, intersected with Levenshtein automata of its terms.

    ``exceptions`` are innocent words one edit from a listed one and, with a star,
    innocent beginnings one edit from a stem.  A state is the set of (trie node, edits so far) that the letters read can
    lead to.  States and their transitions are built when they are first met.
    """

    def __init__(self, words: list[str], stems: list[str], exceptions: frozenset[str] = frozenset(), habits: list[str] = ()):
        self.exceptions = exceptions
        self.children: list[dict[str, int]] = [{}]
        self.edits = [-1]  # edits allowed to terms that end at or below a node
        self.ends: tuple[dict[int, int], ...] = {}, {}, {}  # edits allowed to words, stems and habitual stems
        for term, ends in [(term, ends) for terms, ends in zip((words, stems, habits), self.ends) for term in terms]:
            node, allowed = 0, int(len(term) >= MISSPELLED_FROM)
            for letter in term:
                self.edits[node] = max(self.edits[node], allowed)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits.append(-1)
                node = self.children[node][letter]
            self.edits[node] = max(self.edits[node], allowed)
            ends[node] = allowed
        self.letters = {letter for node in self.children for letter in node}
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, list[int]]] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, positions: set[tuple[int, int]]) -> frozenset:
        """With the positions that letters missing from the word lead to."""
        todo = list(positions)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.edits[child] and (child, edits + 1) not in positions:
                    positions.add((child, edits + 1))
                    todo.append((child, edits + 1))
        return frozenset(positions)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if edits < self.edits[node]:
                reached.add((node, edits + 1))  # a letter too many
                reached.update((c, edits + 1) for c in self.children[node].values() if edits < self.edits[c])  # a wrong letter
        return self._closed(reached)

    def _found(self, state: frozenset) -> list[int]:
        """The fewest edits to a word, stem and habitual stem that end here; 2 if there is none."""
        return [min((edits for node, edits in state if edits <= ends.get(node, -1)), default=2) for ends in self.ends]

    def _read(self, word: str) -> tuple[int, list[tuple[int, str]]]:
        """What the word is without any edit, and what it is by one, with the misspelled form."""
        state, exact, forms, listed = self.start, 0, [], 2
        for end, letter in enumerate(word, 1):
            key = (state, letter if letter in self.letters else "")
            if key not in self.steps:
                reached = self._step(*key)
                self.steps[key] = reached, self._found(reached)
            state, (listed, stem, habit) = self.steps[key]
            if not state:
                return exact, forms
            if stem == 0:
                return EXACT, []
            if habit == 0:
                exact = HABITUAL
            forms += [(kind, word[:end] + "*") for kind, edits in ((MISSPELLED, stem), (HABITUAL, habit)) if edits == 1]
        if listed == 0:
            return EXACT, []
        return exact, forms + [(MISSPELLED, word)] * (listed == 1)

    def match(self, word: str) -> int:
        """EXACT for a listed word or stem, MISSPELLED for one edit, HABITUAL for a habitual stem with up to one, else 0."""
        exact, forms = self._read(word)
        return min([exact or HABITUAL + 1, *(kind for kind, form in forms if form not in self.exceptions)]) % (HABITUAL + 1)

    def lookalikes(self, word: str) -> list[str]:
        """The exceptions that an innocent word calls for."""
        exact, forms = self._read(word)
        return [form for kind, form in forms if kind != exact]


def is_habit(uses: int, words: int) -> bool:
    """Whether a text of ``words`` words uses a stem often, not in passing."""
    return uses >= HABIT_USES and uses * HABIT_WORDS >= words


def same_stem(a: str, b: str) -> bool:
    """Whether one term, its stars aside, begins with the other; one too short for a stem is akin to itself only."""
    short, long = sorted((a.rstrip("*"), b.rstrip("*")), key=len)
    return long.startswith(short) and (len(short) >= min(STEM_LETTERS) or short == long)


def first_alike(fingerprints: dict[int, int]) -> dict[int, int]:
    """For each document the first one with nearly its fingerprint."""
    ids = sorted(fingerprints)
    bits = np.array([fingerprints[i] for i in ids], np.int64).view(np.uint64)
    return {i: ids[int((np.bitwise_count(bits ^ own) <= NEAR_BITS).argmax())] for i, own in zip(ids, bits)}


def learn_terms(labelled: DataFrame, least: int = 5, precision: float = 0.9) -> tuple[list[str], list[str], frozenset[str], list[str]]:
    """Abusive words, stems, innocent forms that look like misspelled ones, and habitual stems.

    ``labelled``: ``doc_id``, ``text``, ``label``, a bounded sample.  Terms that
    occur nearly only in toxic documents compete: the one that explains most
    documents is taken first, then the one that explains most of the rest, so
    words that merely accompany abusive ones are left out.  A document counts as
    explained once ``EXPLANATIONS`` terms of different stems are found in it.
    A term has to explain ``least`` documents of different texts, so that words
    repeated in copies of a few documents do not count.  Only uses outside
    quotation and reporting count, so clean documents may quote a term.
    """

    def terms_of(text):
        """Words, stems with one star, and those used often with two."""
        lower = (text or "").lower()
        places = [m.span() for m in WORD.finditer(lower)]
        aside = REPORTING.search(lower) or any(q in lower for q in QUOTES)
        words = Counter(lower[start:end] for start, end in places if not (aside and any(context(lower, start, end))))
        stems = Counter()
        for word, uses in words.items():
            stems.update({word[:n] + "*": uses for n in STEM_LETTERS if len(word) >= n})
        return [*words, *stems, *(stem + "*" for stem, uses in stems.items() if is_habit(uses, len(places)))]

    def terms(ids, texts, labels):
        found, toxic_ids = [], []
        for doc_id, text, label in zip(ids, texts, labels):
            new = terms_of(text)
            found += new
            toxic_ids += [doc_id if label else None] * len(new)
        return found, toxic_ids

    counted = map_columns(labelled, terms, "term string, toxic_id long").groupBy("term").agg(F.collect_list("toxic_id").alias("toxic"), F.count("*").alias("documents"))
    frequent = counted.where((F.size("toxic") >= least) & (F.size("toxic") >= precision * F.col("documents"))).select("term", "toxic")
    prints = map_columns(labelled.where("label = 1").select("doc_id", "text"), lambda ids, texts: (ids, [fingerprint(t) for t in texts]), "id long, bits long")
    alike = first_alike({r.id: r.bits for r in prints.collect()})
    covers = {r.term: {alike[i] for i in r.toxic} for r in frequent.toLocalIterator()}
    covers = {t: ids for t, ids in covers.items() if len(ids) >= least}
    whole = [t for t in covers if not t.endswith("*")]
    chosen, explanations = [], Counter()
    while covers:
        term = max(covers, key=lambda t: (len(covers[t]), -t.count("*"), len(t), t))
        chosen.append(term)
        explanations.update(covers[term])
        explained = {i for i in covers[term] if explanations[i] >= EXPLANATIONS}
        others = {t: ids - explained for t, ids in covers.items() if not same_stem(t, term)}
        covers = {t: ids for t, ids in others.items() if len(ids) >= least}
    words, stems, habits = ([t.rstrip("*") for t in chosen if t.count("*") == stars] for stars in range(3))
    # No letter of a short stem may be wrong, so its longer words are listed beside it.
    short = tuple(stem for stem in stems if len(stem) < MISSPELLED_FROM)
    words += sorted(w for w in whole if w.startswith(short))
    automaton = TermAutomaton(words, stems, habits=habits)

    def lookalikes(texts):
        words = {w for text in texts for w in readings((text or "").lower())}
        return [sorted({form for w in words for form in automaton.lookalikes(w)})]

    clean = map_columns(labelled.where("label = 0").select("text"), lookalikes, "word string").distinct()
    exceptions = frozenset(r.word for r in clean.toLocalIterator())  # at most the forms one edit from the lexicon
    return words, stems, exceptions, habits


class ToxicityModel:
    """Scores texts from 0 to 1 by their abusive terms."""

    def __init__(self, words: list[str], stems: list[str], exceptions: frozenset[str], habits: list[str] = ()):
        self.terms = words, stems, exceptions, habits
        self.weights = np.array([-3.0, 6.0, 1.0, 1.0])
        self._prepare()

    def _prepare(self) -> None:
        self.known = Memo(TermAutomaton(*self.terms).match, entries=WORDS_KEPT)

    def __getstate__(self):
        return {"terms": self.terms, "weights": self.weights}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def features(self, text: str | None) -> list[float]:
        """One, the strongest hit, the hits together, and hits per hundred words."""
        lower = (text or "").lower()
        words = WORD.findall(lower)
        kinds = Counter(map(self.known.__getitem__, words))
        hidden = [(place, kind) for place in disguised(lower) if (kind := self._hidden(lower[slice(*place)]))]
        kinds.update(kind for _, kind in hidden)
        counted = {kind for kind in kinds if kind and (kind != HABITUAL or is_habit(kinds[kind], len(words)))}
        if not counted:
            return [1.0, 0.0, 0.0, 0.0]
        found = [*((m.span(), self.known[m[0]]) for m in WORD.finditer(lower)), *hidden]
        hits = [self._weight(lower, *place, kind) for place, kind in found if kind in counted]
        return [1.0, max(hits), float(np.log1p(sum(hits))), min(1.0, 100 * sum(hits) / len(words) / 10)]

    def _hidden(self, joined: str) -> int:
        """What two joined words are together, if neither is a hit by itself."""
        return 0 if any(self.known[w] for w in WORD.findall(joined)) else self.known[joined]

    def _weight(self, text: str, start: int, end: int, kind: int) -> float:
        quoted, reported = context(text, start, end)
        return (0.8 if kind == MISSPELLED else 1.0) * (0.3 if quoted and reported else 0.6 if quoted or reported else 1.0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-x @ self.weights))

    def fit(self, x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 50) -> None:
        """Logistic regression by Newton's method, drawn towards the first weights."""
        prior = self.weights.copy()
        for _ in range(steps):
            p = 1 / (1 + np.exp(-x @ self.weights))
            gradient = x.T @ (p - y) / len(y) + penalty * (self.weights - prior)
            curvature = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(x.shape[1])
            self.weights = self.weights - np.linalg.solve(curvature, gradient)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 8000) -> ToxicityModel:
    """Fit lexicon and weights on up to ``most`` labelled documents.

    ``labels``: ``doc_id``, ``toxic``; only rows that are ``usable`` are read.
    Without toxic examples the lexicon is empty and every text scores low.
    """
    labelled = sample(docs, labels, "toxic", most, usable)
    model = ToxicityModel(*learn_terms(labelled))
    columns = map_columns(labelled.select("text", "label"), lambda texts, y: ([model.features(t) for t in texts], y), "x array<double>, y int").collect()
    if columns:
        model.fit(np.array([r.x for r in columns]), np.array([r.y for r in columns]))
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> Column:
    """The score of each text of ``docs``, 0 to 1.  Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts):
        import pandas as pd

        return pd.Series(shared.value.score(texts.tolist()))

    return score(F.col(text_column))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents of a folder; one fold in four is kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
