"""Document quality by attention over passages.

Labels say whether a document is good, not which part of it is bad.  Every
passage is encoded from its make-up of characters and repeated words; gated
attention, learned from the document labels alone, weighs the passages, and the
weighted representation gives the document's score.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chainlens.llm.arrow import map_columns
from chainlens.llm.labelled import fold, sample

PASSAGE_BYTES = 1024

#: Bytes by kind: other, lower case, upper case, digit, blank, line end, sentence
#: punctuation, exclamation mark, bar, other ASCII signs, beyond ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256))], 1):
    KINDS[list(_bytes)] = _kind
N_KINDS = 11
N_FEATURES = N_KINDS + 3


def passages(text: str | None) -> np.ndarray:
    """A row of features for each passage of a whole text; an empty text has one."""
    data = (text or "").encode()
    count = max(1, round(len(data) / PASSAGE_BYTES))
    size = -(-len(data) // count) or 1
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    made = np.bincount(kinds + N_KINDS * (np.arange(len(data)) // size), minlength=count * N_KINDS).reshape(-1, N_KINDS)[:count]
    out = np.empty((count, N_FEATURES))
    out[:, :N_KINDS] = np.sqrt(made / np.maximum(1, made.sum(axis=1, keepdims=True)))
    for i in range(count):
        part = data[i * size : (i + 1) * size]
        words = part.split()
        out[i, N_KINDS:] = len(set(words)) / max(1, len(words)), len(zlib.compress(part, 1)) / (len(part) + 20), min(1, len(part) / (len(words) + 1) / 20)
    return out


class AttentionModel:
    """Passage encoder, gated attention and output layer, trained with Adam."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES + 1, hidden), "look": (hidden, gate), "gate": (hidden, gate), "weigh": (gate,), "out": (hidden,), "bias": (1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k != "bias" else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """``x``: passages of many documents; ``starts``: where each one begins."""
        p = self.p
        document = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        x = np.hstack([np.clip((x - self.mean) / self.scale, -5, 5), np.ones((len(x), 1))])
        h = np.tanh(x @ p["encode"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = (look * gate) @ p["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[document])
        attention = e / np.add.reduceat(e, starts)[document]
        z = np.add.reduceat(attention[:, None] * h, starts)
        return 1 / (1 + np.exp(-(z @ p["out"] + p["bias"]))), (x, h, look, gate, attention, z, document)

    def fit(self, bags: list[np.ndarray], y: np.ndarray, steps: int = 600, rate: float = 0.02, decay: float = 1e-4) -> None:
        x, starts = np.vstack(bags), np.cumsum([0, *map(len, bags)])[:-1]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.01
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            score, (inputs, h, look, gate, attention, z, document) = self._forward(x, starts)
            d_out = (score - y) / len(y)
            d_z = d_out[:, None] * self.p["out"]
            d_h = attention[:, None] * d_z[document]
            d_attention = (h * d_z[document]).sum(axis=1)
            d_e = attention * (d_attention - np.add.reduceat(attention * d_attention, starts)[document])
            d_look = d_e[:, None] * self.p["weigh"] * gate * (1 - look**2)
            d_gate = d_e[:, None] * self.p["weigh"] * look * gate * (1 - gate)
            d_h += d_look @ self.p["look"].T + d_gate @ self.p["gate"].T
            gradients = {
                "encode": inputs.T @ (d_h * (1 - h**2)), "look": h.T @ d_look, "gate": h.T @ d_gate,
                "weigh": (look * gate).T @ d_e, "out": z.T @ d_out, "bias": np.array([d_out.sum()]),
            }
            for k, g in gradients.items():
                g = g + decay * self.p[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        bags = [passages(t) for t in texts]
        return self._forward(np.vstack(bags), np.cumsum([0, *map(len, bags)])[:-1])[0]


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 8000) -> AttentionModel:
    """Fit the model on the whole texts of up to ``most`` labelled documents.

    ``labels``: ``doc_id``, ``quality``; only rows that are ``usable`` are read.
    Without any label every document scores about one half.
    """
    labelled = sample(docs, labels, "quality", most, usable).select("doc_id", "text", "label")
    bags = map_columns(labelled, lambda ids, texts, y: (ids, [passages(t).ravel() for t in texts], y), "doc_id long, x array<float>, y int")
    rows = sorted(bags.collect(), key=lambda r: r.doc_id)
    model = AttentionModel()
    if rows:
        model.fit([np.array(r.x).reshape(-1, N_FEATURES) for r in rows], np.array([r.y for r in rows], float))
    return model


def quality(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> Column:
    """The score of each text of ``docs``, 0 to 1.  Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts):
        import pandas as pd

        return pd.Series(shared.value.score(texts.tolist()))

    return score(F.col(text_column))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents of a folder; one fold in five is kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 5) == 0
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
