"""Quality classifier: random-indexing word vectors, pooled per document, under a small network.

Every token owns a fixed sparse random vector.  A token's word vector is the sum
of the random vectors of the tokens near it over the whole corpus, so tokens
used alike get alike vectors.  A document is the mean of its tokens' vectors, and
a two-layer network turns that into a probability, calibrated by temperature.

Tokens are runs of letters and digits (A-Z lower-cased) and runs of punctuation;
a word that repeats the one before it becomes one shared repeat token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.labelled import labelled_sample
from rfmkit.llm.texts import byte_classes, mixed, slices, text_bytes, tokenise, with_text_columns

WORD, MARK = 1, 2
CLASSES = byte_classes(
    word=[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)],
    mark=[c for c in range(33, 127) if not chr(c).isalnum()],
)


class QualityModel(NamedTuple):
    """Word vectors (one row per hash slot) and the network; ``layers`` is empty for a constant score."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float
    constant: float


def token_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash slot of every token; slot 0 is the repeat token."""
    tokens = tokenise(*text_bytes(texts), CLASSES)
    slot = 1 + (tokens.hash % np.uint64(slots - 1)).astype(np.int64)
    words = np.flatnonzero(tokens.kind == WORD)
    again = (tokens.hash[words[1:]] == tokens.hash[words[:-1]]) & (tokens.row[words[1:]] == tokens.row[words[:-1]])
    slot[words[1:][again]] = 0
    return tokens.row, slot


def word_vectors(docs: DataFrame, slots: int, size: int, window: int) -> np.ndarray:
    """Unit-length sums of the neighbours' random vectors over all documents.

    Each task adds up one fixed-size table and Spark sums the tables by slot;
    only that table, ``slots`` x ``size`` numbers, reaches the driver.
    """
    code = mixed(np.arange(1, slots + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    places = np.stack([code % np.uint64(size), (code >> np.uint64(20)) % np.uint64(size)]).astype(np.int64)
    signs = np.stack([(code >> np.uint64(k)).astype(np.int64) % 2 * 2.0 - 1 for k in (50, 51)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots * size)
        for part in slices(batches):
            row, slot = token_slots(part.column("text"), slots)
            for step in range(1, window + 1):
                near = row[step:] == row[:-step]
                left, right = slot[:-step][near], slot[step:][near]
                for word, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        total += np.bincount(word * size + place[other], sign[other], slots * size)
        table = total.reshape(slots, size)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(column) for column in table[used].T)], names=["slot", *columns]
        )

    columns = [f"v{k}" for k in range(size)]
    parts = docs.select("text").mapInArrow(run, "slot long, " + ", ".join(f"{c} double" for c in columns))
    rows = parts.groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().to_numpy(float)
    vectors = np.zeros((slots, size), np.float32)
    vectors[rows[:, 0].astype(int)] = rows[:, 1:] / np.maximum(np.linalg.norm(rows[:, 1:], axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without tokens."""
    row, slot = token_slots(texts, len(vectors))
    out = np.zeros((len(texts), vectors.shape[1]), np.float32)
    if len(row):
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        sums = np.add.reduceat(vectors[slot], first, axis=0)
        out[row[first]] = sums / np.diff(np.append(first, len(row)))[:, None]
    return out


def logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    mean, scale, w1, b1, w2, b2 = layers
    return np.tanh((x - mean) / scale @ w1 + b1) @ w2 + b2


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int, steps: int = 600, rate: float = 0.02) -> tuple[tuple, float]:
    """Fits the two layers by Adam on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(0)
    order = random.permutation(len(x))
    rest, fit = order[: len(x) // 5], order[len(x) // 5 :]
    mean, scale = x[fit].mean(0), x[fit].std(0) + 1e-3
    params = [random.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    inputs, target = (x[fit] - mean) / scale, y[fit]
    for step in range(1, steps + 1):
        inner = np.tanh(inputs @ params[0] + params[1])
        error = (probability(inner @ params[2] + params[3]) - target) / len(target)
        back = np.outer(error, params[2]) * (1 - inner**2)
        grads = [inputs.T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
        for p, g, m in zip(params, grads, moments):
            g = g + 1e-4 * p
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    layers = (mean, scale, *params)
    held = logits(x[rest], layers)
    loss = lambda t: -np.mean(np.log(np.where(y[rest] == 1, probability(held / t), 1 - probability(held / t)) + 1e-9))
    return layers, float(min(np.geomspace(0.5, 10, 40), key=loss)) if len(rest) else 1.0


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", slots: int = 8192, size: int = 32, window: int = 2,
    hidden: int = 16, max_rows: int = 20_000,
) -> QualityModel:
    """Learns word vectors from all of ``docs`` and the network from at most ``max_rows`` labelled ones.

    With labels of one kind only, the score is that share; without labels it is 0.5.
    """
    vectors = word_vectors(docs, slots, size, window)
    sample = with_text_columns(
        labelled_sample(docs, labels, label, max_rows), "x array<float>",
        lambda texts: {"x": pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32()))}, ["doc_id", "y"],
    ).toPandas().sort_values("doc_id")
    y = sample["y"].to_numpy(float)
    if len(set(y)) < 2:
        return QualityModel(vectors, (), 1.0, float(y.mean()) if len(y) else 0.5)
    layers, temperature = train_network(np.stack(sample["x"]).astype(float), y, hidden)
    return QualityModel(vectors, layers, temperature, 0.0)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a document is good; ``keep`` names the columns to carry along.

    Null and empty texts are scored like texts without tokens.  Repeated rows get
    equal scores; a column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> dict:
        vectors, layers, temperature, constant = shared.value
        if not layers:
            return {"score": np.full(len(texts), constant)}
        return {"score": probability(logits(pooled(texts, vectors), layers) / temperature)}

    return with_text_columns(docs, "score double", score, keep)
