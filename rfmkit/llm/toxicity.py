"""Toxicity classifier: boosted trees over lexicon, address, case, punctuation and disguise rates.

The lexicon is learned: words and word beginnings that labelled toxic texts use
and others do not.  Each text becomes a few rates, gradient-boosted trees score
them and isotonic regression turns the scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.labelled import labelled_sample
from rfmkit.llm.texts import saved, slices, with_text_columns

WORD = re.compile(r"[^\W\d_]+")
#: Letters replaced by look-alikes inside a word, as in "st0ry" or "w@y" (made-up examples).
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
SHOUTED = re.compile(r"\b[A-Z]{3,}\b")
#: Second-person pronouns in English, German, French and Spanish.
ADDRESS = frozenset("you your yours du dich dir dein deine tu te toi ton ta vous votre tú ti tus usted".split())
STEMS = (4, 5, 6)
FEATURES = 8


class ToxicityModel(NamedTuple):
    """Lexicon, trees and the calibration curve; without trees the score is ``constant``."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    edges: list[float]
    values: list[float]
    constant: float


def entries(word: str) -> list[str]:
    """Lexicon entries that a lower-case word may match: itself and its beginnings, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def learn_lexicon(sample: DataFrame, min_texts: int = 4, purity: float = 0.9) -> frozenset[str]:
    """Entries found in at least ``min_texts`` toxic texts and in hardly any other.

    Tasks count texts per entry before the shuffle.  The words of the sample, whose rows
    are limited, bound the lexicon.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = (Counter(), Counter())
            for text, y in zip(part.column("text").to_pylist(), part.column("y").to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                counts[y].update({e for w in words for e in entries(w)})
            seen = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.string())] + [pa.array([c[e] for e in seen], pa.int64()) for c in counts],
                names=["entry", "clean", "toxic"],
            )

    counts = sample.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    pure = counts.where((F.col("toxic") >= min_texts) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean"))))
    return frozenset(r.entry for r in pure.select("entry").collect())


def text_features(text: str, lexicon: frozenset[str], known: dict[str, bool]) -> list[float]:
    """Rates of one text; ``known`` remembers which words the lexicon holds."""
    words = WORD.findall(text.lower())
    hits = []
    for at, word in enumerate(words):
        hit = known.get(word)
        if hit is None:
            hit = known[word] = not lexicon.isdisjoint(entries(word))
        if hit:
            hits.append(at)
    count, length = max(len(words), 1), max(len(text), 1)
    addressed = sum(not ADDRESS.isdisjoint(words[max(at - 5, 0) : at + 6]) for at in hits)
    marks = text.count("!") + text.count("?")
    return [
        len(hits) / count, float(min(len(hits), 20)), len({words[at] for at in hits}) / count, addressed / count,
        len(SHOUTED.findall(text)) / count, marks / length, len(DISGUISED.findall(text)) / count, float(np.log1p(count)),
    ]


def with_features(docs: DataFrame, lexicon: frozenset[str], keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(texts: pa.Array) -> dict:
        known: dict[str, bool] = {}
        rows = [text_features(t, shared.value, known) for t in texts.to_pylist()]
        return {"features": pa.array(rows, pa.list_(pa.float64()))}

    return with_text_columns(docs, "features array<double>", compute, keep)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learns from at most ``max_rows`` labelled documents, split by a hash of the id.

    Half of them teach the lexicon and the other half the trees, so that the trees
    see the lexicon as new texts will; a third of that half fits the calibration.
    With labels of one kind only, the score is that share; without labels it is 0.5.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(6))
    sample = saved(labelled_sample(docs, labels, label, max_rows).withColumn("part", part))
    count, toxic = sample.agg(F.count("y"), F.sum("y")).first()
    constant = toxic / count if count else 0.5
    lexicon = learn_lexicon(sample.where("part < 3").select("text", "y"))
    rows = saved(with_features(sample.where("part >= 3"), lexicon, ["y", "part"]).select(
        "part", F.col("y").cast("double").alias("y"), array_to_vector("features").alias("features")
    ).coalesce(4))
    kinds = {(r.y, r.held) for r in rows.select("y", (F.col("part") == 5).alias("held")).distinct().collect()}
    if len(kinds) < 4:
        return ToxicityModel(lexicon, None, [], [], constant)
    trees = GBTClassifier(labelCol="y", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(rows.where("part < 5"))
    held = trees.transform(rows.where("part = 5")).select("y", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(labelCol="y", featuresCol="raw").fit(held)
    return ToxicityModel(lexicon, trees, curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist(), constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic; ``keep`` names the columns to carry along.

    A null text counts as empty and gets the score of a text without words.
    Repeated rows get equal scores; a column named score is replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    if model.trees is None:
        return docs.select(*names, F.lit(model.constant).alias("score"))
    carried = F.struct(*names).alias("_row")
    rated = with_features(docs.select(carried, "text"), model.lexicon, ["_row"])
    scored = model.trees.transform(rated.select("_row", array_to_vector("features").alias("features")))
    raw = vector_to_array("probability")[1]
    return scored.select("_row.*", calibrated(raw, model.edges, model.values).alias("score"))


def calibrated(raw: Column, edges: list[float], values: list[float]) -> Column:
    """Linear interpolation of the calibration curve, flat beyond its ends."""
    curve = F.lit(values[-1])
    for (x0, y0), (x1, y1) in reversed(list(zip(zip(edges, values), zip(edges[1:], values[1:])))):
        slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
        curve = F.when(raw <= x1, F.lit(y0) + (raw - x0) * slope).otherwise(curve)
    return F.when(raw <= edges[0], F.lit(values[0])).otherwise(curve)
