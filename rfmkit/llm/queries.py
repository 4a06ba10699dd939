"""Every corpus operator applied to a folder of Parquet tables.

Each function takes (spark, folder) and returns one row per document or per
result, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from rfmkit.llm.decontamination import contaminated_words, covered
from rfmkit.llm.line_dedup import dedup_lines
from rfmkit.llm.mixing import mix_documents
from rfmkit.llm.neighbours import nearest
from rfmkit.llm.ngram_join import near_duplicates
from rfmkit.llm.passages import remove_repeats
from rfmkit.llm.quality import fit_quality, score_quality
from rfmkit.llm.secrets import scan_secrets
from rfmkit.llm.token_counts import count_tokens
from rfmkit.llm.toxicity import fit_toxicity, score_toxicity

#: Scores from which a text counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept from training to measure classifiers on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Words and word pieces of every document, for a SentencePiece vocabulary (by default the one in TOKENIZER_DIR)."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, folder, "documents"), model_file, ["doc_id"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())), ["doc_id"])
    return predictions(scored, TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out())), ["doc_id"])
    return predictions(scored, GOOD_FROM)


def predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return dedup_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "n_near", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contaminated_words(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", covered("hits").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability, repeats and fate of every document under tempered source, language and topic weights."""
    docs = table(spark, folder, "documents")
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "repeats", "selected")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a live-looking one gets a second span of the kind ``live``."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    found = scan_secrets(docs)
    label = lambda kind, s: F.concat_ws(":", kind, s["start"], s["end"])
    base = F.array_join(F.transform("secrets", lambda s: label(s["kind"], s)), ",")
    every = F.flatten(F.transform("secrets", lambda s: F.when(
        s["live"], F.array(label(s["kind"], s), label(F.lit("live"), s))).otherwise(F.array(label(s["kind"], s)))))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(base, 256).alias("base_sha256"),
        F.array_join(every, ",").alias("spans"), F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents that every document belongs to."""
    return near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
