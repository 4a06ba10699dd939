"""From raw documents to a training mix, in five stages.

Low-quality documents go, repeated lines are taken out, one document of each
near-duplicate group stays, documents with benchmark passages go, and what is
left is sampled to target weights of source, language and topic.  Every stage is
written to the session's shared folder before the next one reads it.

All but the last return the columns they were given.  Documents with a null text have no
lines, shingles or passages, so only the classifier and the mix drop them.  An empty table
stays empty, and repeated rows share their fate wherever texts alone decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.decontamination import contaminated_words
from rfmkit.llm.line_dedup import dedup_lines
from rfmkit.llm.mixing import mix_documents
from rfmkit.llm.ngram_join import near_duplicates
from rfmkit.llm.quality import fit_quality, score_quality
from rfmkit.llm.queries import GOOD_FROM, table
from rfmkit.llm.texts import saved
from rfmkit.workspace import new_work_dir


def beside_own_columns(docs: DataFrame, added: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` keeps of ``docs``.  Columns named like those that it adds keep their values under another name meanwhile."""
    aside = {name: f"_own_{name}" for name in added}
    worked = work(docs.withColumnsRenamed(aside)).drop(*added)
    return worked.withColumnsRenamed({other: name for name, other in aside.items()}).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    return beside_own_columns(docs, ["score"], lambda own: score_quality(own, model).where(F.col("score") >= GOOD_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document has; those left without any text go."""
    some_text = (F.col("n_removed") == 0) | (F.trim("text") != "")
    return with_length(beside_own_columns(docs, ["n_lines", "n_removed", "n_near"], lambda own: dedup_lines(own).where(some_text)))


def with_length(docs: DataFrame) -> DataFrame:
    """Keeps the column n_chars true to the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without an id stay."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    later = saved(groups.where("component_id < doc_id").select("doc_id").distinct())
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    items = table(spark, folder, "benchmark")
    return beside_own_columns(docs, ["n_words", "hits"], lambda own: contaminated_words(own, items).where(F.size("hits") == 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that has the target shares of each source, language and topic when documents count ``repeats`` times."""
    return mix_documents(docs).where("selected").drop("selected")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs, out = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
