"""Joining texts with their labels for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts with a 0/1 column ``y`` for at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels that are null or that contradict each other for one id are left out.
    The chosen ids are few by construction, so they are broadcast and the texts
    stay where they are.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("y"), F.max(label).alias("other"))
        .where("y = other")
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
        .select("doc_id", "y")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
