"""How segment membership shifts between two labellings of the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_drift(before: DataFrame, after: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Per label: customers before, customers after, and customers that moved into it.

    One full outer join on the customer key and one grouped aggregation;
    each customer contributes to at most two labels.
    """
    b = before.select(key, F.col("prediction").alias("_before"))
    a = after.select(key, F.col("prediction").alias("_after"))
    joined = b.join(a, key, "full_outer")
    per_label = joined.select(
        F.explode(
            F.array(
                F.struct(F.col("_before").alias("prediction"), F.lit(1).alias("b"), F.lit(0).alias("a"),
                         F.lit(0).alias("m")),
                F.struct(F.col("_after").alias("prediction"), F.lit(0).alias("b"), F.lit(1).alias("a"),
                         F.when(F.col("_before").isNotNull() & (F.col("_before") != F.col("_after")), 1)
                         .otherwise(0).alias("m")),
            )
        ).alias("e")
    ).select("e.*").filter(F.col("prediction").isNotNull())
    return per_label.groupBy("prediction").agg(
        F.sum("b").cast("bigint").alias("customers_before"),
        F.sum("a").cast("bigint").alias("customers_after"),
        F.sum("m").cast("bigint").alias("moved_in"),
    )
