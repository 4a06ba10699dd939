"""Grades of customers by their place among all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.operators.features import materialized

#: Score column, measure, and whether small values are the good ones.
MEASURES = [("r_score", "Recency", True), ("f_score", "Frequency", False), ("m_score", "Monetary", False)]


def counts_below(values: DataFrame) -> DataFrame:
    """For each distinct (measure, value): how many rows of that measure have a smaller value.

    Rows are first counted per value, so that a very common one is a single row.  The
    values are then sorted into ranges; each range adds up its own, and the sums of the
    ranges before it are added.  No task sorts all values.
    """
    counted = values.groupBy("measure", "value").agg(F.count("*").alias("n"))
    ranges = materialized(counted.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()))
    before = lambda *columns: Window.partitionBy("measure", *columns[:-1]).orderBy(columns[-1]).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    starts = ranges.groupBy("measure", "range").agg(F.sum("n").alias("n")).select("measure", "range", total("n", before("range")).alias("start"))
    inside = ranges.withColumn("inside", total("n", before("range", "value")))
    return inside.join(starts, ["measure", "range"]).select("measure", "value", (F.col("start") + F.col("inside")).alias("below"))


def rfm_scores(customers: DataFrame, grades: int = 5) -> DataFrame:
    """Grades from 1 to ``grades``, the best, for Recency, Frequency and Monetary, and the three as text.

    A grade follows from the share of customers who do strictly worse, so equal values
    always get equal grades.
    """
    customers = materialized(customers.select("CustomerID", *(m for _, m, _ in MEASURES)))
    everyone = customers.select(F.count("*")).scalar()
    # Greater is better for every measure once the sign of some is turned.
    value = lambda measure, small: (-F.col(measure) if small else F.col(measure)).cast("double")
    listed = F.array(*(F.struct(F.lit(score).alias("measure"), value(m, small).alias("value")) for score, m, small in MEASURES))
    below = materialized(counts_below(customers.select(F.inline(listed))))
    graded = customers
    for score, measure, small in MEASURES:
        grade = below.where(F.col("measure") == score).select(F.col("value").alias("_value"), "below")
        graded = graded.join(grade, value(measure, small) == F.col("_value")).withColumn(
            score, (1 + F.floor(F.col("below") * grades / everyone)).cast("int")).drop("_value", "below")
    return graded.withColumn("rfm", F.concat(*(F.col(score).cast("string") for score, _, _ in MEASURES)))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """For the customers who first bought in one month: how many buy in each later month, and for how much.

    Every month up to the latest in the data has a row, with or without purchases.
    """
    monthly = materialized(clean.groupBy("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).agg(F.sum("TotalAmount").alias("amount")))
    firsts = monthly.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    active = monthly.join(firsts, "CustomerID").groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
    latest = monthly.select(F.max("month")).scalar()
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", latest, F.expr("INTERVAL 1 MONTH"))))
    filled = grid.join(active, ["cohort", "month"], "left")
    return filled.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_customers", F.coalesce("active", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_customers")).alias("retention"),
        F.coalesce("amount", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
    )
