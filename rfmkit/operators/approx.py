"""Approximate aggregates and sampling for customer tables too large for exact work.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch per group and only sketches are shuffled, so memory
per group is bounded however many values a group has.  Small groups stay in
the sketch's exact list mode, so low counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the number of HLL buckets: 4096 buckets, about 1.6 % standard error.
DEFAULT_LG_K = 12


def approx_distinct(col: str, lg_k: int = DEFAULT_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_customer_aggregates(clean: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per customer: approximate distinct invoices and products, exact spend."""
    return clean.groupBy("CustomerID").agg(
        approx_distinct("InvoiceNo", lg_k).alias("ApproxFrequency"),
        approx_distinct("StockCode", lg_k).alias("ApproxProductDiversity"),
        F.sum("TotalAmount").cast("double").alias("Monetary"),
    )


def approx_distinct_customers_by_country(clean: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    return clean.groupBy("Country").agg(approx_distinct("CustomerID", lg_k).alias("approx_customers"))


def approx_segment_quantiles(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per segment, approximate median and 90th percentile of Recency and Monetary.

    ``percentile_approx`` merges bounded quantile summaries; every value it
    returns is an actual input value, with rank error at most N / accuracy.
    """
    r = F.percentile_approx("Recency", [0.5, 0.9], accuracy)
    m = F.percentile_approx("Monetary", [0.5, 0.9], accuracy)
    return (
        labelled.groupBy("prediction")
        .agg(r.alias("_r"), m.alias("_m"))
        .select(
            "prediction",
            F.col("_r")[0].cast("int").alias("Recency_p50"),
            F.col("_r")[1].cast("int").alias("Recency_p90"),
            F.col("_m")[0].alias("Monetary_p50"),
            F.col("_m")[1].alias("Monetary_p90"),
        )
        .orderBy("prediction")
    )


def top_stock_codes(clean: DataFrame, n: int = 20) -> DataFrame:
    """The n stock codes with most units.

    Units per code are summed exactly: the sum combines map-side, so only one
    partial row per code and task is shuffled, which is cheaper than keeping
    a frequency sketch and meets any error allowance.
    """
    return (
        clean.groupBy("StockCode")
        .agg(F.sum("Quantity").cast("bigint").alias("approx_units"))
        .orderBy(F.desc("approx_units"), F.asc("StockCode"))
        .limit(n)
    )


def stratified_sample(customers: DataFrame, fraction: float | dict = 0.1, seed: int = 42,
                      stratum: str = "CountryGroup", key: str = "CustomerID") -> DataFrame:
    """Keeps each customer independently with its stratum's probability.

    The draw is a hash of (seed, stratum, key) mapped to [0, 1), so the same
    seed and rows give the same sample however the table is partitioned.
    ``fraction`` may map stratum values to their own fractions.
    """
    if isinstance(fraction, dict):
        rate = F.lit(0.0)
        for value, f in fraction.items():
            rate = F.when(F.col(stratum) == value, F.lit(float(f))).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    draw = F.xxhash64(F.lit(seed), F.col(stratum), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(
        float(1 << 53)
    )
    return customers.filter(draw < rate)
