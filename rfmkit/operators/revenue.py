"""Revenue and coverage reports over cleaned lines and customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.functions import line_amount
from rfmkit.operators.cleaning import positive_sale, usable_line
from rfmkit.schema import LINE_COLUMNS


def monthly_revenue_by_country(clean: DataFrame) -> DataFrame:
    """Exact revenue, distinct invoices and customers per (MonthYear, Country)."""
    return clean.groupBy("MonthYear", "Country").agg(
        F.sum("TotalAmount").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def country_group_report(features: DataFrame) -> DataFrame:
    """Customers, total Monetary and share of all customers per CountryGroup."""
    total = features.select(F.count(F.lit(1))).scalar()
    return features.groupBy("CountryGroup").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("Monetary").alias("Monetary"),
    ).withColumn("share", F.col("customers") / total)


def returns_excluded_report(raw: DataFrame) -> DataFrame:
    """Per customer, the non-positive lines that cleaning drops and their amount.

    Input lines first pass the missing and duplicate rules; of those, lines
    failing Quantity > 0 and UnitPrice > 0 are counted, their exact amounts
    summed and their credit-note (``C``) invoices counted.
    """
    distinct = raw.filter(usable_line(raw)).dropDuplicates(LINE_COLUMNS)
    dropped = distinct.filter(~positive_sale())
    return dropped.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("dropped_lines"),
        F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))).cast("decimal(38,2)").alias("dropped_amount"),
        F.count_distinct(F.when(F.col("InvoiceNo").startswith("C"), F.col("InvoiceNo"))).alias("return_invoices"),
    )
