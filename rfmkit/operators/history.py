"""Customer features as they stood at earlier dates.

A customer's totals change only in months with purchases.  So the lines are added up
once per customer and month, running sums turn the months into states, and each state
is repeated for the months it lasted.  Nothing is counted again for each month: an
invoice or a product counts in the month it was first seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.operators import features as ops

HISTORY_COLUMNS = [
    "AsOfDate", "CustomerID", "Recency", "Frequency", "Monetary", "Tenure", "ProductDiversity", "TotalQuantity",
    "AvgOrderValue", "AvgDaysBetweenPurchases", "LastPurchaseDayOfWeek", "LastPurchaseHour", "IsReturning", "Country", "CountryGroup",
]
#: What scoring with a fitted model needs in addition.
LOG_COLUMNS = [f"log_{m}" for m in ops.SKEWED_MEASURES]


def monthly_states(clean: DataFrame) -> DataFrame:
    """Totals of every customer up to the end of each month with purchases, and the month they hold until."""
    lines = clean.withColumn("month", F.trunc("InvoiceDate", "month"))
    monthly = lines.groupBy("CustomerID", "month").agg(
        F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"), F.sum("TotalAmount").cast("decimal(38,2)").alias("amount"),
        F.sum("Quantity").alias("units"), F.max(F.struct("InvoiceDate", "Country")).alias("latest"),
    )

    def first_seen(column: str, name: str) -> DataFrame:
        seen = lines.groupBy("CustomerID", column).agg(F.min("month").alias("month"))
        return seen.groupBy("CustomerID", "month").agg(F.count("*").alias(name))

    joined = monthly.join(first_seen("InvoiceNo", "invoices"), ["CustomerID", "month"], "left").join(
        first_seen("StockCode", "products"), ["CustomerID", "month"], "left")
    months = Window.partitionBy("CustomerID").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return joined.select(
        "CustomerID", "month", F.lead("month").over(months).alias("next_month"),
        F.min("first").over(so_far).alias("FirstPurchaseDate"), F.max("last").over(so_far).alias("LastPurchaseDate"),
        total("invoices").alias("Frequency"), total("amount").cast("double").alias("Monetary"), total("products").alias("ProductDiversity"),
        total("units").alias("TotalQuantity"), F.coalesce(F.max("latest").over(so_far)["Country"], F.lit(ops.UNKNOWN_COUNTRY)).alias("Country"),
    )


def top_countries_by_date(states: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` countries with most customers at every AsOfDate."""
    counts = states.groupBy("AsOfDate", "Country").agg(F.count("*").alias("customers"))
    order = Window.partitionBy("AsOfDate").orderBy(F.desc("customers"), "Country")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n).select("AsOfDate", F.col("Country").alias("_top"))


def feature_history(clean: DataFrame, as_of: dt.date | None = None, top_n: int = 10, countries: DataFrame | None = None) -> DataFrame:
    """Features of every customer at the end of every month, from the first purchase month to the latest in the data.

    Recency counts to AsOfDate, and the countries behind CountryGroup are the top ones of
    that date, or the fixed list ``countries``.  ``as_of`` asks for one date instead of
    the month ends.  Lines after a date never change its rows.
    """
    if as_of is not None:
        earlier = clean.where(F.to_date("InvoiceDate") <= F.lit(as_of))
        one = ops.customer_features(earlier, top_n, countries, as_of=F.lit(as_of))
        return one.withColumn("AsOfDate", F.lit(as_of)).select(*HISTORY_COLUMNS, *LOG_COLUMNS)
    states = ops.materialized(monthly_states(clean))
    latest = states.select(F.max("month")).scalar()
    until = F.coalesce(F.add_months("next_month", -1), latest)
    monthly = states.withColumn("AsOfDate", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
    monthly = monthly.withColumn("AsOfDate", F.last_day("AsOfDate"))
    if countries is None:
        at = ["AsOfDate", "Country"]
        top = top_countries_by_date(monthly, top_n).withColumn("Country", F.col("_top"))
        grouped = monthly.join(top, at, "left").withColumn("CountryGroup", F.coalesce("_top", F.lit(ops.OTHER_GROUP)))
    else:
        grouped = ops.group_by_country_list(monthly, countries)
    return ops.add_behaviour_columns(grouped, F.col("AsOfDate")).select(*HISTORY_COLUMNS, *LOG_COLUMNS)
