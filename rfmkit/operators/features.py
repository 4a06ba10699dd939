"""Per-customer RFM and behaviour features from cleaned lines.

Everything is one aggregation over the cleaned lines keyed by CustomerID.
Partial aggregation runs before the shuffle, so a wholesale customer with a
large share of all lines sends one partial row per task, not its lines.  The
snapshot date is a scalar subquery over the same aggregate, and the top-n
country list (at most n rows) joins back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Unknown"
OTHER_GROUP = "Other"

#: Measures that get a log(1 + x) companion column.
SKEWED_MEASURES = ["Recency", "Frequency", "Monetary", "Tenure", "ProductDiversity", "TotalQuantity"]

#: Column order of the full customer feature table.
FEATURE_COLUMNS = [
    "CustomerID",
    "FirstPurchaseDate",
    "LastPurchaseDate",
    "Frequency",
    "Monetary",
    "ProductDiversity",
    "TotalQuantity",
    "Recency",
    "Tenure",
    "LastPurchaseDayOfWeek",
    "LastPurchaseHour",
    *[f"log_{m}" for m in SKEWED_MEASURES],
    "AvgOrderValue",
    "AvgDaysBetweenPurchases",
    "IsReturning",
    "Country",
    "CountryGroup",
]

AGGREGATE_COLUMNS = [
    "CustomerID",
    "FirstPurchaseDate",
    "LastPurchaseDate",
    "Frequency",
    "Monetary",
    "ProductDiversity",
    "TotalQuantity",
]


def _aggregate_exprs() -> list[Column]:
    return [
        F.min("InvoiceDate").alias("FirstPurchaseDate"),
        F.max("InvoiceDate").alias("LastPurchaseDate"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalAmount").cast("double").alias("Monetary"),
        F.count_distinct("StockCode").alias("ProductDiversity"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
    ]


def latest_country() -> Column:
    """Country of the latest line; the greatest name wins a tie on time."""
    return F.max(F.struct("InvoiceDate", "Country"))["Country"]


def customer_aggregates(clean: DataFrame) -> DataFrame:
    """First/last purchase, distinct invoices, exact spend, distinct products, units."""
    return clean.groupBy("CustomerID").agg(*_aggregate_exprs())


def customer_aggregates_with_country(clean: DataFrame) -> DataFrame:
    """:func:`customer_aggregates` plus the latest-line country, in one aggregation."""
    return clean.groupBy("CustomerID").agg(
        *_aggregate_exprs(),
        F.coalesce(latest_country(), F.lit(UNKNOWN_COUNTRY)).alias("Country"),
    )


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest invoice time of the cleaned lines."""
    return clean.agg(F.max("InvoiceDate").alias("SnapshotDate"))


def snapshot_of(aggregates: DataFrame) -> Column:
    """The snapshot date as a scalar subquery over per-customer aggregates."""
    return aggregates.select(F.max("LastPurchaseDate")).scalar()


def add_behaviour_columns(aggregates: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Recency, tenure, last-purchase time, logs, ratios and the returning flag."""
    snap = snapshot_of(aggregates) if snapshot is None else snapshot
    days = F.datediff(F.col("LastPurchaseDate"), F.col("FirstPurchaseDate"))
    out = aggregates.withColumns(
        {
            "Recency": F.datediff(snap, F.col("LastPurchaseDate")),
            "Tenure": F.when(days == 0, F.lit(1)).otherwise(days),
            "LastPurchaseDayOfWeek": F.dayofweek("LastPurchaseDate"),
            "LastPurchaseHour": F.hour("LastPurchaseDate"),
        }
    )
    return out.withColumns(
        {
            **{f"log_{m}": F.log1p(F.col(m).cast("double")) for m in SKEWED_MEASURES},
            "AvgOrderValue": F.try_divide(F.col("Monetary"), F.col("Frequency").cast("double")),
            "AvgDaysBetweenPurchases": F.try_divide(
                F.col("Tenure").cast("double"), F.col("Frequency").cast("double")
            ),
            "IsReturning": F.when(F.col("Frequency") > 1, F.lit(1)).otherwise(F.lit(0)),
        }
    )


def customer_countries(clean: DataFrame) -> DataFrame:
    """Distinct (CustomerID, Country) pairs; country text compares exactly."""
    return clean.select("CustomerID", "Country").distinct()


def attach_country_latest(clean: DataFrame) -> DataFrame:
    """One country per customer: that of the latest line, ``Unknown`` when none."""
    return clean.groupBy("CustomerID").agg(
        F.coalesce(latest_country(), F.lit(UNKNOWN_COUNTRY)).alias("Country")
    )


def attach_country_all(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Left join to every country a customer used; a customer may get several rows."""
    pairs = customer_countries(clean)
    return customers.join(pairs, "CustomerID", "left").fillna({"Country": UNKNOWN_COUNTRY})


def country_counts(customers: DataFrame) -> DataFrame:
    """Customers (rows) per country."""
    return customers.groupBy("Country").agg(F.count(F.lit(1)).alias("customers"))


def top_countries(customers: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with most rows; ties by name in binary order.

    The ranking window runs over at most n rows, after the limit.
    """
    ranked = country_counts(customers).orderBy(F.desc("customers"), F.asc("Country")).limit(n)
    order = Window.orderBy(F.desc("customers"), F.asc("Country"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "Country", "customers", "rank"
    )


def top_country_list(customers: DataFrame, n: int = 10) -> DataFrame:
    """Column ``Country`` of the n countries with most rows (at most n rows)."""
    return (
        country_counts(customers)
        .orderBy(F.desc("customers"), F.asc("Country"))
        .limit(n)
        .select("Country")
    )


def group_by_country_list(customers: DataFrame, countries: DataFrame, other: str = OTHER_GROUP) -> DataFrame:
    """Adds CountryGroup: the country if it is in ``countries``, else ``other``.

    Spark broadcasts ``countries`` if it is small, as the top n are.
    """
    top = countries.select(F.col("Country").alias("_top_country"))
    joined = customers.join(top, customers["Country"] == F.col("_top_country"), "left")
    return joined.withColumn(
        "CountryGroup", F.coalesce(F.col("_top_country"), F.lit(other))
    ).drop("_top_country")


def group_rare_countries(customers: DataFrame, n: int = 10, other: str = OTHER_GROUP) -> DataFrame:
    """Adds CountryGroup: the country if it is among the top n, else ``other``."""
    return group_by_country_list(customers, top_country_list(customers, n), other)


def materialized(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the session's checkpoint folder and reads it back (lineage cut)."""
    from rfmkit.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def customer_features(clean: DataFrame, top_n: int = 10, countries: DataFrame | None = None,
                      materialize: bool = True, as_of: Column | None = None) -> DataFrame:
    """The full per-customer feature table (latest-country policy), one row per customer.

    ``countries`` replaces the learned top-n list by a fixed one, for scoring
    new lines with the grouping of an earlier fit.  ``as_of`` sets the snapshot
    date that recency counts from, by default the latest invoice time.  With ``materialize`` the
    per-customer aggregate (one row per customer, far smaller than the lines)
    is checkpointed once, so the snapshot date, the country ranking and the
    features all read it instead of aggregating the lines three times.
    """
    aggregates = customer_aggregates_with_country(clean)
    if materialize:
        aggregates = materialized(aggregates)
    features = add_behaviour_columns(aggregates, as_of)
    if countries is None:
        grouped = group_rare_countries(features, top_n)
    else:
        grouped = group_by_country_list(features, countries)
    return grouped.select(*FEATURE_COLUMNS)


def customer_features_all_countries(clean: DataFrame, top_n: int = 10) -> DataFrame:
    """Feature rows with one row per (customer, country) used, each with full totals.

    Top-country counts count these rows, so a two-country customer counts
    in both countries.
    """
    features = add_behaviour_columns(materialized(customer_aggregates(clean)))
    rows = attach_country_all(features, clean)
    return group_rare_countries(rows, top_n).select(*FEATURE_COLUMNS)
