"""Revenue, coverage and approximate queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmkit.operators import approx
from rfmkit.operators import features as feature_ops
from rfmkit.operators import revenue
from rfmkit.plans.cleaning import cleaned_lines
from rfmkit.sources.tables import read_invoice_lines


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_by_country(cleaned_lines(spark, data_dir))


def country_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.country_group_report(feature_ops.customer_features(cleaned_lines(spark, data_dir)))


def returns_excluded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.returns_excluded_report(read_invoice_lines(spark, data_dir))


def approx_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_aggregates(cleaned_lines(spark, data_dir))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(cleaned_lines(spark, data_dir))


def approx_top_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_stock_codes(cleaned_lines(spark, data_dir))


def stratified_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = feature_ops.customer_features(cleaned_lines(spark, data_dir))
    return approx.stratified_sample(customers, 0.1, 42).select(
        "CustomerID", "CountryGroup", "Recency", "Frequency", "Monetary"
    )
