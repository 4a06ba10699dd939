"""Customer feature queries over a data folder's cleaned invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmkit.operators import features as ops
from rfmkit.plans.cleaning import cleaned_lines


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_aggregates(cleaned_lines(spark, data_dir))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.snapshot_date(cleaned_lines(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_features(cleaned_lines(spark, data_dir))


def customer_features_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_features_all_countries(cleaned_lines(spark, data_dir)).select(
        "CustomerID", "Country", "CountryGroup", "Recency", "Frequency", "Monetary",
        "Tenure", "AvgOrderValue", "IsReturning",
    )


def _behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.add_behaviour_columns(ops.customer_aggregates(cleaned_lines(spark, data_dir)))


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour(spark, data_dir).select("CustomerID", "Recency")


def tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour(spark, data_dir).select("CustomerID", "Tenure")


def last_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour(spark, data_dir).select("CustomerID", "LastPurchaseDayOfWeek", "LastPurchaseHour")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour(spark, data_dir).select(
        "CustomerID", *[f"log_{m}" for m in ops.SKEWED_MEASURES]
    )


def purchase_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour(spark, data_dir).select("CustomerID", "AvgOrderValue", "AvgDaysBetweenPurchases")


def returning_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour(spark, data_dir).select("CustomerID", "IsReturning")


def customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_countries(cleaned_lines(spark, data_dir))


def attach_country_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attach_country_latest(cleaned_lines(spark, data_dir))


def attach_country_all(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_lines(spark, data_dir)
    return ops.attach_country_all(ops.customer_aggregates(clean), clean).select(
        "CustomerID", "Country", "Frequency", "Monetary"
    )


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.country_counts(ops.attach_country_latest(cleaned_lines(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_countries(ops.attach_country_latest(cleaned_lines(spark, data_dir)))


def group_rare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    countries = ops.attach_country_latest(cleaned_lines(spark, data_dir))
    return ops.group_rare_countries(countries).select("CustomerID", "Country", "CountryGroup")
