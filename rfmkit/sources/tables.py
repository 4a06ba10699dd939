"""Readers for the raw tables of a data folder.

A data folder holds one Parquet data set per table (``invoice_lines``,
``line_feed``, ``invoice_csv``).  Every reader passes an explicit schema, so
ids stay text and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmkit.operators.audit import require_line_schema
from rfmkit.schema import CSV_TEXT_SCHEMA, FEED_SCHEMA, RAW_LINE_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_invoice_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch file with the schema it really has, for checking."""
    return spark.read.parquet(table_path(data_dir, "invoice_lines"))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch file of raw invoice lines; raises if the file lacks a column or has one of a wrong type."""
    require_line_schema(read_invoice_file(spark, data_dir))
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(data_dir, "invoice_lines"))


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages as a bounded table (msg_id, arrived_at, eight line columns)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "line_feed"))


def read_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of raw CSV export files (file_name, line_no, line)."""
    return spark.read.schema(CSV_TEXT_SCHEMA).parquet(table_path(data_dir, "invoice_csv"))
