"""The cleaned line data set: Parquet written by cleaning, read by segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.schema import CLEAN_COLUMNS, CLEAN_LINE_SCHEMA, FEATURE_INPUT_COLUMNS


def write_clean_lines(clean: DataFrame, path: str, partition_by_month: bool = False) -> None:
    """Writes cleaned lines as Parquet, replacing what the path held before."""
    writer = clean.select(*CLEAN_COLUMNS).write.mode("overwrite")
    if partition_by_month:
        writer = writer.partitionBy("MonthYear")
    writer.parquet(path)


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads the cleaned data set, failing if a column the features need is absent."""
    df = spark.read.parquet(path)
    missing = [c for c in FEATURE_INPUT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"cleaned lines at {path} lack columns: {', '.join(missing)}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_LINE_SCHEMA.fields if f.name in df.columns]
    )
