"""Audits of a raw table before cleaning: shape, missing values, schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.operators.cleaning import missing_value
from rfmkit.operators.features import materialized

_TEXT = (T.StringType, T.VarcharType, T.CharType)
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

#: Required columns of an invoice line and the kind of type each needs.
REQUIRED_LINE_TYPES = [
    ("InvoiceNo", "text"),
    ("StockCode", "text"),
    ("Description", "text"),
    ("Quantity", "whole"),
    ("InvoiceDate", "text"),
    ("UnitPrice", "number"),
    ("CustomerID", "text"),
    ("Country", "text"),
]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count (repeats included) and the column names in order."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.array(*[F.lit(c) for c in df.columns]).alias("columns")
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """One row, one bigint per column: nulls, plus NaN for floating-point columns."""
    return df.agg(*[F.count_if(missing_value(df, c)).alias(c) for c in df.columns])


def audit_tables(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`table_shape` and :func:`missing_counts` from one scan of ``df``."""
    counted = materialized(df.agg(
        F.count(F.lit(1)).alias("row_count"), F.struct(*[F.count_if(missing_value(df, c)).alias(c) for c in df.columns]).alias("missing")))
    shape = counted.select("row_count", F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
    return shape, counted.select("missing.*")


def _type_ok(kind: str, dtype: T.DataType) -> bool:
    if kind == "text":
        return isinstance(dtype, _TEXT)
    if kind == "whole":
        return isinstance(dtype, _WHOLE) or (
            isinstance(dtype, T.DecimalType) and dtype.scale == 0
        )
    return isinstance(dtype, T.NumericType)


def line_schema_report(schema: T.StructType) -> list[tuple]:
    """(column_name, present, found_type, ok) for each required column."""
    fields = {f.name: f.dataType for f in schema.fields}
    out = []
    for name, kind in REQUIRED_LINE_TYPES:
        dtype = fields.get(name)
        present = dtype is not None
        out.append(
            (name, present, dtype.simpleString() if present else None, present and _type_ok(kind, dtype))
        )
    return out


def validate_line_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Schema check of an invoice-line input as a small report table."""
    return spark.createDataFrame(
        line_schema_report(df.schema),
        "column_name string, present boolean, found_type string, ok boolean",
    )


def require_line_schema(df: DataFrame) -> DataFrame:
    """Raises ValueError naming every failing column; returns ``df`` otherwise."""
    bad = [row for row in line_schema_report(df.schema) if not row[3]]
    if bad:
        detail = ", ".join(
            f"{name} ({'missing' if not present else found})" for name, present, found, _ in bad
        )
        raise ValueError(f"invoice lines are not usable: {detail}")
    return df
