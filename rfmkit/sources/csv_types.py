"""Type inference for CSV exports, for those who ask for it.

By default exports are read with a fixed schema (see :mod:`rfmkit.sources.csv_lines`).
Here every value is counted under the narrowest kind that its text allows; the
counts decide a column's type and show what stands in the way of a narrower one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.schema import LINE_COLUMNS
from rfmkit.sources.csv_lines import DECIMAL_NUMBER, WHOLE_NUMBER, classify_csv_lines

TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
#: Kinds of value; ``int`` holds the whole numbers that fit 32 bits.
KINDS = ["null", "int", "bigint", "decimal", "timestamp", "text"]


def kind_of(value: Column) -> Column:
    """The first kind that fits the whole text of a field."""
    whole = value.rlike(WHOLE_NUMBER)
    return (
        F.when(value.isNull(), "null")
        .when(whole & value.try_cast("int").isNotNull(), "int")
        .when(whole & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.rlike(DECIMAL_NUMBER) | (value == "NaN"), "decimal")
        .when(value.rlike(TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull(), "timestamp")
        .otherwise("text")
    )


def complete_records(text: DataFrame) -> DataFrame:
    """file_name, line_no and the eight fields of every data line that splits into eight."""
    fits = (F.col("status") != "skipped") & ~F.coalesce(F.col("reason").isin("unclosed_quote", "field_count"), F.lit(False))
    return classify_csv_lines(text).where(fits).select("file_name", "line_no", F.col("_fields").alias("fields"))


def infer_csv_types(text: DataFrame) -> DataFrame:
    """One row per column of the export: inferred_type and the number of values of each kind.

    ``text`` holds physical lines (file_name, line_no, line).  Bad numbers don't
    exclude a line here, they count as texts.  Eight counters are added up per task
    before anything is shuffled.  Without lines every column is ``string``.
    """
    kinds = complete_records(text).select(F.posexplode(F.transform("fields", kind_of)).alias("at", "kind"))
    counts = kinds.groupBy("at").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in KINDS))
    names = text.sparkSession.createDataFrame(list(enumerate(LINE_COLUMNS)), "at int, column_name string")
    full = names.join(counts, "at", "left").fillna(0)
    filled = sum((F.col(f"`{k}`") for k in KINDS[1:]), F.lit(0))
    holds = lambda *kinds: (filled > 0) & (sum((F.col(f"`{k}`") for k in kinds), F.lit(0)) == filled)
    inferred = (
        F.when(holds("int"), "int").when(holds("int", "bigint"), "bigint").when(holds("int", "bigint", "decimal"), "double")
        .when(holds("timestamp"), "timestamp").otherwise("string")
    )
    return full.select(
        "column_name", inferred.alias("inferred_type"), F.col("null").alias("nulls"), (F.col("int") + F.col("bigint")).alias("whole_numbers"),
        F.col("decimal").alias("decimals"), F.col("timestamp").alias("timestamps"), F.col("text").alias("texts"),
    )


def read_inferred(text: DataFrame) -> DataFrame:
    """The data lines of an export with the types that all of its values allow.

    Timestamps have no time zone.  Ids that look like numbers lose leading zeros, which is
    why the fixed schema is the default.
    """
    types = {r["column_name"]: r["inferred_type"] for r in infer_csv_types(text).select("column_name", "inferred_type").collect()}
    spark_type = lambda c: "timestamp_ntz" if types[c] == "timestamp" else types[c]
    return complete_records(text).select(
        "file_name", "line_no", *(F.get("fields", F.lit(k)).try_cast(spark_type(c)).alias(c) for k, c in enumerate(LINE_COLUMNS)))
