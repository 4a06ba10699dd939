"""Raw CSV export files, one row per physical line, parsed into typed invoice lines.

The parse runs as column expressions on every line independently, so it
scales with the number of lines and needs no per-file task: a leading byte
order mark (first line of a file) and one trailing carriage return are
removed; blank lines and header lines are skipped; the rest must match the
CSV field grammar (a field that starts with a quote runs to its closing quote,
two quotes inside standing for one; any other field runs to the next comma) with exactly eight
fields, a whole-number Quantity and a decimal or ``NaN`` UnitPrice.  Lines
that fail are quarantined with the rule they broke.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmkit.schema import LINE_COLUMNS

HEADER = ",".join(LINE_COLUMNS)

#: One field with the comma before it.  Possessive loops keep the matcher's stack flat for fields of any length.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^",][^,]*+|)'
#: A whole line, with a comma put in front of it.
LINE_PATTERN = rf"^(?:{FIELD_PATTERN.replace('(', '(?:', 1)})*+\z"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass
class CsvParse:
    """Lazy results of one parse; all derive from the same classified lines."""

    lines: DataFrame
    quarantine: DataFrame
    file_counts: DataFrame


def _value(field: Column) -> Column:
    """The text of a field: outer quotes removed, doubled ones made single, null if nothing is left."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def classify_csv_lines(text: DataFrame) -> DataFrame:
    """Adds ``status`` (``row``, ``skipped``, ``malformed``), ``reason`` and the split fields."""
    raw = F.col("line")
    no_bom = F.when(F.col("line_no") == 1, F.regexp_replace(raw, "^\ufeff", "")).otherwise(raw)
    cleaned = F.regexp_replace(no_bom, "\r\\z", "")
    staged = text.withColumn("_text", cleaned).withColumn(
        "_fields", F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_PATTERN), 1), _value)
    )
    qty = F.get("_fields", F.lit(3))
    price = F.get("_fields", F.lit(5))
    reason = (
        F.when(~F.concat(F.lit(","), F.col("_text")).rlike(LINE_PATTERN), F.lit("unclosed_quote"))
        .when(F.size("_fields") != len(LINE_COLUMNS), F.lit("field_count"))
        .when(
            qty.isNotNull() & (~qty.rlike(WHOLE_NUMBER) | qty.try_cast("int").isNull()),
            F.lit("bad_quantity"),
        )
        .when(~price.rlike(DECIMAL_NUMBER) & (price != "NaN"), F.lit("bad_price"))
    )
    skipped = (F.col("_text") == "") | (F.col("_text") == HEADER)
    return staged.withColumns(
        {
            "status": F.when(skipped, F.lit("skipped"))
            .when(reason.isNotNull(), F.lit("malformed"))
            .otherwise(F.lit("row")),
            "reason": F.when(skipped, F.lit(None)).otherwise(reason),
        }
    )


def parse_csv_lines(text: DataFrame, keep_in: str | None = None) -> CsvParse:
    """Typed invoice lines, quarantined lines and per-file counts from raw CSV text.

    With a folder to ``keep_in``, the lines are split once and written there, and all
    three results read what was written.
    """
    classified = classify_csv_lines(text)
    if keep_in:
        kept = classified.withColumn("line", F.when(F.col("status") == "malformed", F.col("line")))
        kept.select("file_name", "line_no", "line", "status", "reason", "_fields").write.mode("overwrite").parquet(keep_in)
        classified = text.sparkSession.read.parquet(keep_in)
    values = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(LINE_COLUMNS)}
    lines = classified.filter(F.col("status") == "row").select(
        "file_name",
        "line_no",
        *[
            (
                values[c].try_cast("int") if c == "Quantity"
                else values[c].try_cast("double") if c == "UnitPrice"
                else values[c]
            ).alias(c)
            for c in LINE_COLUMNS
        ],
    )
    quarantine = classified.filter(F.col("status") == "malformed").select(
        "file_name", "line_no", "line", "reason"
    )
    file_counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("status") == "skipped").alias("lines_skipped"),
        F.count_if(F.col("status") == "malformed").alias("lines_quarantined"),
        F.count_if(F.col("status") == "row").alias("rows"),
    )
    return CsvParse(lines=lines, quarantine=quarantine, file_counts=file_counts)


def read_csv_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Physical lines of real CSV files as the parser takes them: file_name, line_no, line.

    Only a newline ends a line; carriage returns stay in.  Large files are read in parallel pieces.  Lines are counted per piece, and the
    short table of pieces says where each one starts.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    before = Window.partitionBy("file_name").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file_name", "_piece").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    starts = pieces.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    number = F.col("_start") + F.col("_id") - F.col("_first") + 1
    return lines.join(starts, ["file_name", "_piece"]).select("file_name", number.alias("line_no"), "line")
