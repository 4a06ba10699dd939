"""The batch cleaning job and the single-step queries it is made of."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.functions import invoice_month as month_expr
from rfmkit.functions import line_amount as amount_expr
from rfmkit.functions import normalize_description as normalize_expr
from rfmkit.functions import parse_invoice_date as parse_expr
from rfmkit.operators import audit
from rfmkit.operators import cleaning as ops
from rfmkit.schema import LINE_COLUMNS
from rfmkit.sources import clean_store, csv_repair, csv_types
from rfmkit.sources.csv_lines import parse_csv_lines
from rfmkit.sources.tables import read_csv_text, read_invoice_file, read_invoice_lines
from rfmkit.workspace import new_work_dir


@dataclass
class CleaningRun:
    """Outputs of one cleaning run, each read back from what was written."""

    output_dir: str
    cleaned: DataFrame
    quarantine: DataFrame
    shape: DataFrame
    missing: DataFrame
    funnel: DataFrame


def run_cleaning_job(
    spark: SparkSession, raw: DataFrame, output_dir: str, partition_by_month: bool = False
) -> CleaningRun:
    """Audit, clean and write one batch of raw invoice lines.

    Writes under ``output_dir``: ``clean_lines`` (the cleaned data set),
    ``quarantine`` (every dropped line with its reason) and ``audit/shape``,
    ``audit/missing``, ``audit/funnel``.  The census of distinct raw lines is
    written once, by column, so the three outputs share one deduplication shuffle.
    """
    audit.require_line_schema(raw)
    raw = raw.select(*LINE_COLUMNS)
    base = output_dir.rstrip("/")
    shape, missing = audit.audit_tables(raw)
    shape.write.mode("overwrite").parquet(f"{base}/audit/shape")
    missing.write.mode("overwrite").parquet(f"{base}/audit/missing")
    census_path = new_work_dir(spark, "line-census") + "/census"
    ops.line_census(raw).write.parquet(census_path)
    census = spark.read.parquet(census_path)
    clean_store.write_clean_lines(ops.census_clean_lines(census), f"{base}/clean_lines", partition_by_month)
    ops.quarantine_lines(census).write.mode("overwrite").parquet(f"{base}/quarantine")
    ops.cleaning_funnel(census).coalesce(1).write.mode("overwrite").parquet(f"{base}/audit/funnel")
    return CleaningRun(
        output_dir=base,
        cleaned=clean_store.read_clean_lines(spark, f"{base}/clean_lines"),
        quarantine=spark.read.parquet(f"{base}/quarantine"),
        shape=spark.read.parquet(f"{base}/audit/shape"),
        missing=spark.read.parquet(f"{base}/audit/missing"),
        funnel=spark.read.parquet(f"{base}/audit/funnel"),
    )


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of a data folder's invoice_lines, as a lazy plan."""
    return ops.clean_invoice_lines(read_invoice_lines(spark, data_dir))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cleaning job into a fresh folder; returns the cleaned data set."""
    run = run_cleaning_job(
        spark, read_invoice_lines(spark, data_dir), new_work_dir(spark, "clean-invoice-lines")
    )
    return run.cleaned


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cleaning job; returns the quarantine written next to the cleaned data."""
    run = run_cleaning_job(
        spark, read_invoice_lines(spark, data_dir), new_work_dir(spark, "quarantine")
    )
    return run.quarantine.select(*LINE_COLUMNS, "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaning_funnel(ops.line_census(read_invoice_lines(spark, data_dir)))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_shape(read_invoice_lines(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.missing_counts(read_invoice_lines(spark, data_dir))


def validate_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.validate_line_schema(spark, read_invoice_file(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_incomplete(read_invoice_lines(spark, data_dir))


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_duplicate_lines(read_invoice_lines(spark, data_dir))


def keep_positive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keep_positive_sales(read_invoice_lines(spark, data_dir))


def cast_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cast_transactions(read_invoice_lines(spark, data_dir)).select(*LINE_COLUMNS)


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = read_invoice_lines(spark, data_dir).select("InvoiceDate").distinct()
    return dates.withColumn("ParsedDate", parse_expr(F.col("InvoiceDate")))


def invoice_month(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = read_invoice_lines(spark, data_dir).select("InvoiceDate").distinct()
    parsed = dates.withColumn("_ts", parse_expr(F.col("InvoiceDate"))).filter(F.col("_ts").isNotNull())
    return parsed.select("InvoiceDate", month_expr(F.col("_ts")).alias("MonthYear"))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, data_dir)
    priced = raw.filter(
        F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull() & ~F.isnan("UnitPrice")
    )
    return priced.withColumn("TotalAmount", amount_expr(F.col("Quantity"), F.col("UnitPrice")))


def normalize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_invoice_lines(spark, data_dir).select("Description").distinct()
    return texts.filter(F.col("Description").isNotNull()).withColumn(
        "NormalizedDescription", normalize_expr(F.col("Description"))
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preview(cleaned_lines(spark, data_dir))


def write_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned lines, partitioned by month, and reads them back."""
    path = new_work_dir(spark, "clean-lines") + "/clean_lines"
    clean = cleaned_lines(spark, data_dir)
    clean_store.write_clean_lines(clean, path, partition_by_month=True)
    return clean_store.read_clean_lines(spark, path)


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "clean-lines") + "/clean_lines"
    clean_store.write_clean_lines(cleaned_lines(spark, data_dir), path)
    return clean_store.read_clean_lines(spark, path)


def read_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the raw CSV export lines; malformed lines and per-file counts are written aside."""
    base = new_work_dir(spark, "read-invoice-csv")
    parsed = parse_csv_lines(read_csv_text(spark, data_dir), f"{base}/split_lines")
    parsed.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    parsed.file_counts.write.mode("overwrite").parquet(f"{base}/file_counts")
    return parsed.lines


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types that the values of the raw CSV export allow, with counts per kind of value."""
    return csv_types.infer_csv_types(read_csv_text(spark, data_dir))


def repair_job(spark: SparkSession, text: DataFrame, output_dir: str) -> DataFrame:
    """Repairs dates and customer ids of parsed export lines.

    Writes under ``output_dir``: ``exports``, CSV files that can be imported in place of the
    originals, ``counts``, the repairs per file, and ``quarantine``, the malformed lines, which no
    repaired file has.  The originals aren't touched.
    """
    base = output_dir.rstrip("/")
    parsed = parse_csv_lines(text, f"{base}/split_lines")
    csv_repair.repair_lines(parsed.lines).write.parquet(f"{base}/lines")
    parsed.quarantine.write.parquet(f"{base}/quarantine")
    repaired = spark.read.parquet(f"{base}/lines")
    csv_repair.repair_counts(repaired).write.parquet(f"{base}/counts")
    csv_repair.write_exports(repaired, f"{base}/exports")
    return repaired.select("file_name", "line_no", *LINE_COLUMNS, (F.col("date_repaired") | F.col("id_repaired")).alias("repaired"))


def repair_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_job(spark, read_csv_text(spark, data_dir), new_work_dir(spark, "repair-csv-exports"))
