"""Cleaning of raw invoice lines.

The rules, in order: drop a line if any column is null or the price is NaN
or too large for its exact type (``missing``); keep one copy of lines equal in all eight raw values
(``duplicate``); keep positive quantity and price (``not_positive``); keep
lines whose date text parses (``bad_date``).  Returns are discarded, not
netted against sales.

Two plans implement the rules.  :func:`clean_invoice_lines` filters first and
deduplicates what is left, which shuffles the least data.  :func:`line_census`
groups *all* raw lines by their eight values once; the cleaned lines, the
quarantine with a reason per dropped copy and the funnel counts all derive
from that single shuffle.  Both give the same cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.functions import (
    invoice_month,
    line_amount,
    normalize_description,
    parse_invoice_date,
    unit_price_decimal,
)
from rfmkit.schema import CLEAN_COLUMNS, LINE_COLUMNS, PRICE_LIMIT

#: Quarantine reasons in the order the rules are tested.
REASONS = ["missing", "duplicate", "not_positive", "bad_date"]


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def missing_value(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns; text is never tested for NaN."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_fractional(df, name) else c.isNull()


def complete_line(df: DataFrame, columns=LINE_COLUMNS) -> Column:
    """True when no column is null and the price is not NaN."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & ~missing_value(df, name)
    return cond


def usable_line(df: DataFrame) -> Column:
    """True when no column is null and the price is a number that its exact type can hold."""
    return complete_line(df) & (F.col("UnitPrice") < PRICE_LIMIT)


def positive_sale() -> Column:
    """Quantity > 0 and UnitPrice > 0; null and NaN fail."""
    price = F.col("UnitPrice")
    return F.coalesce(
        (F.col("Quantity") > 0) & (price > 0) & ~F.isnan(price.cast("double")),
        F.lit(False),
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a value in every column (and a non-NaN price), unchanged."""
    return df.filter(complete_line(df, df.columns))


#: About as many lines as one task groups at a time.
LINES_AT_ONCE = 100_000


def copies_together(lines: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Brings equal lines into one partition before they are grouped.

    Otherwise every task would first group all the lines it reads, in a table that grows
    with the size of the files, though few lines have copies.  The number of partitions
    grows with the number of lines, so that the memory of a task does not.  It is taken
    from ``among``, the lines that ``lines`` were chosen from, where these are faster to count.
    """
    by, counted, spark = ["InvoiceNo", "StockCode"], lines if among is None else among, lines.sparkSession
    if counted.isStreaming:
        return lines.repartition(*by)
    needed = -(-counted.count() // LINES_AT_ONCE)
    usual = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return lines.repartition(needed, *by) if needed > usual else lines.repartition(*by)


def drop_duplicate_lines(df: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """One row per distinct combination of the raw values; nulls and NaNs compare equal."""
    together = copies_together(df) if {"InvoiceNo", "StockCode"} <= set(columns) else df
    return together.dropDuplicates(list(columns))


def keep_positive_sales(df: DataFrame) -> DataFrame:
    """Sale lines only: positive quantity and price."""
    return df.filter(positive_sale())


def cast_transactions(df: DataFrame) -> DataFrame:
    """Working types: text ids, int quantity, decimal(18,4) price (null if unrepresentable)."""
    return df.withColumns(
        {
            "InvoiceNo": F.col("InvoiceNo").cast("string"),
            "CustomerID": F.col("CustomerID").cast("string"),
            "Quantity": F.col("Quantity").try_cast("int"),
            "UnitPrice": unit_price_decimal(F.col("UnitPrice")),
        }
    )


def add_line_amount(df: DataFrame) -> DataFrame:
    """Adds TotalAmount = round(Quantity x price at 4 places, 2), half-up."""
    return df.withColumn("TotalAmount", line_amount(F.col("Quantity"), F.col("UnitPrice")))


def derive_clean_columns(df: DataFrame, parsed: Column | None = None, keep=()) -> DataFrame:
    """Typed and derived columns of a cleaned line, from its raw values.

    Columns named in ``keep`` are carried through unchanged after the ten
    cleaned columns.
    """
    ts = parse_invoice_date(F.col("InvoiceDate")) if parsed is None else parsed
    return df.select(
        F.col("InvoiceNo"),
        F.col("StockCode"),
        normalize_description(F.col("Description")).alias("Description"),
        F.col("Quantity"),
        ts.alias("InvoiceDate"),
        unit_price_decimal(F.col("UnitPrice")).alias("UnitPrice"),
        F.col("CustomerID"),
        F.col("Country"),
        line_amount(F.col("Quantity"), F.col("UnitPrice")).alias("TotalAmount"),
        invoice_month(ts).alias("MonthYear"),
        *[F.col(c) for c in keep],
    )


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """Cleaned, typed, deduplicated sale lines with line amounts.

    Filters run before the deduplication shuffle (they depend only on a
    line's own values, so the result is the same as deduplicating first).
    """
    kept = raw.filter(
        usable_line(raw)
        & positive_sale()
        & parse_invoice_date(F.col("InvoiceDate")).isNotNull()
    )
    return derive_clean_columns(copies_together(kept, raw).dropDuplicates(LINE_COLUMNS)).select(*CLEAN_COLUMNS)


def line_census(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line with its number of copies and its fate.

    Columns: the eight raw values, ``copies``, ``complete`` and ``reason``:
    the first rule the surviving copy fails (``missing``, ``not_positive``,
    ``bad_date``) or null when it is kept.  For a complete line the other
    ``copies - 1`` copies are duplicates.
    """
    counted = copies_together(raw).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    complete = usable_line(counted)
    parsed = parse_invoice_date(F.col("InvoiceDate"))
    return counted.withColumn("complete", complete).withColumn(
        "reason",
        F.when(~F.col("complete"), F.lit("missing"))
        .when(~positive_sale(), F.lit("not_positive"))
        .when(parsed.isNull(), F.lit("bad_date")),
    )


def census_clean_lines(census: DataFrame) -> DataFrame:
    """Cleaned lines from a census: the kept copy of every clean line."""
    kept = census.filter(F.col("complete") & F.col("reason").isNull())
    return derive_clean_columns(kept).select(*CLEAN_COLUMNS)


#: Copies of one line generated at a time.
COPY_BLOCK = 10_000


def quarantine_lines(census: DataFrame) -> DataFrame:
    """Every dropped raw line, repeated copies included, with its first failed rule.

    Of m equal complete lines, m - 1 are ``duplicate`` and the kept copy is
    tested by the later rules; all copies of an incomplete line are
    ``missing``.  Rows are generated from counts, never from collected groups.
    """
    later = F.when(F.col("complete"), F.col("copies") - 1).otherwise(F.col("copies"))
    repeated = census.select(
        *LINE_COLUMNS, F.when(F.col("complete"), F.lit("duplicate")).otherwise(F.lit("missing")).alias("reason"), later.alias("_n")
    ).where("_n > 0")
    # In blocks, so that no row ever holds an array as long as a line's number of copies.
    blocks = repeated.withColumn("_at", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPY_BLOCK))))
    size = F.least(F.col("_n") - F.col("_at") * COPY_BLOCK, F.lit(COPY_BLOCK)).cast("int")
    copies = blocks.select(*LINE_COLUMNS, F.explode(F.array_repeat("reason", size)).alias("reason"))
    kept = census.where(F.col("complete") & F.col("reason").isNotNull())
    return copies.union(kept.select(*LINE_COLUMNS, "reason"))


def cleaning_funnel(census: DataFrame) -> DataFrame:
    """Rows left after each cleaning step: raw, complete, distinct, positive, valid_date."""
    totals = census.agg(
        F.sum("copies").alias("raw"),
        F.sum(F.when(F.col("complete"), F.col("copies")).otherwise(0)).alias("complete"),
        F.count_if(F.col("complete")).alias("distinct"),
        F.count_if(
            F.col("complete")
            & (F.col("reason").isNull() | (F.col("reason") == "bad_date"))
        ).alias("positive"),
        F.count_if(F.col("complete") & F.col("reason").isNull()).alias("valid_date"),
    )
    steps = ["raw", "complete", "distinct", "positive", "valid_date"]
    rows = F.array(
        *[
            F.struct(
                F.lit(step).alias("step"),
                F.lit(i + 1).alias("step_order"),
                F.coalesce(F.col(step), F.lit(0)).cast("bigint").alias("rows"),
            )
            for i, step in enumerate(steps)
        ]
    )
    return totals.select(F.inline(rows))


def preview(clean: DataFrame, n: int = 10) -> DataFrame:
    """First n cleaned lines under the total order of all columns."""
    return clean.orderBy(*[F.col(c).asc() for c in clean.columns]).limit(n)
