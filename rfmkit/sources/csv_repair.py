"""Repairs values in CSV exports that would cost their lines or split customers.

A spreadsheet that opens and saves an export may write dates in another format, which
cleaning rejects, and ids as decimals, which makes ``12346.0`` another customer than
``12346``.  Only these two kinds of value are changed, and only where their meaning is certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.schema import LINE_COLUMNS

#: Date formats that are rewritten, with the positions of year, month, day, hour, minute and second.
ISO_DATE = (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", (1, 2, 3, 4, 5, 6))
LONG_YEAR_DATE = (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z", (3, 1, 2, 4, 5, None))


def _rewritten(text: Column, pattern: str, places: tuple) -> Column:
    """The date as ``M/d/yy H:mm``; null if it has another format, isn't valid or lies outside 2000 to 2099."""
    year, month, day, hour, minute, second = (
        F.lit(0) if place is None else F.regexp_extract(text, pattern, place).try_cast("int") for place in places
    )
    # A second of 60 would count as the next minute.
    valid = F.try_make_timestamp_ntz(year, month, day, hour, minute, second).isNotNull() & (second < 60) & year.between(2000, 2099)
    return F.when(valid, F.format_string("%d/%d/%02d %d:%02d", month, day, year % 100, hour, minute))


def repaired_date(text: Column) -> Column:
    """Text of an invoice date in the format of the exports where it can be told, else unchanged."""
    return F.coalesce(_rewritten(text, *ISO_DATE), _rewritten(text, *LONG_YEAR_DATE), text)


def repaired_id(text: Column) -> Column:
    """A whole number without a trailing ``.0``; leading zeros and any other text stay."""
    return F.regexp_replace(text, r"^([0-9]+)\.0\z", "$1")


def repair_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with both repairs, and ``date_repaired`` and ``id_repaired``; repairing twice changes nothing more."""
    fixed = {"InvoiceDate": repaired_date(F.col("InvoiceDate")), "CustomerID": repaired_id(F.col("CustomerID"))}
    changed = {
        "date_repaired": ~fixed["InvoiceDate"].eqNullSafe(F.col("InvoiceDate")),
        "id_repaired": ~fixed["CustomerID"].eqNullSafe(F.col("CustomerID")),
    }
    return lines.withColumns(changed).withColumns(fixed)


def repair_counts(repaired: DataFrame) -> DataFrame:
    """Lines, repaired dates and repaired ids per file."""
    return repaired.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if("date_repaired").alias("dates_repaired"), F.count_if("id_repaired").alias("ids_repaired")
    )


def write_exports(lines: DataFrame, folder: str) -> None:
    """Writes lines as CSV files with the header and columns of an export, in a subfolder for each file name.

    A large export becomes several files, in the order of its lines.
    """
    ordered = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    # Spaces around values and doubled quotes are kept as the parser reads them.
    ordered.select("file_name", *LINE_COLUMNS).write.mode("errorifexists").partitionBy("file_name").csv(
        folder, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, lineSep="\n")
