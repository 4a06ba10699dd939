"""Which purchase every returned unit came from."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.functions import parse_invoice_date
from rfmkit.operators.cleaning import drop_duplicate_lines, usable_line

ITEM = ["CustomerID", "StockCode"]
MATCH_SCHEMA = (
    "CustomerID string, StockCode string, return_invoice string, part int, purchase_invoice string, units bigint, days_kept int"
)


def return_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines of credit notes (``C`` invoices) with a negative quantity and a valid date, at any price."""
    is_return = (F.col("Quantity") < 0) & F.col("InvoiceNo").startswith("C")
    dated = drop_duplicate_lines(raw.where(usable_line(raw) & is_return))
    return dated.withColumn("InvoiceDate", parse_invoice_date(F.col("InvoiceDate"))).where("InvoiceDate IS NOT NULL")


def _movements(lines: DataFrame, returned: bool) -> DataFrame:
    """Units of one product on one invoice, at its latest time."""
    units = F.sum(F.abs(F.col("Quantity").cast("long")))
    return lines.groupBy(*ITEM, "InvoiceNo").agg(units.alias("units"), F.max("InvoiceDate").alias("time")).withColumn("returned", F.lit(returned))


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches movements that arrive sorted by product and time.

    The purchases of the current customer and product that still have units lie on a
    stack, the latest on top.  It lives on from batch to batch, so a long history is never loaded whole.
    """
    names = [field.split()[0] for field in MATCH_SCHEMA.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int32()]
    item, stack = None, []
    for batch in batches:
        found = []
        for customer, product, invoice, units, day, returned in zip(*(column.to_pylist() for column in batch.columns)):
            if item != (customer, product):
                item, stack = (customer, product), []
            if not returned:
                stack.append([invoice, units, day])
                continue
            part = 0
            while units:
                part += 1
                if not stack:
                    found.append((customer, product, invoice, part, None, units, None))
                    break
                purchase, left, bought = stack[-1]
                taken = min(units, left)
                found.append((customer, product, invoice, part, purchase, taken, day - bought))
                units -= taken
                stack[-1][1] -= taken
                if taken == left:
                    stack.pop()
        columns = zip(*found) if found else [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def match_returns(clean: DataFrame, returns: DataFrame) -> DataFrame:
    """Draws each return on the latest earlier purchases of the same customer and product that still have units.

    ``clean`` has the purchases, ``returns`` the lines of :func:`return_lines`.  Returns take
    their turn by time and invoice number.  A row gives the units that one return takes from
    one purchase; units without a purchase come last, with a null invoice.  All returned units
    are accounted for, and no purchased unit is returned twice.

    Purchases of products that the customer never returned are left out before the sort.
    """
    returned = _movements(returns, True)
    bought = _movements(clean.join(returns.select(*ITEM).distinct(), ITEM, "left_semi"), False)
    in_turn = bought.union(returned).repartition(*ITEM).sortWithinPartitions(*ITEM, "time", "returned", "InvoiceNo")
    return in_turn.select(*ITEM, "InvoiceNo", "units", F.unix_date(F.to_date("time")), "returned").mapInArrow(_draw, MATCH_SCHEMA)
