"""Hand-made invoice lines with one example of every cleaning edge case.

All rows are made up for the tests.
"""

from pyspark.sql import functions as F

from rfmkit.schema import CLEAN_LINE_SCHEMA, RAW_LINE_SCHEMA

RAW_ROWS = [
    ("1001", "A1", " Red MUG! ", 2, "1/3/21 9:05", 2.55, "11", "France"),
    ("1001", "A1", " Red MUG! ", 2, "1/3/21 9:05", 2.55, "11", "France"),
    ("1001", "B2", "Café & Tea", 1, "1/3/21 9:05", 10.00, "11", "France"),
    ("1002", "A1", "red mug", 4, "1/13/21 17:30", 2.55, "11", "France"),
    ("C1003", "A1", "red mug", -4, "1/14/21 8:00", 2.55, "11", "France"),
    ("1004", "C3", "Lamp", 1, "1/30/21 23:59", 20.00, "12", "Spain"),
    ("1004", "C3", "LAMP", 1, "1/30/21 23:59", 20.00, "12", "Spain"),
    ("1005", "D4", "Freebie", 1, "1/20/21 10:00", 0.00, "12", "Spain"),
    ("1006", "A1", "red mug", 1, "1/21/21 11:00", 2.55, None, "Spain"),
    ("1007", "E5", None, 1, "1/22/21 12:00", 3.00, "15", "Italy"),
    ("1008", "B2", "Tea", 3, "1/10/21 14:00", 10.00, "13", "Italy"),
    ("1009", "B2", "Tea", 1, "1/31/21 0:01", 10.00, "13", "Spain"),
    ("1010", "A1", "red mug", 1, "not a date", 2.55, "14", "France"),
    ("1011", "F6", "Pin", 1, "1/15/21 10:00", 0.001, "16", "France"),
]

#: Rows left after each cleaning step of RAW_ROWS.
FUNNEL = {"raw": 14, "complete": 12, "distinct": 11, "positive": 9, "valid_date": 8}

#: Expected features: Recency, Frequency, Monetary, Tenure, ProductDiversity,
#: TotalQuantity, day of week, hour, AvgOrderValue, AvgDaysBetweenPurchases,
#: IsReturning, Country.
FEATURES = {
    "11": (18, 2, 25.30, 10, 2, 7, 4, 17, 12.65, 5.0, 1, "France"),
    "12": (1, 1, 40.00, 1, 1, 2, 7, 23, 40.00, 1.0, 0, "Spain"),
    "13": (0, 2, 40.00, 21, 1, 4, 1, 0, 20.00, 10.5, 1, "Spain"),
    "16": (16, 1, 0.00, 1, 1, 1, 6, 10, 0.00, 1.0, 0, "France"),
}


def raw_lines(spark):
    return spark.createDataFrame(RAW_ROWS, RAW_LINE_SCHEMA)


def clean_lines(spark, rows):
    """Cleaned lines from (invoice, product, customer, date text, amount); the other columns are filled in."""
    values = [(i, s, "", 1, f"{day} 10:00:00", amount, c, "France") for i, s, c, day, amount in rows]
    raw = spark.createDataFrame(values, "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                "InvoiceDate string, UnitPrice double, CustomerID string, Country string")
    typed = {f.name: F.col(f.name).cast(f.dataType) for f in CLEAN_LINE_SCHEMA.fields[:8]}
    return raw.withColumns(typed).withColumn("TotalAmount", F.col("UnitPrice").cast("decimal(28,2)")).withColumn(
        "MonthYear", F.date_format("InvoiceDate", "yyyy-MM"))
