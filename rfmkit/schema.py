"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

#: The eight columns of a raw invoice line, in file order.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

#: Raw invoice lines as exported by the till system.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

#: Feed messages: one invoice line per message.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *RAW_LINE_SCHEMA.fields,
    ]
)

#: Raw CSV export text, one row per physical line of a file.
CSV_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_TYPE = T.DecimalType(18, 4)
#: Prices from here on don't fit.
PRICE_LIMIT = 1e14
AMOUNT_TYPE = T.DecimalType(28, 2)

#: Cleaned sale lines, the input of segmentation.
CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", PRICE_TYPE),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("TotalAmount", AMOUNT_TYPE),
        T.StructField("MonthYear", T.StringType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_LINE_SCHEMA.fields]

#: Columns the feature job needs from the cleaned data set.
FEATURE_INPUT_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Quantity",
    "InvoiceDate",
    "TotalAmount",
    "CustomerID",
    "Country",
]

#: The six-column segment export.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Recency", T.IntegerType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", T.DoubleType()),
        T.StructField("CountryGroup", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)
EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]
