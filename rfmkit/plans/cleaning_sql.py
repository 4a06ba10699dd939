"""Reference SQL (DuckDB dialect) for the cleaning queries.

Each constant states in plain SQL what the query of the same name returns,
over views named after the raw tables (``invoice_lines``).  Tests run them in
DuckDB and compare with the Spark results.
"""

#: The eight raw columns.
LINE_COLUMNS_SQL = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

#: Month/day/two-digit-year hour:minute, the whole text.
DATE_PATTERN_SQL = r"'^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$'"


def _date_part(col: str, group: int) -> str:
    return f"TRY_CAST(regexp_extract({col}, {DATE_PATTERN_SQL}, {group}) AS INTEGER)"


def parsed_date_sql(col: str) -> str:
    """SQL timestamp for ``M/d/yy H:mm`` text in ``col``, else null."""
    return (
        f"CASE WHEN regexp_matches(coalesce({col}, ''), {DATE_PATTERN_SQL}) "
        f"AND {_date_part(col, 4)} <= 23 AND {_date_part(col, 5)} <= 59 "
        f"THEN try(make_timestamp(2000 + {_date_part(col, 3)}, {_date_part(col, 1)}, "
        f"{_date_part(col, 2)}, {_date_part(col, 4)}, {_date_part(col, 5)}, 0)) END"
    )


COMPLETE_SQL = (
    "InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL "
    "AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL "
    "AND NOT isnan(UnitPrice) AND CustomerID IS NOT NULL AND Country IS NOT NULL"
)
POSITIVE_SQL = "Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)"

#: CTE ``clean``: the cleaned lines of invoice_lines.
CLEAN_LINES_CTE = f"""
distinct_lines AS (
  SELECT DISTINCT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE {COMPLETE_SQL}
),
clean AS (
  SELECT InvoiceNo, StockCode,
         regexp_replace(lower(trim(Description, ' ')), '[^a-z0-9 ]', '', 'g') AS Description,
         Quantity,
         {parsed_date_sql('InvoiceDate')} AS InvoiceDate,
         TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice,
         CustomerID, Country,
         CAST(round(CAST(Quantity AS DECIMAL(10,0)) * TRY_CAST(UnitPrice AS DECIMAL(18,4)), 2) AS DECIMAL(28,2)) AS TotalAmount,
         strftime({parsed_date_sql('InvoiceDate')}, '%Y-%m') AS MonthYear
  FROM distinct_lines
  WHERE {POSITIVE_SQL} AND {parsed_date_sql('InvoiceDate')} IS NOT NULL
)"""

CLEAN_INVOICE_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count,
       ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'] AS columns
FROM invoice_lines"""

MISSING_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo,
       count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
       count(*) FILTER (WHERE Description IS NULL) AS Description,
       count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
       count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate,
       count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)) AS UnitPrice,
       count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID,
       count(*) FILTER (WHERE Country IS NULL) AS Country
FROM invoice_lines"""

DROP_INCOMPLETE_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE {COMPLETE_SQL}"

DROP_DUPLICATE_LINES_SQL = f"SELECT DISTINCT {LINE_COLUMNS_SQL} FROM invoice_lines"

KEEP_POSITIVE_SALES_SQL = (
    f"SELECT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE coalesce({POSITIVE_SQL}, false)"
)

CAST_TRANSACTIONS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice, CustomerID, Country
FROM invoice_lines"""

PARSE_INVOICE_DATE_SQL = f"""
SELECT InvoiceDate, {parsed_date_sql('InvoiceDate')} AS ParsedDate
FROM (SELECT DISTINCT InvoiceDate FROM invoice_lines)"""

INVOICE_MONTH_SQL = f"""
SELECT InvoiceDate, strftime({parsed_date_sql('InvoiceDate')}, '%Y-%m') AS MonthYear
FROM (SELECT DISTINCT InvoiceDate FROM invoice_lines)
WHERE {parsed_date_sql('InvoiceDate')} IS NOT NULL"""

LINE_AMOUNT_SQL = f"""
SELECT {LINE_COLUMNS_SQL},
       CAST(round(CAST(Quantity AS DECIMAL(10,0)) * TRY_CAST(UnitPrice AS DECIMAL(18,4)), 2) AS DECIMAL(28,2)) AS TotalAmount
FROM invoice_lines
WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)"""

NORMALIZE_DESCRIPTION_SQL = """
SELECT Description, regexp_replace(lower(trim(Description, ' ')), '[^a-z0-9 ]', '', 'g') AS NormalizedDescription
FROM (SELECT DISTINCT Description FROM invoice_lines WHERE Description IS NOT NULL)"""

PREVIEW_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT * FROM clean
ORDER BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalAmount, MonthYear
LIMIT 10"""

#: Every dropped line with the first rule it fails.
QUARANTINE_BAD_LINES_SQL = f"""
WITH numbered AS (
  SELECT {LINE_COLUMNS_SQL},
         ({COMPLETE_SQL}) AS complete,
         row_number() OVER (PARTITION BY {LINE_COLUMNS_SQL}) AS copy_no
  FROM invoice_lines
)
SELECT {LINE_COLUMNS_SQL},
       CASE WHEN NOT complete THEN 'missing'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN NOT ({POSITIVE_SQL}) THEN 'not_positive'
            ELSE 'bad_date' END AS reason
FROM numbered
WHERE NOT complete OR copy_no > 1 OR NOT ({POSITIVE_SQL})
   OR {parsed_date_sql('InvoiceDate')} IS NULL"""

CLEANING_FUNNEL_SQL = f"""
WITH complete_lines AS (SELECT * FROM invoice_lines WHERE {COMPLETE_SQL}),
distinct_lines AS (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM complete_lines),
positive AS (SELECT * FROM distinct_lines WHERE {POSITIVE_SQL}),
valid AS (SELECT * FROM positive WHERE {parsed_date_sql('InvoiceDate')} IS NOT NULL)
SELECT 'raw' AS step, 1 AS step_order, (SELECT count(*) FROM invoice_lines) AS rows
UNION ALL SELECT 'complete', 2, (SELECT count(*) FROM complete_lines)
UNION ALL SELECT 'distinct', 3, (SELECT count(*) FROM distinct_lines)
UNION ALL SELECT 'positive', 4, (SELECT count(*) FROM positive)
UNION ALL SELECT 'valid_date', 5, (SELECT count(*) FROM valid)"""

VALIDATE_LINE_SCHEMA_SQL = """
SELECT column_name, true AS present, found_type, true AS ok
FROM (VALUES ('InvoiceNo', 'string'), ('StockCode', 'string'), ('Description', 'string'),
             ('Quantity', 'int'), ('InvoiceDate', 'string'), ('UnitPrice', 'double'),
             ('CustomerID', 'string'), ('Country', 'string')) AS t(column_name, found_type)"""
