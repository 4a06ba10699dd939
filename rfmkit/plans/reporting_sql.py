"""Reference SQL (DuckDB dialect) for the revenue and coverage queries."""

from rfmkit.plans.cleaning_sql import COMPLETE_SQL, CLEAN_LINES_CTE, LINE_COLUMNS_SQL, POSITIVE_SQL
from rfmkit.plans.features_sql import FEATURES_CTE

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT MonthYear, Country, CAST(sum(TotalAmount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM clean GROUP BY MonthYear, Country"""

COUNTRY_GROUP_REPORT_SQL = f"""WITH {FEATURES_CTE}
SELECT CountryGroup, count(*) AS customers, sum(Monetary) AS Monetary,
       count(*) / (SELECT count(*) FROM feat) AS share
FROM feat GROUP BY CountryGroup"""

RETURNS_EXCLUDED_REPORT_SQL = f"""
WITH distinct_lines AS (
  SELECT DISTINCT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE {COMPLETE_SQL}
)
SELECT CustomerID, count(*) AS dropped_lines,
       CAST(sum(round(CAST(Quantity AS DECIMAL(10,0)) * TRY_CAST(UnitPrice AS DECIMAL(18,4)), 2)) AS DECIMAL(38,2)) AS dropped_amount,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS return_invoices
FROM distinct_lines
WHERE NOT ({POSITIVE_SQL})
GROUP BY CustomerID"""

APPROX_TOP_STOCK_CODES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS approx_units
FROM clean GROUP BY StockCode ORDER BY approx_units DESC, StockCode LIMIT 20"""
