"""Reference SQL (DuckDB dialect) for the customer feature queries.

Built on the ``clean`` CTE of :mod:`rfmkit.plans.cleaning_sql`.  DuckDB
numbers Sunday 0, so day of week adds 1; sums are cast back from HUGEINT.
"""

import re

from rfmkit.plans.cleaning_sql import CLEAN_LINES_CTE

#: CTEs ``agg`` (per customer), ``snap`` and ``feat`` (the full feature table).
FEATURES_CTE = f"""{CLEAN_LINES_CTE},
agg AS (
  SELECT CustomerID,
         min(InvoiceDate) AS FirstPurchaseDate,
         max(InvoiceDate) AS LastPurchaseDate,
         count(DISTINCT InvoiceNo) AS Frequency,
         CAST(sum(TotalAmount) AS DOUBLE) AS Monetary,
         count(DISTINCT StockCode) AS ProductDiversity,
         CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
         coalesce(max((InvoiceDate, Country))[2], 'Unknown') AS Country
  FROM clean GROUP BY CustomerID
),
snap AS (SELECT max(LastPurchaseDate) AS SnapshotDate FROM agg),
base AS (
  SELECT agg.*,
         CAST(date_diff('day', CAST(LastPurchaseDate AS DATE), CAST(SnapshotDate AS DATE)) AS INTEGER) AS Recency,
         CAST(CASE WHEN date_diff('day', CAST(FirstPurchaseDate AS DATE), CAST(LastPurchaseDate AS DATE)) = 0 THEN 1
              ELSE date_diff('day', CAST(FirstPurchaseDate AS DATE), CAST(LastPurchaseDate AS DATE)) END AS INTEGER) AS Tenure,
         CAST(dayofweek(LastPurchaseDate) + 1 AS INTEGER) AS LastPurchaseDayOfWeek,
         CAST(hour(LastPurchaseDate) AS INTEGER) AS LastPurchaseHour
  FROM agg, snap
),
counts AS (SELECT Country, count(*) AS customers FROM base GROUP BY Country),
top AS (SELECT Country FROM counts ORDER BY customers DESC, Country LIMIT 10),
feat AS (
  SELECT CustomerID, FirstPurchaseDate, LastPurchaseDate, Frequency, Monetary, ProductDiversity,
         TotalQuantity, Recency, Tenure, LastPurchaseDayOfWeek, LastPurchaseHour,
         ln(1 + Recency) AS log_Recency, ln(1 + Frequency) AS log_Frequency,
         ln(1 + Monetary) AS log_Monetary, ln(1 + Tenure) AS log_Tenure,
         ln(1 + ProductDiversity) AS log_ProductDiversity, ln(1 + TotalQuantity) AS log_TotalQuantity,
         Monetary / Frequency AS AvgOrderValue,
         Tenure / Frequency AS AvgDaysBetweenPurchases,
         CASE WHEN Frequency > 1 THEN 1 ELSE 0 END AS IsReturning,
         Country,
         CASE WHEN Country IN (SELECT Country FROM top) THEN Country ELSE 'Other' END AS CountryGroup
  FROM base
)"""

CUSTOMER_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM feat"

CUSTOMER_AGGREGATES_SQL = f"""WITH {FEATURES_CTE}
SELECT CustomerID, FirstPurchaseDate, LastPurchaseDate, Frequency, Monetary, ProductDiversity, TotalQuantity
FROM agg"""

SNAPSHOT_DATE_SQL = f"WITH {CLEAN_LINES_CTE} SELECT max(InvoiceDate) AS SnapshotDate FROM clean"

RECENCY_SQL = f"WITH {FEATURES_CTE} SELECT CustomerID, Recency FROM feat"
TENURE_SQL = f"WITH {FEATURES_CTE} SELECT CustomerID, Tenure FROM feat"
LAST_PURCHASE_TIME_SQL = (
    f"WITH {FEATURES_CTE} SELECT CustomerID, LastPurchaseDayOfWeek, LastPurchaseHour FROM feat"
)
LOG_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT CustomerID, log_Recency, log_Frequency, log_Monetary, log_Tenure, log_ProductDiversity, log_TotalQuantity
FROM feat"""
PURCHASE_RATIOS_SQL = (
    f"WITH {FEATURES_CTE} SELECT CustomerID, AvgOrderValue, AvgDaysBetweenPurchases FROM feat"
)
RETURNING_FLAG_SQL = f"WITH {FEATURES_CTE} SELECT CustomerID, IsReturning FROM feat"

CUSTOMER_COUNTRIES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT CustomerID, Country FROM clean"

ATTACH_COUNTRY_LATEST_SQL = f"WITH {FEATURES_CTE} SELECT CustomerID, Country FROM agg"

ATTACH_COUNTRY_ALL_SQL = f"""WITH {FEATURES_CTE},
pairs AS (SELECT DISTINCT CustomerID, Country FROM clean)
SELECT agg.CustomerID, coalesce(pairs.Country, 'Unknown') AS Country, Frequency, Monetary
FROM agg LEFT JOIN pairs ON agg.CustomerID = pairs.CustomerID"""

COUNTRY_COUNTS_SQL = f"WITH {FEATURES_CTE} SELECT Country, customers FROM counts"

TOP_COUNTRIES_SQL = f"""WITH {FEATURES_CTE}
SELECT Country, customers,
       CAST(row_number() OVER (ORDER BY customers DESC, Country) AS INTEGER) AS rank
FROM counts ORDER BY customers DESC, Country LIMIT 10"""

GROUP_RARE_COUNTRIES_SQL = f"WITH {FEATURES_CTE} SELECT CustomerID, Country, CountryGroup FROM feat"

CUSTOMER_FEATURES_ALL_COUNTRIES_SQL = f"""WITH {FEATURES_CTE},
pairs AS (SELECT DISTINCT CustomerID, Country FROM clean),
rows_all AS (
  SELECT f.CustomerID, coalesce(p.Country, 'Unknown') AS Country, f.Recency, f.Frequency, f.Monetary,
         f.Tenure, f.AvgOrderValue, f.IsReturning
  FROM feat f LEFT JOIN pairs p ON f.CustomerID = p.CustomerID
),
counts_all AS (SELECT Country, count(*) AS n FROM rows_all GROUP BY Country),
top_all AS (SELECT Country FROM counts_all ORDER BY n DESC, Country LIMIT 10)
SELECT CustomerID, Country,
       CASE WHEN Country IN (SELECT Country FROM top_all) THEN Country ELSE 'Other' END AS CountryGroup,
       Recency, Frequency, Monetary, Tenure, AvgOrderValue, IsReturning
FROM rows_all"""


_CTE_NAMES = r"\b(distinct_lines|clean|agg|snap|base|counts|top|feat)\b"


def features_cte(source: str = "invoice_lines", prefix: str = "") -> str:
    """:data:`FEATURES_CTE` over another line source, with prefixed CTE names.

    ``source`` is a table or a parenthesised query with the eight raw
    columns; ``prefix`` keeps two instances apart in one statement.
    """
    text = re.sub(_CTE_NAMES, lambda m: prefix + m.group(1), FEATURES_CTE)
    return re.sub(r"\binvoice_lines\b", source, text)
