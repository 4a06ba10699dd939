"""Reference SQL (DuckDB dialect) for the queries on customers over time and on what they buy."""

from rfmkit.plans.cleaning_sql import CLEAN_LINES_CTE
from rfmkit.plans.features_sql import FEATURES_CTE

BOUGHT_TOGETHER_SQL = f"""WITH {CLEAN_LINES_CTE},
basket AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean),
total AS (SELECT StockCode, count(*) AS invoices FROM basket GROUP BY ALL),
pair AS (
  SELECT a.StockCode, b.StockCode AS partner, count(*) AS invoices_together
  FROM basket a JOIN basket b USING (InvoiceNo) WHERE a.StockCode <> b.StockCode GROUP BY ALL
)
SELECT StockCode, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY invoices_together DESC, partner) AS INTEGER) AS rank,
       partner, invoices_together, invoices, invoices_together / invoices AS share
FROM pair JOIN total USING (StockCode) QUALIFY rank <= 10"""

RFM_SCORES_SQL = f"""WITH {FEATURES_CTE},
score AS (
  SELECT CustomerID, Recency, Frequency, Monetary,
         CAST(1 + 5 * (rank() OVER (ORDER BY Recency DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY Frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY Monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
  FROM feat
)
SELECT *, concat(r_score, f_score, m_score) AS rfm FROM score"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES_CTE},
first AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate)) AS start FROM clean GROUP BY ALL),
size AS (SELECT start, count(*) AS cohort_customers FROM first GROUP BY ALL),
grid AS (
  SELECT start, cohort_customers, unnest(generate_series(start, (SELECT date_trunc('month', max(InvoiceDate)) FROM clean), INTERVAL 1 MONTH)) AS month
  FROM size
),
sold AS (
  SELECT start, date_trunc('month', InvoiceDate) AS month, count(DISTINCT CustomerID) AS active, sum(TotalAmount) AS amount
  FROM clean JOIN first USING (CustomerID) GROUP BY ALL
)
SELECT strftime(start, '%Y-%m') AS cohort, CAST(date_diff('month', start, month) AS INTEGER) AS months_since, cohort_customers,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / cohort_customers AS retention, coalesce(amount, 0) AS revenue
FROM grid LEFT JOIN sold USING (start, month)"""

RECOMMEND_PRODUCTS_SQL = f"""WITH together AS ({BOUGHT_TOGETHER_SQL}),
{CLEAN_LINES_CTE},
bought AS (SELECT DISTINCT CustomerID, StockCode FROM clean),
vote AS (
  SELECT CustomerID, partner AS StockCode, count(*) AS votes, sum(invoices_together) AS invoices
  FROM bought JOIN together USING (StockCode) WHERE regexp_matches(partner, '^[0-9]') GROUP BY ALL
)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY votes DESC, invoices DESC, StockCode) AS INTEGER) AS rank, StockCode, votes
FROM vote ANTI JOIN bought USING (CustomerID, StockCode) QUALIFY rank <= 10"""
