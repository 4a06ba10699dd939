"""Reference SQL (DuckDB dialect) for the incremental queries.

After the last batch the targets equal the batch rules applied to every raw
line of the batch file and the feed together.
"""

import re

from rfmkit.plans.cleaning_sql import CLEAN_LINES_CTE, LINE_COLUMNS_SQL
from rfmkit.plans.features_sql import features_cte

ALL_LINES_SQL = (
    f"(SELECT {LINE_COLUMNS_SQL} FROM invoice_lines UNION ALL SELECT {LINE_COLUMNS_SQL} FROM line_feed)"
)

MERGE_CLEAN_LINES_SQL = (
    "WITH " + re.sub(r"\binvoice_lines\b", ALL_LINES_SQL, CLEAN_LINES_CTE) + " SELECT * FROM clean"
)

UPSERT_CUSTOMER_FEATURES_SQL = f"""WITH {features_cte(ALL_LINES_SQL)}
SELECT CustomerID, Recency, Frequency, Monetary, Tenure, ProductDiversity, TotalQuantity,
       AvgOrderValue, IsReturning, Country, CountryGroup
FROM feat"""
