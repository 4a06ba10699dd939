"""Reference SQL (DuckDB dialect) for the feature preparation queries.

Labels are numbered by falling customer count, ties by label; the one-hot
block has one slot per label; every slot is divided by its sample standard
deviation (0 where that is 0), with no centring.
"""

from rfmkit.plans.features_sql import FEATURES_CTE

#: CTEs ``labels``, ``vec`` (unscaled vectors), ``flat`` and ``scaled`` (long form).
VECTORS_CTE = f"""{FEATURES_CTE},
labels AS (
  SELECT CountryGroup,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CountryGroup) - 1 AS DOUBLE) AS CountryGroupIndex
  FROM feat GROUP BY CountryGroup
),
nlab AS (SELECT count(*) AS L FROM labels),
vec AS (
  SELECT f.CustomerID, f.CountryGroup, l.CountryGroupIndex,
         list_transform(range(n.L), lambda i: CASE WHEN i = l.CountryGroupIndex THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS onehot,
         list_concat(
           [f.log_Recency, f.log_Frequency, f.log_Monetary, f.log_Tenure, f.log_ProductDiversity,
            f.log_TotalQuantity, f.AvgOrderValue, f.AvgDaysBetweenPurchases, CAST(f.IsReturning AS DOUBLE),
            CAST(f.LastPurchaseDayOfWeek AS DOUBLE), CAST(f.LastPurchaseHour AS DOUBLE)],
           list_transform(range(n.L), lambda i: CASE WHEN i = l.CountryGroupIndex THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         ) AS features
  FROM feat f JOIN labels l USING (CountryGroup), nlab n
),
flat AS (
  SELECT CustomerID, unnest(features) AS v, CAST(unnest(range(len(features))) AS INTEGER) AS slot FROM vec
),
sd AS (SELECT slot, stddev_samp(v) AS s FROM flat GROUP BY slot),
scaled AS (
  SELECT flat.CustomerID, flat.slot,
         CASE WHEN sd.s IS NULL OR sd.s = 0 THEN 0.0::DOUBLE ELSE flat.v / sd.s END AS value
  FROM flat JOIN sd USING (slot)
),
scaled_vec AS (SELECT CustomerID, list(value ORDER BY slot) AS scaled_features FROM scaled GROUP BY CustomerID)"""

INDEX_CATEGORY_SQL = f"WITH {VECTORS_CTE} SELECT CountryGroup, CountryGroupIndex FROM labels"

ONE_HOT_SQL = f"WITH {VECTORS_CTE} SELECT CustomerID, onehot AS CountryGroupVec FROM vec"

ASSEMBLE_FEATURES_SQL = f"WITH {VECTORS_CTE} SELECT CustomerID, features FROM vec"

SCALE_FEATURES_SQL = f"WITH {VECTORS_CTE} SELECT CustomerID, scaled_features FROM scaled_vec"

PREPARE_VECTORS_SQL = f"""WITH {VECTORS_CTE}
SELECT vec.CustomerID, CountryGroup, CountryGroupIndex, features, scaled_features
FROM vec JOIN scaled_vec USING (CustomerID)"""

FEATURE_VECTORS_FLAT_SQL = f"WITH {VECTORS_CTE} SELECT CustomerID, slot, value FROM scaled"


def silhouette_cte(ks: str = "(4)") -> str:
    """CTE ``scores(k, silhouette)``: mean silhouette of least(floor(Recency / 60), k - 1).

    Uses the per-cluster sums identity, so no pairwise join is needed.
    """
    return f"""{VECTORS_CTE},
ks AS (SELECT unnest([{ks[1:-1]}]) AS k),
lab AS (SELECT k, CustomerID, CAST(least(floor(Recency / 60), k - 1) AS INTEGER) AS c FROM feat, ks),
pts AS (SELECT lab.k, lab.c, scaled.CustomerID, scaled.slot, scaled.value FROM scaled JOIN lab USING (CustomerID)),
cl AS (SELECT k, c, count(DISTINCT CustomerID) AS n, sum(value * value) AS s FROM pts GROUP BY k, c),
cy AS (SELECT k, c, slot, sum(value) AS y FROM pts GROUP BY k, c, slot),
xx AS (SELECT k, CustomerID, c, sum(value * value) AS xx FROM pts GROUP BY k, CustomerID, c),
xy AS (
  SELECT p.k, p.CustomerID, cy.c AS other, sum(p.value * cy.y) AS xy
  FROM pts p JOIN cy ON p.k = cy.k AND p.slot = cy.slot GROUP BY p.k, p.CustomerID, cy.c
),
dist AS (
  SELECT xx.k, xx.CustomerID, xx.c, xy.other, cl.n,
         xx.xx + cl.s / cl.n - 2 * xy.xy / cl.n AS d
  FROM xx JOIN xy ON xx.k = xy.k AND xx.CustomerID = xy.CustomerID
          JOIN cl ON cl.k = xy.k AND cl.c = xy.other
),
per AS (
  SELECT k, CustomerID,
         max(CASE WHEN other = c THEN n END) AS own_n,
         max(CASE WHEN other = c AND n > 1 THEN d * n / (n - 1) END) AS a,
         min(CASE WHEN other <> c THEN d END) AS b
  FROM dist GROUP BY k, CustomerID
),
nclusters AS (SELECT k, count(*) AS m FROM cl GROUP BY k),
scores AS (
  SELECT per.k,
         CASE WHEN any_value(m) < 2 THEN NULL ELSE avg(
           CASE WHEN own_n <= 1 THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END
         ) END AS silhouette
  FROM per JOIN nclusters USING (k) GROUP BY per.k
)"""
