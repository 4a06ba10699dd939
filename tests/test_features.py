import pytest

from rfmkit.operators import cleaning as clean_ops
from rfmkit.operators import features as ops
from rfmkit.plans import features as jobs
from rfmkit.plans import features_sql as sql
from tests.fixtures import FEATURES, raw_lines
from tests.support import assert_same_rows, data_dir


def test_hand_rows_features(spark):
    clean = clean_ops.clean_invoice_lines(raw_lines(spark))
    rows = {r["CustomerID"]: r for r in ops.customer_features(clean).collect()}
    assert set(rows) == set(FEATURES)
    for cid, expected in FEATURES.items():
        r = rows[cid]
        got = (
            r["Recency"], r["Frequency"], round(r["Monetary"], 2), r["Tenure"], r["ProductDiversity"],
            r["TotalQuantity"], r["LastPurchaseDayOfWeek"], r["LastPurchaseHour"],
            round(r["AvgOrderValue"], 2), r["AvgDaysBetweenPurchases"], r["IsReturning"], r["Country"],
        )
        assert got == expected, cid


def test_all_countries_policy_repeats_customer(spark):
    clean = clean_ops.clean_invoice_lines(raw_lines(spark))
    rows = ops.customer_features_all_countries(clean).filter("CustomerID = '13'").collect()
    assert sorted(r["Country"] for r in rows) == ["Italy", "Spain"]
    assert {r["Monetary"] for r in rows} == {40.0}


def test_features_ignore_partitioning(spark):
    clean = clean_ops.clean_invoice_lines(raw_lines(spark))
    a = ops.customer_features(clean)
    b = ops.customer_features(clean.repartition(7).sortWithinPartitions("StockCode"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monetary_sums_to_cleaned_total(spark):
    folder = data_dir("sf0.001")
    from rfmkit.plans.cleaning import cleaned_lines
    from pyspark.sql import functions as F

    clean = cleaned_lines(spark, folder)
    total = clean.agg(F.sum("TotalAmount")).first()[0]
    features = ops.customer_features(clean)
    assert abs(features.agg(F.sum("Monetary")).first()[0] - float(total)) < 1e-6
    assert features.count() == features.select("CustomerID").distinct().count()
    assert features.filter("Recency < 0 OR Tenure < 1 OR Frequency < 1").count() == 0


FEATURE_QUERIES = [
    "customer_aggregates", "snapshot_date", "recency", "tenure", "last_purchase_time", "log_features",
    "purchase_ratios", "returning_flag", "customer_countries", "country_counts", "attach_country_latest",
    "attach_country_all", "top_countries", "group_rare_countries", "customer_features",
    "customer_features_all_countries",
]


@pytest.mark.parametrize("name", FEATURE_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_queries_match_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(sql, name.upper() + "_SQL"), folder)
