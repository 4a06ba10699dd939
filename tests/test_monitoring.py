"""Features over time, segments over refits, and what customers buy together."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from rfmkit.operators import baskets, history, scores
from rfmkit.operators import features as feature_ops
from rfmkit.operators.renumbering import best_matching
from rfmkit.plans.cleaning import cleaned_lines
from tests.fixtures import clean_lines


@pytest.fixture(scope="module")
def small_lines(spark, small_dir):
    return feature_ops.materialized(cleaned_lines(spark, small_dir))


def test_every_month_equals_features_of_the_lines_until_then(small_lines):
    monthly = history.feature_history(small_lines)
    dates = [r[0] for r in monthly.select("AsOfDate").distinct().orderBy("AsOfDate").collect()]
    assert len(dates) == 24
    key = lambda r: r["CustomerID"]
    for date in [dates[0], dates[9], dates[-1]]:
        until = small_lines.where(F.to_date("InvoiceDate") <= F.lit(date))
        wanted = feature_ops.customer_features(until, as_of=F.lit(date)).withColumn("AsOfDate", F.lit(date)).select(*monthly.columns)
        assert sorted(monthly.where(F.col("AsOfDate") == date).collect(), key=key) == sorted(wanted.collect(), key=key)


def test_history_of_months_without_purchases(spark):
    lines = clean_lines(spark, [("1", "A", "7", "2022-01-31", 2.0), ("2", "A", "7", "2022-04-01", 3.0), ("3", "B", "8", "2022-02-10", 1.0)])
    rows = history.feature_history(lines).select("AsOfDate", "CustomerID", "Recency", "Frequency", "Monetary", "ProductDiversity").collect()
    assert sorted(tuple(r) for r in rows) == [
        (dt.date(2022, 1, 31), "7", 0, 1, 2.0, 1), (dt.date(2022, 2, 28), "7", 28, 1, 2.0, 1), (dt.date(2022, 2, 28), "8", 18, 1, 1.0, 1),
        (dt.date(2022, 3, 31), "7", 59, 1, 2.0, 1), (dt.date(2022, 3, 31), "8", 49, 1, 1.0, 1),
        (dt.date(2022, 4, 30), "7", 29, 2, 5.0, 1), (dt.date(2022, 4, 30), "8", 79, 1, 1.0, 1),
    ]


@pytest.mark.parametrize("large", [2, 12, 1000])
def test_bought_together_on_large_invoices(spark, large):
    """Wherever the limit lies between ordinary and large invoices, the counts are those of all pairs."""
    random.seed(5)
    codes = [f"{k}{suffix}" for k in range(12) for suffix in ("a", "A")]
    invoices = {f"i{k}": random.sample(codes, random.choice([1, 2, 3, 5, 15, 20])) for k in range(25)} | {"all": codes, "more": codes[:18]}
    lines = clean_lines(spark, [(i, s, "7", "2022-01-05", 1.0) for i, items in invoices.items() for s in [*items, items[0]]])
    together, single = Counter(), Counter(s for items in invoices.values() for s in items)
    for items in invoices.values():
        for a, b in combinations(items, 2):
            together[a, b] += 1
            together[b, a] += 1
    wanted = []
    for code in codes:
        best = sorted((-n, b) for (a, b), n in together.items() if a == code)[:4]
        wanted += [(code, rank, b, -n, single[code], -n / single[code]) for rank, (n, b) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in baskets.bought_together(lines, 4, large).collect()) == sorted(wanted)


def test_groups_of_products_have_short_names(spark, monkeypatch):
    """Pairs of groups hold names of products, which take less room than digests."""
    named, count = set(), baskets.pair_counts

    def noted(groups):
        named.update(r["StockCode"] for r in groups.select("StockCode").distinct().collect())
        return count(groups)

    monkeypatch.setattr(baskets, "pair_counts", noted)
    codes = ["10", "11", "12", "13"]
    lines = clean_lines(spark, [(i, s, "7", "2022-01-05", 1.0) for i, items in {"all": codes, "most": codes[:3]}.items() for s in items])
    assert baskets.bought_together(lines, 4, 2).count() == 12
    assert named == {"10", "13"}


def test_favourite_products(spark):
    """Case counts, ties go to the first code, and equal leads are equal although their shares are rounded."""
    customers = spark.createDataFrame([(str(k), int(k > 3)) for k in range(1, 10)], "CustomerID string, prediction int")
    # Leads of segment 0: 2/3 - 5/9 = 1/9 for E and 1/3 - 2/9 = 1/9 for A, which doubles tell apart.
    assert 2 / 3 - 5 / 9 != 1 / 3 - 2 / 9
    bought = [("E", (1, 2, 5, 6, 7)), ("A", (3, 4)), ("a", (1, 2)), ("D", range(1, 10))]
    lines = clean_lines(spark, [(f"{s}{c}{again}", s, str(c), "2022-01-05", 1.0) for s, who in bought for c in who for again in (1, 2)])
    found = [r for r in baskets.segment_products(customers, lines).orderBy("rank").collect() if r.prediction == 0]
    assert [(r.StockCode, r.buyers) for r in found] == [("a", 2), ("A", 1), ("E", 2), ("D", 3)]


def test_equal_values_get_equal_scores(spark):
    rows = [(str(k), k % 3, 1 + k // 70, float(k % 7)) for k in range(100)]
    found = scores.rfm_scores(spark.createDataFrame(rows, "CustomerID string, Recency int, Frequency long, Monetary double")).collect()
    for row in found:
        worse = [sum(r.Recency > row.Recency for r in found), sum(r.Frequency < row.Frequency for r in found), sum(r.Monetary < row.Monetary for r in found)]
        assert [row.r_score, row.f_score, row.m_score] == [1 + 5 * w // 100 for w in worse]
        assert row.rfm == f"{row.r_score}{row.f_score}{row.m_score}"


def test_cohort_revenue_adds_up(small_lines):
    table = scores.cohort_retention(small_lines)
    assert table.agg(F.sum("revenue")).first()[0] == small_lines.agg(F.sum("TotalAmount")).first()[0]
    assert table.where("months_since = 0 AND retention <> 1").count() == 0
    assert table.where("months_since = 0").agg(F.sum("cohort_customers")).first()[0] == small_lines.select("CustomerID").distinct().count()


def test_no_renumbering_keeps_more_customers():
    random.seed(6)
    for k in (1, 2, 4, 6):
        for _ in range(20):
            common = [[random.randrange(9) for _ in range(k)] for _ in range(k)]
            total = lambda numbers: sum(row[n] for row, n in zip(common, numbers))
            assert total(best_matching(common)) == max(map(total, permutations(range(k))))
