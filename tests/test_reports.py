import pandas as pd
import pytest

from rfmkit.operators import approx, drift
from rfmkit.schema import EXPORT_SCHEMA

# A made-up segment export for the test.
EXPORT = [
    ("c01", 10, 5, 1234.5, "France", 0),
    ("c02", 20, 3, 99.994, "France", 0),
    ("c03", 300, 1, 10.0, "Other", 1),
    ("c04", 400, 1, -5.125, "Spain", 1),
    ("c05", 35, 12, 12000.0, "Spain", 2),
    ("c00", 15, 2, 55.0, "Other", 0),
]


@pytest.fixture()
def export(spark):
    return spark.createDataFrame(EXPORT, EXPORT_SCHEMA)


def test_quantiles_are_actual_values(export):
    rows = {r["prediction"]: r for r in approx.approx_segment_quantiles(export).collect()}
    assert rows[0]["Recency_p50"] in {10, 20, 15}
    assert rows[2]["Monetary_p90"] == 12000.0


def test_stratified_sample_is_reproducible(spark):
    rows = [(f"id{i}", "A" if i % 3 else "B") for i in range(5000)]
    df = spark.createDataFrame(rows, "CustomerID string, CountryGroup string")
    a = approx.stratified_sample(df, 0.1, 42)
    b = approx.stratified_sample(df.repartition(9), 0.1, 42)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    for group, n in [("A", 3333), ("B", 1667)]:
        kept = a.filter(f"CountryGroup = '{group}'").count()
        assert abs(kept - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1


def test_drift_counts(spark):
    before = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1)], "CustomerID string, prediction int")
    after = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 2)], "CustomerID string, prediction int")
    got = {r["prediction"]: tuple(r)[1:] for r in drift.segment_drift(before, after).collect()}
    assert got == {0: (1, 0, 0), 1: (2, 3, 1), 2: (0, 1, 0)}
