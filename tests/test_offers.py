"""Returns traced to purchases, recommendations and the prediction of repurchase.  All hand-made lines are made up."""

import random
from collections import Counter, defaultdict

import pytest

from rfmkit.operators import baskets, repurchase, returns
from rfmkit.operators.cleaning import clean_invoice_lines
from rfmkit.operators.features import materialized
from rfmkit.plans.cleaning import cleaned_lines
from rfmkit.schema import RAW_LINE_SCHEMA
from tests.fixtures import clean_lines
from tests.support import data_dir


def unit_by_unit(lines):
    """Matches returns by giving back one unit at a time."""
    moved = defaultdict(lambda: [0, 0])
    for invoice, code, quantity, day, customer in lines:
        entry = moved[customer, code, invoice, quantity < 0]
        entry[0], entry[1] = entry[0] + abs(quantity), max(entry[1], day)
    left = {key: units for key, (units, _) in moved.items() if not key[3]}
    rows = []
    for (customer, code, invoice, _), (units, day) in sorted(((k, v) for k, v in moved.items() if k[3]), key=lambda m: (m[1][1], m[0][2])):
        taken = Counter()
        for _ in range(units):
            open_ = [(moved[k][1], k[2], k) for k in left if k[:2] == (customer, code) and left[k] and moved[k][1] <= day]
            source = max(open_)[2] if open_ else None
            if source:
                left[source] -= 1
            taken[source] += 1
        for part, (source, n) in enumerate(taken.items(), 1):
            rows.append((customer, code, invoice, part, source and source[2], n, day - moved[source][1] if source else None))
    return rows


@pytest.mark.parametrize("batch", [3, 10000])
def test_returns_equal_a_match_unit_by_unit(spark, batch):
    """Ties in time, split lines, codes that differ in case, and histories longer than an Arrow batch."""
    random.seed(batch)
    lines = []
    for k in range(240):
        back = random.random() < 0.45
        lines.append((f"{'C' * back}{random.randrange(60)}", random.choice("aAb"), (-1 if back else 1) * random.randint(1, 6), random.randint(1, 28), random.choice("78")))
    lines = list({(i, s, q, d, c): (i, s, q, d, c) for i, s, q, d, c in lines}.values())
    raw = spark.createDataFrame([(i, s, "x", q, f"2/{d}/22 9:00", 1.5, c, "France") for i, s, q, d, c in lines], RAW_LINE_SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = returns.match_returns(clean_invoice_lines(raw), returns.return_lines(raw)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, unit_by_unit(lines)))


def test_which_lines_are_returns(spark):
    """A free return counts; repeated lines count once; other negative lines and broken ones don't count."""
    good = ("C1", "A", "x", -2, "2/3/22 9:00", 0.0, "7", "France")
    others = [("1", *good[1:]), ("C2", "A", "x", 2, *good[4:]), ("C3", "A", None, *good[3:]), ("C4", "A", "x", -1, "2022-02-03", 1.0, "7", "France"),
              ("C5", "A", "x", -1, "2/3/22 9:00", float("nan"), "7", "France"), ("C6", "A", "x", -1, "2/3/22 9:00", 1e14, "7", "France")]
    raw = spark.createDataFrame([good, good, *others], RAW_LINE_SCHEMA)
    assert [r.InvoiceNo for r in returns.return_lines(raw).collect()] == ["C1"]
    nothing = clean_invoice_lines(raw.limit(0))
    assert [tuple(r) for r in returns.match_returns(nothing, returns.return_lines(raw)).collect()] == [("7", "A", "C1", 1, None, 2, None)]
    assert returns.match_returns(nothing, returns.return_lines(raw.limit(0))).count() == 0


def test_recommendations_of_a_small_shop(spark):
    """POST votes but isn't recommended; more votes beat more invoices; nobody is offered what they have."""
    baskets_of = {"i1": ["1", "2", "POST"], "i2": ["1", "2"], "i3": ["2", "3", "POST"], "i4": ["4"]}
    buyer = {"i1": "7", "i2": "7", "i3": "8", "i4": "9"}
    lines = clean_lines(spark, [(i, s, buyer[i], "2022-01-05", 1.0) for i, items in baskets_of.items() for s in items])
    found = baskets.recommend_products(lines, baskets.bought_together(lines))
    assert sorted(tuple(r) for r in found.collect()) == [("7", 1, "3", 2), ("8", 1, "1", 2)]


@pytest.fixture(scope="module")
def lines(spark):
    return materialized(cleaned_lines(spark, data_dir("sf0.01")))
