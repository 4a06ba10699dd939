import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmkit.functions import invoice_month, line_amount, normalize_description, parse_invoice_date


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_parse_invoice_date_rules(spark, ansi):
    texts = [
        ("1/4/22 11:35", dt.datetime(2022, 1, 4, 11, 35)),
        ("12/31/99 23:59", dt.datetime(2099, 12, 31, 23, 59)),
        ("01/04/22 07:05", dt.datetime(2022, 1, 4, 7, 5)),
        ("1/4/2022 11:35", None),
        ("2022-01-04 11:35:00", None),
        ("2/30/22 1:00", None),
        ("13/1/22 10:00", None),
        ("1/4/22 24:00", None),
        ("1/4/22 11:60", None),
        (" 1/4/22 11:35", None),
        ("1/4/22 11:35\n", None),
        ("1/4/22 9:5", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "d string")
    got = df.select(parse_invoice_date(F.col("d")).alias("p")).collect()
    assert [r["p"] for r in got] == [e for _, e in texts]
    assert dict(df.select(parse_invoice_date(F.col("d")).alias("p")).dtypes)["p"] == "timestamp_ntz"


def test_invoice_month(spark):
    df = spark.createDataFrame([("11/5/23 8:00",)], "d string")
    assert df.select(invoice_month(parse_invoice_date(F.col("d")))).first()[0] == "2023-11"


def test_line_amount_is_exact_and_half_up(spark, ansi):
    rows = [(3, 2.55), (1, 0.001), (1, 0.005), (-1, 0.005), (2, 0.00105), (7, float("nan")), (1, None)]
    df = spark.createDataFrame(rows, "q int, p double")
    got = [r[0] for r in df.select(line_amount(F.col("q"), F.col("p"))).collect()]
    assert got == [Decimal("7.65"), Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), None, None]


def test_normalize_description(spark):
    rows = [" Red MUG! ", "Café & Tea", "CAFÉ", "a  b", "!!", "  x y  "]
    df = spark.createDataFrame([(r,) for r in rows], "d string")
    got = [r[0] for r in df.select(normalize_description(F.col("d"))).collect()]
    assert got == ["red mug", "caf  tea", "caf", "a  b", "", "x y"]
    assert all(set(g) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ") for g in got)
