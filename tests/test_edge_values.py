"""Values that are easy to lose on the way: odd CSV fields, spaces, huge prices, wrong schemas, missing scores."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmkit.operators import cleaning, features
from rfmkit.schema import LINE_COLUMNS, RAW_LINE_SCHEMA
from rfmkit.sources import csv_lines, tables

LONG = "x" * 1_000_000


@pytest.mark.parametrize("line, expected", [
    (f'1,A,"{LONG}",3,d,2.5,7,France', ("1", "A", LONG, 3, "d", 2.5, "7", "France")),
    ('"1","A","a ""b"", c","3","d","2.5","7","France"', ("1", "A", 'a "b", c', 3, "d", 2.5, "7", "France")),
    (",A,,3,d,2.5,,", (None, "A", None, 3, "d", 2.5, None, None)),
    ('1,A,"",3,d,NaN,7," France "', ("1", "A", None, 3, "d", "NaN", "7", " France ")),
    ('1,A,6" PLATE,3,d,2.5,7,France', ("1", "A", '6" PLATE', 3, "d", 2.5, "7", "France")),
    ('1,A,"open,3,d,2.5,7,France', "unclosed_quote"),
    ("1,A,b,3,d,2.5,7", "field_count"),
    ("1,A,b,3.5,d,2.5,7,France", "bad_quantity"),
])
def test_csv_fields(spark, line, expected):
    text = spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string")
    parsed = csv_lines.parse_csv_lines(text)
    if isinstance(expected, str):
        assert [r.reason for r in parsed.quarantine.collect()] == [expected]
    else:
        row = tuple(parsed.lines.select(*LINE_COLUMNS).first())
        assert tuple("NaN" if v != v else v for v in row) == expected


def test_csv_folder_keeps_line_numbers(spark, tmp_path):
    rows = [csv_lines.HEADER] + [f"{k},A,b,1,d,2.5,7,France" for k in range(500)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("﻿" + "\n".join(rows) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        text = csv_lines.read_csv_files(spark, str(tmp_path))
        got = text.groupBy("file_name").agg(F.min("line_no"), F.max("line_no"), F.count_distinct("line_no")).collect()
        assert [tuple(r)[1:] for r in got] == [(1, 501, 501)] * 2
        parsed = csv_lines.parse_csv_lines(text)
        assert parsed.quarantine.count() == 0
        assert parsed.lines.where("InvoiceNo <> line_no - 2").count() == 0 and parsed.lines.count() == 1000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_many_copies_are_quarantined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPY_BLOCK", 3)
    raw = spark.createDataFrame([("1", "A", "b", 1, "1/2/22 8:00", 2.5, "7", "France")] * 8, RAW_LINE_SCHEMA)
    assert [r.reason for r in cleaning.quarantine_lines(cleaning.line_census(raw)).collect()] == ["duplicate"] * 7


def test_a_file_with_wrong_columns_stops_the_reader(spark, tmp_path):
    bad = spark.createDataFrame([("1", "A", "b", "x", "d", 2.5, "7")], "InvoiceNo string, StockCode string, Description string, "
                                "Quantity string, InvoiceDate string, UnitPrice double, CustomerID string")
    bad.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(ValueError, match="Quantity.*Country"):
        tables.read_invoice_lines(spark, str(tmp_path))


def test_the_snapshot_date_can_be_chosen(spark):
    raw = spark.createDataFrame([("1", "A", "b", 1, "1/2/22 8:00", 2.5, "7", "France")], RAW_LINE_SCHEMA)
    table = features.customer_features(cleaning.clean_invoice_lines(raw), as_of=F.lit("2022-01-12").cast("date"))
    assert table.first().Recency == 10
