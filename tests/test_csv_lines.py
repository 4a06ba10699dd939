import csv

import pandas as pd

from rfmkit.schema import LINE_COLUMNS
from rfmkit.sources.csv_lines import HEADER, parse_csv_lines
from rfmkit.sources.tables import read_csv_text
from tests.support import data_dir

# Made-up export lines for the test, with every kind of defect.
LINES = [
    ("a.csv", 1, "﻿" + HEADER + "\r"),
    ("a.csv", 2, '1,A,"MUG, ""RED""",2,1/4/22 9:00,2.5,123.0,France\r'),
    ("a.csv", 3, "2,B,,3,1/4/22 9:00,NaN,,France"),
    ("a.csv", 4, ""),
    ("a.csv", 5, '3,C,"unclosed,1,1/4/22,1,1,X'),
    ("a.csv", 6, "4,D,x,1,d,1,1"),
    ("a.csv", 7, "5,E,x,1.5,d,1,1,Y"),
    ("a.csv", 8, "6,F,x,1,d,abc,1,Y"),
    ("a.csv", 9, "7,G,x,1,d,1,1,Y,extra"),
    ("a.csv", 10, HEADER),
    ("a.csv", 11, "8,H, sp ,99999999999,d,1,1,Y"),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, "9,I, keep spaces ,-3,2023-01-01 10:00:00,-1e2,00123,Côte d'Ivoire"),
]


def test_made_up_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    parsed = parse_csv_lines(df)
    rows = {(r["file_name"], r["line_no"]): r for r in parsed.lines.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    assert rows[("a.csv", 2)]["Description"] == 'MUG, "RED"'
    assert rows[("a.csv", 2)]["CustomerID"] == "123.0"
    assert rows[("a.csv", 3)]["Description"] is None
    assert rows[("b.csv", 2)]["Description"] == " keep spaces "
    assert rows[("b.csv", 2)]["CustomerID"] == "00123"
    assert rows[("b.csv", 2)]["UnitPrice"] == -100.0
    reasons = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {5: "unclosed_quote", 6: "field_count", 7: "bad_quantity", 8: "bad_price",
                       9: "field_count", 11: "bad_quantity"}
    counts = {r["file_name"]: (r["lines_read"], r["lines_skipped"], r["lines_quarantined"], r["rows"])
              for r in parsed.file_counts.collect()}
    assert counts == {"a.csv": (11, 3, 6, 2), "b.csv": (2, 1, 0, 1)}


def _python_parse(line: str, line_no: int):
    """Brute-force reference parse of one line with the csv module."""
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "" or line == HEADER:
        return "skipped"
    if line.count('"') % 2:
        return "malformed"
    fields = next(csv.reader([line], strict=True))
    if len(fields) != 8:
        return "malformed"
    qty, price = fields[3], fields[5]
    if qty and not (qty.lstrip("+-").isdigit() and -(2**31) <= int(qty) < 2**31):
        return "malformed"
    if price and price != "NaN":
        try:
            float(price)
        except ValueError:
            return "malformed"
    return tuple(None if f == "" else f for f in fields)


def test_matches_python_csv_module(spark):
    folder = data_dir("sf0.001")
    text = read_csv_text(spark, folder)
    expected = {}
    for r in text.collect():
        got = _python_parse(r["line"], r["line_no"])
        if isinstance(got, tuple):
            expected[(r["file_name"], r["line_no"])] = got
    parsed = parse_csv_lines(text).lines.collect()
    actual = {
        (r["file_name"], r["line_no"]): tuple(
            None if r[c] is None else (str(r[c]) if c not in ("Quantity", "UnitPrice") else r[c])
            for c in LINE_COLUMNS
        )
        for r in parsed
    }
    assert set(actual) == set(expected)
    for key, values in expected.items():
        got = actual[key]
        assert got[3] == (None if values[3] is None else int(values[3]))
        if values[5] is None:
            assert got[5] is None
        elif values[5] == "NaN":
            assert pd.isna(got[5])
        else:
            assert got[5] == float(values[5])
        assert [got[i] for i in (0, 1, 2, 4, 6, 7)] == [values[i] for i in (0, 1, 2, 4, 6, 7)]
