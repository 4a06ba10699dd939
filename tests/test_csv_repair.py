"""Repair of CSV exports.  All lines are made up."""

import pytest
from pyspark.sql import functions as F

from rfmkit.functions import parse_invoice_date
from rfmkit.plans.cleaning import repair_job
from rfmkit.plans.csv_import import CsvImport
from rfmkit.schema import LINE_COLUMNS
from rfmkit.sources.csv_lines import HEADER, parse_csv_lines, read_csv_files
from rfmkit.sources.csv_repair import repair_lines, repaired_date, repaired_id

DATES = {
    "2022-01-04 09:05:00": "1/4/22 9:05", "2009-12-31 23:59:59": "12/31/09 23:59", "1/4/2022 9:05": "1/4/22 9:05", "01/04/2022 00:05": "1/4/22 0:05",
    "2/29/2024 9:05": "2/29/24 9:05",
    **{same: same for same in ["1/4/22 9:05", "01/04/22 09:05", "2022-02-30 09:05:00", "2/29/2023 9:05", "1999-12-31 09:05:00", "2100-01-01 09:05:00", "2022-01-04 24:00:00",
                               "2022-01-04 09:05:60", "2022-01-04 09:05", " 2022-01-04 09:05:00", "1/4/2022 9:05 ", "13/1/2022 9:05", "1/4/2022 9:5", "soon", "2022-01-04 09:05:00\n"]},
    None: None,
}
IDS = {"12346.0": "12346", "0012.0": "0012", **{same: same for same in ["12346", "12346.00", "12346.5", ".0", "a1.0", " 1.0", "1.0 ", "-1.0", "1.0\n"]}, None: None}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_values_that_are_repaired(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # An hour that New York's clocks skip.
        dates = DATES | {"2022-03-13 02:30:00": "3/13/22 2:30"}
        found = spark.createDataFrame([(d,) for d in dates], "d string").select("d", repaired_date(F.col("d")), parse_invoice_date(F.col("d")).isNotNull()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r[0]: r[1] for r in found} == dates
    assert all(r[0] == r[1] for r in found if r[2])
    assert {r[0]: r[1] for r in spark.createDataFrame([(i,) for i in IDS], "i string").select("i", repaired_id(F.col("i"))).collect()} == IDS


LINES = {
    "a.csv": [HEADER, "1,A,Mug,2,2022-01-04 09:05:00,2.5,7.0,France", "1,A,Mug,2,2022-01-04 09:05:00,2.5,7.0,France", "bad"],
    "b c.csv": [HEADER, '2,B,"Tea, ""green"" ",1,1/4/22 9:05,1,8,Spain', '3,B," \'""",-1,,NaN,,"x\ry"', "4,,\\,3,1/4/2022 9:05,0.00001,9,\"Spain\r\"", '5,B,a\\"b,1,soon,1e20,9,#'],
}


def test_repaired_files_hold_the_repaired_lines(spark, tmp_path):
    """Quotes, spaces, backslashes, carriage returns and missing values survive being written and read."""
    text = spark.createDataFrame([(f, k + 1, line) for f, lines in LINES.items() for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    result = repair_job(spark, text, str(tmp_path / "out"))
    assert {(r.file_name, r.line_no): r.repaired for r in result.collect()} == {
        ("a.csv", 2): True, ("a.csv", 3): True, ("b c.csv", 2): False, ("b c.csv", 3): False, ("b c.csv", 4): True, ("b c.csv", 5): False}
    counts = spark.read.parquet(str(tmp_path / "out" / "counts")).collect()
    assert sorted(tuple(r) for r in counts) == [("a.csv", 2, 2, 2), ("b c.csv", 4, 1, 0)]
    exports = str(tmp_path / "out" / "exports")
    read = parse_csv_lines(read_csv_files(spark, f"{exports}/*"))
    assert read.quarantine.count() == 0
    assert sorted(map(str, read.lines.select(*LINE_COLUMNS).collect())) == sorted(map(str, result.select(*LINE_COLUMNS).collect()))
    assert repair_lines(read.lines).where("date_repaired OR id_repaired").count() == 0
    job = CsvImport(spark, exports, str(tmp_path / "imported"))
    assert job.run() >= 2
    assert sorted((r.InvoiceNo, r.CustomerID) for r in job.lines().collect()) == [("1", "7"), ("2", "8")]


def test_no_lines_to_repair(spark, tmp_path):
    text = spark.createDataFrame([("a.csv", 1, HEADER)], "file_name string, line_no long, line string")
    assert repair_job(spark, text, str(tmp_path / "out")).count() == 0
