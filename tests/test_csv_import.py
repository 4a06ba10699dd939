"""Import of real CSV files and type inference.  All lines are made up."""

import pytest
from pyspark.sql import functions as F

from rfmkit.operators.cleaning import clean_invoice_lines
from rfmkit.plans.csv_import import CsvImport
from rfmkit.schema import LINE_COLUMNS
from rfmkit.sources import csv_types
from rfmkit.sources.csv_lines import HEADER, parse_csv_lines, read_csv_files

FILES = {
    "a.csv": ["﻿" + HEADER, "1,A,Mug,2,1/2/22 8:00,2.5,7,France", "1,A,Mug,2,1/2/22 8:00,2.5,7,France", "bad"],
    "b.csv": [HEADER + "\r", "1,A,Mug,2,1/2/22 8:00,2.5,7,France\r", "2,B,\"Tea, green\",1,2/2/22 8:00,1,12346.0,Spain\r", ""],
    "c d.csv": [HEADER, "3,B,Tea,1,2/2/22 9:00,1,8,Spain", "3,B,Tea,x,2/2/22 9:00,1,8,Spain"],
}


def put(folder, *names):
    for name in names:
        (folder / name).write_bytes("".join(line + "\n" for line in FILES[name]).encode())


def rows(df):
    return sorted(map(str, df.collect()))


def test_any_order_and_split_of_the_files_gives_the_same_data(spark, tmp_path):
    results = []
    for number, runs in enumerate([[["a.csv", "b.csv", "c d.csv"]], [["c d.csv"], ["b.csv"], ["a.csv"]], [["b.csv"], [], ["a.csv", "c d.csv"]]]):
        folder = tmp_path / str(number)
        (folder / "in").mkdir(parents=True)
        for names in runs:
            put(folder / "in", *names)
            job = CsvImport(spark, str(folder / "in"), f"file://{folder}/out")
            assert job.run() == len(names)
        assert job.run() == 0
        counts = job.file_counts().select(F.element_at(F.split("file_name", "/"), -1), "lines_read", "lines_skipped", "lines_quarantined", "rows")
        results.append((rows(job.lines()), rows(job.quarantine().select("line_no", "line", "reason")), rows(counts)))
    assert results[0] == results[1] == results[2]
    whole = parse_csv_lines(read_csv_files(spark, str(tmp_path / "0" / "in"))).lines.select(*LINE_COLUMNS)
    assert results[0][0] == rows(clean_invoice_lines(whole)) and len(results[0][0]) == 3
    assert len(results[0][1]) == 2


def test_a_run_that_breaks_off_is_repeated(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    put(tmp_path / "in", "a.csv", "b.csv")
    job = CsvImport(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    merge = job.store.merge

    def lost(raw):
        merge(raw)
        raise RuntimeError("executor lost")

    monkeypatch.setattr(job.store, "merge", lost)
    with pytest.raises(RuntimeError):
        job.run()
    monkeypatch.undo()
    assert job.run() == 2 and job.run() == 0
    assert job.lines().count() == 2 and job.quarantine().count() == 1 and job.file_counts().count() == 2


def inferred(spark, values):
    """Types and counts of a column that has these values as CustomerID."""
    text = spark.createDataFrame([("f", k + 2, f"1,A,b,1,d,1,{v},F") for k, v in enumerate(values)], "file_name string, line_no long, line string")
    return text, {r.column_name: tuple(r)[1:] for r in csv_types.infer_csv_types(text).collect()}


@pytest.mark.parametrize("values, expected", [
    (["7", "-3", "+2147483647", ""], ("int", 1, 3, 0, 0, 0)),
    (["7", "2147483648"], ("bigint", 0, 2, 0, 0, 0)),
    (["7", "9223372036854775808", "1e3", "NaN", ".5"], ("double", 0, 1, 4, 0, 0)),
    (["2022-02-28 23:59:59", ""], ("timestamp", 1, 0, 0, 1, 0)),
    (["2022-02-30 10:00:00", "2022-02-28"], ("string", 0, 0, 0, 0, 2)),
    (["7", " 7"], ("string", 0, 1, 0, 0, 1)),
    (["7", "2022-02-28 23:59:59"], ("string", 0, 1, 0, 1, 0)),
    (["", '""'], ("string", 2, 0, 0, 0, 0)),
])
def test_types_follow_from_the_kinds_of_value(spark, values, expected):
    assert inferred(spark, values)[1]["CustomerID"] == expected


def test_bad_numbers_count_and_broken_lines_do_not(spark):
    lines = [HEADER, "", "1,A,b,x,d,1,7,F", "1,A,b,1,d,oops,7,F", "1,A", '1,A,"b,1,d,1,7,F']
    text = spark.createDataFrame([("f", k + 1, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    report = {r.column_name: tuple(r)[1:] for r in csv_types.infer_csv_types(text).collect()}
    assert list(report) and {sum(r[1:]) for r in report.values()} == {2}
    assert report["Quantity"] == ("string", 0, 1, 0, 0, 1)
    empty = csv_types.infer_csv_types(text.limit(0)).collect()
    assert [r.column_name for r in sorted(empty, key=lambda r: LINE_COLUMNS.index(r.column_name))] == LINE_COLUMNS
    assert {r.inferred_type for r in empty} == {"string"}


def test_reading_with_the_inferred_types(spark):
    text, _ = inferred(spark, ["007", "12"])
    table = csv_types.read_inferred(text)
    assert dict(table.dtypes)["CustomerID"] == "int" and sorted(r.CustomerID for r in table.collect()) == [7, 12]
    text, _ = inferred(spark, ["2022-02-28 23:59:59"])
    assert dict(csv_types.read_inferred(text).dtypes)["CustomerID"] == "timestamp_ntz"
