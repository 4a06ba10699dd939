import pytest
from pyspark.sql import functions as F

from rfmkit.operators import audit
from rfmkit.operators import cleaning as ops
from rfmkit.plans import cleaning as jobs
from rfmkit.plans import cleaning_sql as sql
from rfmkit.schema import LINE_COLUMNS
from tests.fixtures import FUNNEL, raw_lines
from tests.support import assert_same_rows


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_funnel_and_clean_rows_on_hand_rows(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        raw = raw_lines(spark)
        funnel = {r["step"]: r["rows"] for r in ops.cleaning_funnel(ops.line_census(raw)).collect()}
        assert funnel == FUNNEL
        clean = ops.clean_invoice_lines(raw)
        assert clean.count() == FUNNEL["valid_date"]
        assert ops.census_clean_lines(ops.line_census(raw)).exceptAll(clean).count() == 0
        descriptions = {r[0] for r in clean.select("Description").collect()}
        assert descriptions == {"red mug", "caf  tea", "lamp", "tea", "pin"}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_quarantine_accounts_for_every_line(spark):
    raw = raw_lines(spark)
    census = ops.line_census(raw)
    quarantine = ops.quarantine_lines(census)
    reasons = {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert reasons == {"missing": 2, "duplicate": 1, "not_positive": 2, "bad_date": 1}
    assert quarantine.count() + ops.census_clean_lines(census).count() == raw.count()


def test_missing_counts_are_type_aware(spark):
    raw = raw_lines(spark).union(
        spark.createDataFrame([("9", "Z", "", 1, "1/1/21 1:00", float("nan"), "20", "")], raw_lines(spark).schema)
    )
    row = audit.missing_counts(raw).first().asDict()
    assert row == {
        "InvoiceNo": 0, "StockCode": 0, "Description": 1, "Quantity": 0,
        "InvoiceDate": 0, "UnitPrice": 1, "CustomerID": 1, "Country": 0,
    }


def test_schema_validation_names_failing_columns(spark):
    bad = raw_lines(spark).drop("Country").withColumn("Quantity", F.col("Quantity").cast("double"))
    report = {r["column_name"]: (r["present"], r["ok"]) for r in audit.validate_line_schema(spark, bad).collect()}
    assert report["Country"] == (False, False)
    assert report["Quantity"] == (True, False)
    with pytest.raises(ValueError, match="Country.*Quantity|Quantity.*Country"):
        audit.require_line_schema(bad)


def test_dedup_is_idempotent_and_exact(spark):
    raw = raw_lines(spark)
    once = ops.drop_duplicate_lines(raw)
    assert once.count() == 13
    assert ops.drop_duplicate_lines(once).count() == once.count()


def test_cleaning_job_writes_and_reads_back(spark, tmp_path):
    run = jobs.run_cleaning_job(spark, raw_lines(spark), str(tmp_path / "out"))
    assert run.cleaned.count() == FUNNEL["valid_date"]
    assert run.quarantine.count() == 14 - FUNNEL["valid_date"]
    assert run.shape.first()["row_count"] == 14
    again = jobs.run_cleaning_job(spark, raw_lines(spark), str(tmp_path / "out"))
    assert again.cleaned.count() == FUNNEL["valid_date"]


CLEANING_QUERIES = [
    "clean_invoice_lines", "quarantine_bad_lines", "table_shape", "missing_counts", "drop_incomplete",
    "drop_duplicate_lines", "keep_positive_sales", "cast_transactions", "parse_invoice_date",
    "line_amount", "invoice_month", "normalize_description", "preview", "cleaning_funnel",
]


@pytest.mark.parametrize("name", CLEANING_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cleaning_queries_match_reference_sql(spark, name, scale):
    from tests.support import data_dir

    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(sql, name.upper() + "_SQL"), folder)


def test_read_clean_lines_requires_feature_columns(spark, tmp_path):
    from rfmkit.sources import clean_store

    path = str(tmp_path / "partial")
    ops.clean_invoice_lines(raw_lines(spark)).drop("TotalAmount").write.parquet(path)
    with pytest.raises(ValueError, match="TotalAmount"):
        clean_store.read_clean_lines(spark, path)


def test_write_clean_lines_round_trip_partitioned(spark, tmp_path):
    from rfmkit.sources import clean_store

    clean = ops.clean_invoice_lines(raw_lines(spark))
    path = str(tmp_path / "clean")
    clean_store.write_clean_lines(clean, path, partition_by_month=True)
    clean_store.write_clean_lines(clean, path, partition_by_month=True)
    back = clean_store.read_clean_lines(spark, path)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    assert LINE_COLUMNS[0] == back.columns[0]
