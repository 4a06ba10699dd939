"""Where plans over many lines group, join and send them."""

import re

import pytest
from pyspark.sql import functions as F

from rfmkit.operators import cleaning, returns
from tests.fixtures import raw_lines

STEPS = {
    "clean_invoice_lines": cleaning.clean_invoice_lines,
    "line_census": cleaning.line_census,
    "drop_duplicate_lines": cleaning.drop_duplicate_lines,
    "return_lines": returns.return_lines,
}


@pytest.mark.parametrize("step", STEPS)
def test_lines_are_not_grouped_where_they_are_read(spark, capsys, step):
    """Tasks that read large files would hold a table of all their lines."""
    STEPS[step](raw_lines(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]


@pytest.mark.parametrize("step", STEPS)
def test_more_lines_are_grouped_in_more_partitions(spark, capsys, monkeypatch, step):
    """What a task holds doesn't grow with the table."""
    monkeypatch.setattr(cleaning, "LINES_AT_ONCE", 2)
    lines = raw_lines(spark).crossJoin(spark.range(60)).drop("id")
    STEPS[step](lines).explain()
    found = re.search(r"StockCode#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    # One of the lines is a return.
    assert int(found[1]) == (60 if step == "return_lines" else lines.count()) // 2


def test_a_task_groups_a_bounded_number_of_lines(spark):
    """A million made-up lines go into ten partitions, so that none needs much memory."""
    lines = spark.range(1_000_000).select(F.col("id").alias("InvoiceNo"), F.col("id").alias("StockCode"))
    assert cleaning.copies_together(lines).rdd.getNumPartitions() == 10
