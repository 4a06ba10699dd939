"""Streaming check for feed lines that arrive more than a day after their invoice time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.functions import parse_invoice_date

LATE_AFTER_SECONDS = 86400


def late_lines(feed: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages whose arrival is more than ``threshold_seconds`` after the parsed invoice time.

    Stateless, so it runs in append mode straight into a file sink.
    """
    parsed = parse_invoice_date(F.col("InvoiceDate"))
    staged = feed.select(
        "msg_id",
        "InvoiceNo",
        parsed.alias("ParsedDate"),
        "arrived_at",
    ).filter(F.col("ParsedDate").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("ParsedDate"), F.col("arrived_at")).cast("bigint")
    return staged.withColumn("lateness_seconds", seconds).filter(F.col("lateness_seconds") > threshold_seconds)


def start_late_quarantine(feed: DataFrame, path: str, checkpoint: str):
    return (
        late_lines(feed)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("rfmkit_late_lines")
        .trigger(availableNow=True)
        .start()
    )
