"""The chance that a customer buys again within some days, learned from earlier purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.operators.features import add_behaviour_columns, customer_aggregates, materialized
from rfmkit.operators.mixture import fixed_layout

#: What the model sees of a customer; all of it known on the day of the prediction.
INPUTS = ["log_recency", "log_frequency", "log_monetary", "log_age", "log_gap", "overdue"]


def customers_on(clean: DataFrame, day: date) -> DataFrame:
    """Customers with a line dated on or before ``day``, described by these lines alone."""
    known = clean.where(F.to_date("InvoiceDate") <= F.lit(day))
    features = add_behaviour_columns(customer_aggregates(known), F.lit(day))
    age = F.datediff(F.lit(day), "FirstPurchaseDate")
    gap = (age + 1) / (F.col("Frequency") + 1)
    return features.select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        F.log1p(F.col("Recency").cast("double")).alias("log_recency"), F.log1p(F.col("Frequency").cast("double")).alias("log_frequency"),
        F.log1p("Monetary").alias("log_monetary"), F.log1p(age.cast("double")).alias("log_age"),
        F.log(gap).alias("log_gap"), F.least(F.col("Recency") / gap, F.lit(10.0)).alias("overdue"),
    )


def with_outcome(customers: DataFrame, clean: DataFrame, day: date, days: int) -> DataFrame:
    """Adds ``bought_again``: 1 if the customer has a line in the ``days`` days after ``day``."""
    when = F.to_date("InvoiceDate")
    later = clean.where((when > F.lit(day)) & (when <= F.lit(day + timedelta(days)))).select("CustomerID").distinct()
    return customers.join(later.withColumn("bought_again", F.lit(1)), "CustomerID", "left").fillna(0, ["bought_again"])


def fit_repurchase(clean: DataFrame, day: date, days: int = 90, periods: int = 4, partitions: int = 8) -> PipelineModel | None:
    """A logistic regression learned from what customers did in the ``periods`` periods up to ``day``.

    Periods are ``days`` long and start a third of that apart, the last one ending on ``day``.
    No later line is read.  Null if no customer is old enough to learn from.
    """
    starts = [day - timedelta(days + k * days // 3) for k in range(periods)]
    known = clean.where(F.to_date("InvoiceDate") <= F.lit(day))
    examples = None
    for start in starts:
        rows = with_outcome(customers_on(known, start), known, start, days).withColumn("start", F.lit(start))
        examples = rows if examples is None else examples.union(rows)
    # The order of additions, and so the model's last digits, depend on where rows lie.
    examples = materialized(fixed_layout(examples.withColumn("key", F.concat_ws(" ", "CustomerID", "start")), partitions, "key"))
    if examples.isEmpty():
        return None
    regression = LogisticRegression(featuresCol="inputs", labelCol="bought_again", regParam=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), regression]).fit(examples)


def predict_repurchase(model: PipelineModel | None, customers: DataFrame) -> DataFrame:
    """Adds ``probability``; without a model every customer gets 0.5."""
    if model is None:
        return customers.withColumn("probability", F.lit(0.5))
    scored = model.transform(customers)
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("probability"))
