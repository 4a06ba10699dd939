"""Feature preparation: index and one-hot the country group, assemble, scale.

The preparation is an MLlib ``Pipeline`` fitted on the customer table; the
fitted ``PipelineModel`` holds the label order and standard deviations, so
later customers are scored with exactly the same encoding.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numeric slots of the feature vector, in order; the one-hot block follows.
NUMERIC_SLOTS = [
    "log_Recency",
    "log_Frequency",
    "log_Monetary",
    "log_Tenure",
    "log_ProductDiversity",
    "log_TotalQuantity",
    "AvgOrderValue",
    "AvgDaysBetweenPurchases",
    "IsReturning",
    "LastPurchaseDayOfWeek",
    "LastPurchaseHour",
]

CATEGORY = "CountryGroup"
CATEGORY_INDEX = "CountryGroupIndex"
CATEGORY_VECTOR = "CountryGroupVec"


def preparation_pipeline(include_category: bool = True) -> Pipeline:
    """Index (frequency order, unseen labels kept), one-hot, assemble, scale without centring."""
    stages = []
    inputs = list(NUMERIC_SLOTS)
    if include_category:
        stages.append(
            StringIndexer(
                inputCol=CATEGORY,
                outputCol=CATEGORY_INDEX,
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            )
        )
        stages.append(OneHotEncoder(inputCols=[CATEGORY_INDEX], outputCols=[CATEGORY_VECTOR]))
        inputs.append(CATEGORY_VECTOR)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(
        StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)
    )
    return Pipeline(stages=stages)


def fit_preparation(features: DataFrame, include_category: bool = True) -> PipelineModel:
    return preparation_pipeline(include_category).fit(features)


def prepare_vectors(features: DataFrame, include_category: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Fits the preparation on ``features`` and applies it to the same rows."""
    model = fit_preparation(features, include_category)
    return model, model.transform(features)


def category_labels(model: PipelineModel) -> list[str]:
    """Labels in index order, as learned by the fitted indexer."""
    return list(model.stages[0].labelsArray[0])


def index_category(model: PipelineModel, features: DataFrame) -> DataFrame:
    """One row per distinct label with its index."""
    labels = features.select(CATEGORY).distinct()
    return model.stages[0].transform(labels).select(CATEGORY, CATEGORY_INDEX)


def as_arrays(vectors: DataFrame, *columns: str) -> DataFrame:
    """Replaces ML vector columns by array<double> columns."""
    return vectors.withColumns({c: vector_to_array(F.col(c)) for c in columns})


def flatten_vectors(vectors: DataFrame, column: str = "scaled_features", key: str = "CustomerID") -> DataFrame:
    """Long rows (key, slot, value), one per vector slot, zeros included."""
    return vectors.select(
        key, F.posexplode(vector_to_array(F.col(column))).alias("slot", "value")
    ).withColumn("slot", F.col("slot").cast("int"))
