import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from rfmkit.operators import vectors as ops
from rfmkit.plans import segmentation as jobs
from rfmkit.plans import segmentation_sql as sql
from tests.support import assert_same_rows, data_dir


def _numeric(spark, labels):
    rows = [tuple([float(i)] * len(ops.NUMERIC_SLOTS)) + (lab,) for i, lab in enumerate(labels)]
    schema = ", ".join(f"{c} double" for c in ops.NUMERIC_SLOTS) + ", CountryGroup string"
    return spark.createDataFrame(rows, schema)


def test_category_order_and_unseen_label(spark):
    fitted = ops.fit_preparation(_numeric(spark, ["b", "b", "c", "a"]))
    assert ops.category_labels(fitted) == ["b", "a", "c"]
    scored = fitted.transform(_numeric(spark, ["c", "zzz"]))
    rows = scored.select("CountryGroupIndex", vector_to_array("CountryGroupVec").alias("v")).collect()
    assert rows[0]["CountryGroupIndex"] == 2.0 and rows[0]["v"] == [0.0, 0.0, 1.0]
    assert rows[1]["CountryGroupIndex"] == 3.0 and rows[1]["v"] == [0.0, 0.0, 0.0]


FIVE_POINTS = [[1, 5, 0], [2, 5, 1], [6, 5, 1], [7, 5, 3], [20, 5, 0]]


def test_scaling_divides_by_sample_std_without_centring(spark):
    from pyspark.ml.feature import StandardScaler

    df = spark.createDataFrame(
        [(Vectors.dense(p),) for p in FIVE_POINTS], T.StructType([T.StructField("features", VectorUDT())])
    )
    model = StandardScaler(inputCol="features", outputCol="s", withMean=False, withStd=True).fit(df)
    first = model.transform(df).select(vector_to_array("s")).first()[0]
    assert first == pytest.approx([0.1316473415, 0.0, 0.0], abs=1e-9)


VECTOR_QUERIES = ["index_category", "one_hot", "assemble_features", "scale_features", "prepare_vectors",
                  "feature_vectors_flat"]


@pytest.mark.parametrize("name", VECTOR_QUERIES)
def test_vector_queries_match_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(sql, name.upper() + "_SQL"), folder)


def test_flat_vectors_law(spark):
    folder = data_dir("sf0.001")
    flat = jobs.feature_vectors_flat(spark, folder)
    width = len(jobs.scale_features(spark, folder).first()["scaled_features"])
    customers = jobs.scale_features(spark, folder).count()
    assert flat.count() == customers * width
    assert np.isfinite([r["value"] for r in flat.collect()]).all()
