"""The segmentation job: cleaned lines to features, vectors, mixture segments and export.

The customer table and the scaled vectors are each computed once and
checkpointed (to the shared checkpoint folder), so the seven model fits,
their evaluations and the outputs never recompute the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import GaussianMixtureModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.operators import features as feature_ops
from rfmkit.operators import mixture as mixture_ops
from rfmkit.operators import vectors as vector_ops
from rfmkit.operators.projection import project_2d
from rfmkit.operators.reports import segment_profile
from rfmkit.plans.cleaning import cleaned_lines
from rfmkit.schema import EXPORT_COLUMNS
from rfmkit.sources import segment_export
from rfmkit.sources.tables import read_line_feed
from rfmkit.operators.cleaning import clean_invoice_lines as clean_raw_lines
from rfmkit.schema import LINE_COLUMNS
from rfmkit.workspace import checkpoint_root, new_work_dir


@dataclass
class SegmentModel:
    """Everything needed to score new customers exactly like the fitted ones."""

    preparation: PipelineModel
    mixture: GaussianMixtureModel
    countries: DataFrame
    k: int

    def save(self, path: str) -> None:
        base = path.rstrip("/")
        self.preparation.write().overwrite().save(f"{base}/preparation")
        self.mixture.write().overwrite().save(f"{base}/mixture")
        self.countries.select("Country").write.mode("overwrite").parquet(f"{base}/countries")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        base = path.rstrip("/")
        mixture = GaussianMixtureModel.load(f"{base}/mixture")
        return cls(
            preparation=PipelineModel.load(f"{base}/preparation"),
            mixture=mixture,
            countries=spark.read.parquet(f"{base}/countries"),
            k=mixture.getK(),
        )

    def score_lines(self, clean: DataFrame) -> DataFrame:
        """Segments the customers of ``clean`` lines without refitting anything."""
        features = feature_ops.customer_features(clean, countries=self.countries)
        vectors = self.preparation.transform(features)
        return self.mixture.transform(vectors)


def layout_partitions(spark: SparkSession, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_vectors(spark: SparkSession, features: DataFrame, num_partitions: int | None = None,
                  include_category: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Fits the preparation and returns vectors in a fixed, checkpointed layout."""
    checkpoint_root(spark)
    preparation, vectors = vector_ops.prepare_vectors(features, include_category)
    laid_out = mixture_ops.fixed_layout(vectors, layout_partitions(spark, num_partitions))
    return preparation, laid_out.checkpoint(eager=True)


def customer_table(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """The customer feature table, computed once and checkpointed."""
    checkpoint_root(spark)
    return feature_ops.customer_features(clean).checkpoint(eager=True)


@dataclass
class SegmentationRun:
    output_dir: str
    customers: DataFrame
    scores: DataFrame
    model: SegmentModel
    profile: DataFrame
    projection: DataFrame


def run_segmentation_job(spark: SparkSession, clean: DataFrame, output_dir: str, ks=mixture_ops.DEFAULT_KS,
                         seed: int = 42, num_partitions: int | None = None,
                         parallelism: int | None = None) -> SegmentationRun:
    """Features, preparation, K sweep, final labels and all outputs.

    Writes under ``output_dir``: ``silhouette`` (score per K), ``model``
    (preparation, mixture, country list), ``profile`` (unscaled segment
    means), ``projection`` (2-D coordinates of every customer) and
    ``export`` (the six-column CSV).  The winning model of the sweep is kept
    rather than fitted again.
    """
    base = output_dir.rstrip("/")
    features = customer_table(spark, clean)
    preparation, vectors = build_vectors(spark, features, num_partitions)
    scores, models = mixture_ops.sweep_k(vectors, ks, seed=seed, parallelism=parallelism)
    score_df = mixture_ops.score_table(spark, scores)
    score_df.coalesce(1).write.mode("overwrite").parquet(f"{base}/silhouette")
    k = mixture_ops.choose_k(scores)
    model = SegmentModel(preparation, models[k], feature_ops.top_country_list(features), k)
    model.save(f"{base}/model")
    labelled = models[k].transform(vectors).select(
        *[c for c in vectors.columns if c not in ("probability", "prediction")],
        F.col("prediction").cast("int").alias("prediction"),
    )
    segment_profile(labelled).write.mode("overwrite").parquet(f"{base}/profile")
    project_2d(labelled).write.mode("overwrite").parquet(f"{base}/projection")
    segment_export.export_segments(labelled, f"{base}/export")
    return SegmentationRun(
        output_dir=base,
        customers=labelled.select(*EXPORT_COLUMNS),
        scores=spark.read.parquet(f"{base}/silhouette"),
        model=SegmentModel.load(spark, f"{base}/model"),
        profile=spark.read.parquet(f"{base}/profile"),
        projection=spark.read.parquet(f"{base}/projection"),
    )


def _prepared(spark: SparkSession, data_dir: str):
    """Preparation fitted on the checkpointed customer table, so each fit pass reads it, not the lines."""
    return vector_ops.prepare_vectors(customer_table(spark, cleaned_lines(spark, data_dir)))


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    features = customer_table(spark, cleaned_lines(spark, data_dir))
    model = vector_ops.fit_preparation(features)
    return vector_ops.index_category(model, features)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _prepared(spark, data_dir)
    return vectors.select("CustomerID", vector_to_array("CountryGroupVec").alias("CountryGroupVec"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _prepared(spark, data_dir)
    return vectors.select("CustomerID", vector_to_array("features").alias("features"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _prepared(spark, data_dir)
    return vectors.select("CustomerID", vector_to_array("scaled_features").alias("scaled_features"))


def prepare_vectors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Vectors of all customers; the fitted preparation and country list are written for later customers."""
    base = output_dir or new_work_dir(spark, "prepare-vectors")
    customers = customer_table(spark, cleaned_lines(spark, data_dir))
    preparation, vectors = vector_ops.prepare_vectors(customers)
    preparation.write().overwrite().save(f"{base}/preparation")
    feature_ops.top_country_list(customers).write.mode("overwrite").parquet(f"{base}/countries")
    return vectors.select(
        "CustomerID",
        "CountryGroup",
        "CountryGroupIndex",
        vector_to_array("features").alias("features"),
        vector_to_array("scaled_features").alias("scaled_features"),
    )


def feature_vectors_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _prepared(spark, data_dir)
    return vector_ops.flatten_vectors(vectors)


def _laid_out_vectors(spark: SparkSession, data_dir: str):
    features = customer_table(spark, cleaned_lines(spark, data_dir))
    return build_vectors(spark, features)


def fit_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture with K = 4 (seed 42): weight, mean and average log-likelihood per component."""
    _, vectors = _laid_out_vectors(spark, data_dir)
    model = mixture_ops.fit_mixture(vectors, 4)
    return mixture_ops.mixture_components(spark, model)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _laid_out_vectors(spark, data_dir)
    model = mixture_ops.fit_mixture(vectors, 4)
    return mixture_ops.assign_segments(model, vectors).select(
        "CustomerID",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probability"),
    )


def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _laid_out_vectors(spark, data_dir)
    scores, _ = mixture_ops.sweep_k(vectors)
    return mixture_ops.score_table(spark, scores)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole segmentation job into a fresh folder; returns the export rows."""
    run = run_segmentation_job(spark, cleaned_lines(spark, data_dir), new_work_dir(spark, "segment-customers"))
    return run.customers


def score_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits K = 4 on the batch lines, saves the model, loads it and scores the feed's customers."""
    features = customer_table(spark, cleaned_lines(spark, data_dir))
    preparation, vectors = build_vectors(spark, features)
    mixture = mixture_ops.fit_mixture(vectors, 4)
    path = new_work_dir(spark, "segment-model")
    SegmentModel(preparation, mixture, feature_ops.top_country_list(features), 4).save(path)
    model = SegmentModel.load(spark, path)
    feed_clean = clean_raw_lines(read_line_feed(spark, data_dir).select(*LINE_COLUMNS))
    scored = model.score_lines(feed_clean)
    return scored.select(
        "CustomerID", "Recency", "Frequency", "Monetary", "CountryGroup",
        F.col("prediction").cast("int").alias("prediction"),
    )


def segment_from_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export lines to segments: parse, clean, segment and export in one run.

    Writes the CSV quarantine and per-file counts, the cleaning outputs and
    the segmentation outputs under one fresh folder.
    """
    from rfmkit.plans.cleaning import run_cleaning_job
    from rfmkit.sources.csv_lines import parse_csv_lines
    from rfmkit.sources.tables import read_csv_text

    base = new_work_dir(spark, "segment-from-raw-csv")
    parsed = parse_csv_lines(read_csv_text(spark, data_dir), f"{base}/csv_split_lines")
    parsed.quarantine.write.mode("overwrite").parquet(f"{base}/csv_quarantine")
    parsed.file_counts.write.mode("overwrite").parquet(f"{base}/csv_file_counts")
    cleaning_run = run_cleaning_job(spark, parsed.lines.select(*LINE_COLUMNS), f"{base}/cleaning")
    run = run_segmentation_job(spark, cleaning_run.cleaned, f"{base}/segmentation")
    return run.customers
