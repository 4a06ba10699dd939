"""Mixing sources to target weights by iterative proportional fitting.

Token totals of every (source, language, topic) cell are raked until the totals
by source, by language and by topic all match their target shares.  The size of the
mix then says how often a document of each cell should appear in it: less than once
is a probability of being kept, more than once a number of repeats.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rfmkit.llm.texts import saved, stored

#: What separates words when topics are found and tokens are counted.
BLANKS = r"\s+"
#: Raking passes between two checkpoints.
PASSES = 3


def with_word_use(docs: DataFrame, terms: int = 256) -> DataFrame:
    """Adds n_tokens, the number of lower-cased words (none for null), and how often each of ``terms`` groups of words occurs."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BLANKS), "")
    listed = docs.drop("topic", "n_tokens").withColumn("_words", words).withColumn("n_tokens", F.size("_words").cast("long"))
    return HashingTF(inputCol="_words", outputCol="_counts", numFeatures=terms).transform(listed).drop("_words")


def fit_topics(used: DataFrame, topics: int = 8) -> PipelineModel | None:
    """Clusters of word use, learned from every document with words; equal texts count once.

    None if no document has words.
    """
    counted = used.where("n_tokens > 0").select(F.xxhash64("text").alias("_id"), F.xxhash64(F.lit(1), "text").alias("_check"), "_counts")
    scale = Normalizer(inputCol="_counts", outputCol="_use")
    # Training reads its input several times.
    distinct = stored(scale.transform(counted.dropDuplicates(["_id", "_check"])).select("_use"))
    if distinct.isEmpty():
        return None
    clusters = KMeans(featuresCol="_use", predictionCol="_topic", k=topics, seed=1, maxIter=10, solver="row")
    return PipelineModel([scale, clusters.fit(distinct)])


def with_topics(used: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Adds topic, a cluster number, or -1 without a model."""
    if model is None:
        return used.drop("_counts").withColumn("topic", F.lit(-1))
    return model.transform(used).withColumnRenamed("_topic", "topic").drop("_counts", "_use")


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target share of each value: its share of all tokens raised to ``power``, which lifts the small ones."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    total = sums.agg(F.sum("raised")).first()[0]
    return sums.select(column, (F.col("raised") / F.lit(total)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Adds ``weight``: the cell's share of the mix once every marginal has its target share.

    ``targets`` maps a column to a table of (value, share); null is a value of its
    own.  Stops when no marginal is off by more than ``tolerance`` of its share, or
    after ``rounds`` passes where the targets contradict each other.  Its work
    depends on the number of cells, not of documents.
    """
    state = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        wanted = target.select(F.col(column).alias("_value"), F.col("share").alias(f"_share_{column}"))
        state = state.join(wanted, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
    for _ in range(0, rounds, PASSES):
        for _ in range(PASSES):
            off = F.lit(0.0)
            for column in targets:
                factor = F.col(f"_share_{column}") / F.sum("weight").over(Window.partitionBy(column))
                state = state.withColumn("_factor", factor).withColumn("weight", F.col("weight") * F.col("_factor"))
                off = F.greatest(off, F.abs(F.col("_factor") - 1))
                state = state.withColumn("_off", off)
                off = F.col("_off")
        state = saved(state)
        worst = state.agg(F.max("_off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return state.select(*cells.columns, "weight")


def mix_documents(docs: DataFrame, columns: list[str] | None = None, power: float = 0.7, seed: int = 0, size: float = 1.0) -> DataFrame:
    """Adds n_tokens, topic, probability, repeats and selected to ``docs``.

    Targets are the tempered token shares of each source, language and topic.  The mix
    has ``size`` times the tokens of ``docs``.  Cells with more than their part of it are
    thinned; those with less keep all their documents, each to be used ``repeats``
    times (a fraction is possible).  Counted that often, the selected tokens have the
    target shares and the size in expectation.  The draw hashes ``seed``,
    doc_id and text, so it does not depend on partitioning, and repeated rows share
    their fate.  Null sources and languages form groups of their own.  Documents
    without words weigh nothing and are not selected.
    """
    columns = columns or ["source", "lang", "topic"]
    docs = docs.drop("probability", "repeats", "selected")
    # Texts are split into words once; topics follow from the stored counts, for the cells and again for the draw.
    used = stored(with_word_use(docs))
    rated = with_topics(used, fit_topics(used))
    cells = saved(rated.where("n_tokens > 0").groupBy(*columns).agg(F.sum("n_tokens").alias("tokens")))
    raked = rake(cells, {c: tempered_shares(cells, c, power) for c in columns})
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    uses = F.col("weight") * F.lit(size * total) / F.col("tokens")
    # Stored, so that Spark sees how small the table of cells is and leaves the documents where they are.
    wanted = stored(raked.select(*(F.col(c).alias(f"_{c}") for c in columns), uses.alias("_uses")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    joined = rated.join(wanted, same, "left").withColumn("_uses", F.coalesce("_uses", F.lit(0.0)))
    joined = joined.withColumn("probability", F.when(F.col("n_tokens") > 0, F.least("_uses", F.lit(1.0))).otherwise(0.0))
    joined = joined.withColumn("repeats", F.greatest("_uses", F.lit(1.0))).drop("_uses", *(f"_{c}" for c in columns))
    return joined.withColumn("selected", draw < F.col("probability"))
