import os

import numpy as np

from rfmkit.llm.neighbours import ENTRY_BLOCK, cell_groups, nearest, sure_scores, unit


def test_recall_on_many_vectors_spread_like_given_ones(spark, small_dir):
    """20,000 vectors with the mean and covariance of the given table: with default parameters nine of ten neighbours are found."""
    given = np.array([r[0] for r in spark.read.parquet(os.path.join(small_dir, "..", "sf0.1", "embeddings.parquet")).where(
        "embedding IS NOT NULL").select("embedding").collect() if None not in r[0]], float)
    given = given[np.isfinite(given).all(axis=1)]
    vectors = np.random.default_rng(4).multivariate_normal(given.mean(axis=0), np.cov(given.T), 20_000)
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>").repartition(8).checkpoint()
    found = {}
    for r in nearest(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = scaled[::100] @ scaled.T
    scores[np.arange(200), np.arange(0, 20_000, 100)] = -2
    true = {100 * q: set(np.argsort(-s)[:5].tolist()) for q, s in enumerate(scores)}
    assert sum(len(found[q] & true[q]) for q in true) >= 0.9 * 1000


def test_small_cells_are_searched_together():
    """A query that visits all of 1,000 cells of 100 entries meets few blocks, and a full cell is still cut."""
    counts = np.full(1000, 100)
    counts[500] = 10 * ENTRY_BLOCK
    group, blocks = cell_groups(counts)
    assert blocks.sum() < 2 * counts.sum() / ENTRY_BLOCK
    assert (np.bincount(group, weights=counts) <= blocks * ENTRY_BLOCK).all()


def test_least_score_is_reached_by_enough_entries():
    """At least six of a table's entries reach it, and few others do if the sample is the whole table."""
    entries = unit(np.random.default_rng(5).normal(size=(3000, 16)))
    reached = (entries[:300] @ entries.T >= sure_scores(entries[:300], entries.astype(np.float32), 5)[:, None]).sum(axis=1)
    assert reached.min() >= 6 and reached.mean() < 7
    assert (sure_scores(entries[:3], entries[:4].astype(np.float32), 5) < -1).all()
