"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into two halves and each half is quantised by its own
centroids, so a vector's cell is a pair of centroids.  A query walks over the
pairs in order of summed distance, using a heap, until the cells behind it hold
enough entries, and reranks these by exact cosine.

Rows with the same vector are one entry with its smallest ids: of equal scores
the smallest ids win, so no more of them can be among the nearest.  Small cells are
searched together and full ones are cut into blocks, so a query visits few blocks and no
task holds a whole cell.  Blocks only return entries that are as near as the best of a
sample of the table: anything further can't be among the nearest.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rfmkit.llm.texts import saved

#: Entries and queries that meet in one task at a time.
ENTRY_BLOCK, QUERY_BLOCK = 4096, 1024


class Index(NamedTuple):
    """Centroids of the first and of the second half, and the number of entries in each pair's cell."""

    halves: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or missing numbers, and not all zero."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & finite & F.exists(x, lambda v: v != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest part first so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def centroids(points: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    """Lloyd's algorithm from a fixed random start."""
    random = np.random.default_rng(0)
    distinct = np.unique(points, axis=0)
    centres = distinct[random.permutation(len(distinct))[:count]]
    for _ in range(passes):
        nearest = distances(points, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for the points' own length, which is the same for every centre."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells by growing summed distance until they hold ``wanted`` entries, or all there are."""
    order_1, order_2 = np.argsort(first), np.argsort(second)
    heap, cells, found = [(first[order_1[0]] + second[order_2[0]], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order_1[i]) * len(second) + int(order_2[j])
        if counts[cell]:
            cells.append(cell)
            found += counts[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[order_1[i]] + second[order_2[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[order_1[i + 1]] + second[order_2[0]], i + 1, 0))
    return cells


def cell_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each cell, and the number of blocks in each group.

    Cells in a row share a group until it has about a block of entries.
    """
    group = (np.cumsum(counts) - counts) // ENTRY_BLOCK
    return group, -(-np.bincount(group, weights=counts).astype(np.int64) // ENTRY_BLOCK)


def sure_scores(vectors: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` + 1 entries reach for each unit vector, by a ``sample`` of the entries in single precision."""
    if len(sample) <= k:
        return np.full(len(vectors), -2.0)
    parts = [vectors[at : at + 256].astype(np.float32) @ sample.T for at in range(0, len(vectors), 256)]
    # Single precision may be off by less than this.
    return np.concatenate([np.partition(p, len(sample) - k - 1, axis=1)[:, -k - 1] for p in parts]).astype(float) - 1e-4


def needed_entries(index: Index, entries: DataFrame, asked: np.ndarray, k: int, recall: float) -> int:
    """How many entries a search has to look at so that it finds the share ``recall`` of the ``k`` nearest.

    Measured on the unit vectors ``asked``: each task compares them with all its entries,
    and the walk over the cells tells how many entries come before each true neighbour.
    """
    half = index.halves[0].shape[1]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = asked @ unit(np.stack(batch["v"])).T
            top = np.argsort(-scores, axis=1)[:, : k + 1]
            query = np.repeat(np.arange(len(asked)), top.shape[1])
            yield pd.DataFrame({"query": query, "cell": batch["cell"].to_numpy()[top.ravel()], "score": scores[query, top.ravel()]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    found = entries.select("v", "cell").mapInPandas(best, "query int, cell int, score double").withColumn("n", F.row_number().over(order))
    # The first is the vector itself.
    near = found.where(F.col("n").between(2, k + 1)).select("query", "cell").toPandas()
    looked_at = []
    for query, cells in near.groupby("query")["cell"]:
        first, second = distances(asked[query, :half], index.halves[0]), distances(asked[query, half:], index.halves[1])
        walk = np.argsort((first[:, None] + second).ravel(), kind="stable")
        until = np.empty(len(walk), np.int64)
        until[walk] = np.cumsum(index.counts[walk])
        looked_at += until[cells].tolist()
    # At least so many that k others are found besides the vector itself.
    return max(int(np.quantile(looked_at, recall, method="higher")) if looked_at else 0, k + 1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, max_rows: int = 20_000, measured: int = 200
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  ``score`` is the cosine in double
    precision and ties go to the smaller vec_id.  A row never finds its own id.
    The number of entries reranked for each query is set so that the share ``recall`` of the
    true neighbours of ``measured`` vectors is among them, whatever the size of the table.
    Centroids are learned from at most ``max_rows`` vectors chosen by hash; every
    vector is indexed.  Vectors without a direction (null, all zero, or with null
    or non-finite numbers) and null ids take no part.  A repeated id counts once
    for each different vector it has.
    """
    spark = vectors.sparkSession
    clean = lambda t: t.where("vec_id IS NOT NULL").where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("v")).withColumn("key", F.xxhash64("v"))
    ids = clean(vectors).distinct()
    # One id more than asked for, since a query leaves out itself.
    rank = F.row_number().over(Window.partitionBy("key", "v").orderBy("vec_id"))
    kept = ids.withColumn("n", rank).where(F.col("n") <= k + 1).drop("n")
    entries = kept.groupBy("key", "v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    entries = saved(entries)
    sample = entries.orderBy(F.xxhash64("key"), "key").limit(max_rows).select("v").toPandas()["v"]
    names = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], names)
    points = unit(np.stack(sample))
    half = (points.shape[1] + 1) // 2
    # About a hundred entries for each cell: cells grow with the data, up to the size of the count table.
    per_half = int(min(max(math.sqrt(entries.count() / 100), 4), 512))
    halves = (centroids(points[:, :half], per_half), centroids(points[:, half:], per_half) if half < points.shape[1] else np.zeros((1, 0)))
    books = spark.sparkContext.broadcast(halves)

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        if not len(v):
            return pd.Series([], dtype="int32")
        x = unit(np.stack(v))
        first, second = (distances(part, c).argmin(axis=1) for part, c in zip((x[:, :half], x[:, half:]), books.value))
        return pd.Series((first * len(books.value[1]) + second).astype("int32"))

    entries = saved(entries.withColumn("cell", cell_of("v")))
    sizes = entries.groupBy("cell").count().toPandas()
    counts = np.zeros(len(halves[0]) * len(halves[1]), np.int64)
    counts[sizes["cell"]] = sizes["count"]
    # Vectors that the centroids were fitted to are as good as others here: there are far fewer centroids.
    wanted = needed_entries(Index(halves, counts), entries, points[:measured], k, recall)
    index = spark.sparkContext.broadcast(Index(halves, counts))
    group, blocks = cell_groups(counts)
    sampled = spark.sparkContext.broadcast(points.astype(np.float32))

    @F.pandas_udf("double")
    def least_score(v: pd.Series) -> pd.Series:
        return pd.Series(sure_scores(unit(np.stack(v)), sampled.value, k) if len(v) else [], dtype=float)

    @F.pandas_udf("array<struct<cells: int, block: int>>")
    def blocks_of(v: pd.Series) -> pd.Series:
        """Every block of the groups whose cells are to be visited."""
        if not len(v):
            return pd.Series([], dtype=object)
        centres, counts = index.value
        x = unit(np.stack(v))
        near = zip(distances(x[:, :half], centres[0]), distances(x[:, half:], centres[1]))
        return pd.Series([
            [{"cells": int(g), "block": b} for g in np.unique(group[nearest_cells(*n, counts, wanted)]) for b in range(blocks[g])]
            for n in near
        ])

    asked = saved(clean(queries).distinct())
    searched = asked.select("key", "v").distinct().select("key", "v", least_score("v").alias("least"), blocks_of("v").alias("b")).select("key", "v", "least", F.inline("b"))
    crowd = F.broadcast(spark.createDataFrame([(int(c), int(group[c]), int(blocks[group[c]])) for c in np.flatnonzero(counts)], "cell int, cells int, blocks int"))
    placed = entries.join(crowd, "cell").withColumn("block", F.pmod(F.hash("key"), "blocks")).drop("blocks", "key", "cell")
    # Queries of one block are dealt to several tasks in turn, each with its own copy of the entries.
    visits = searched.groupBy("cells", "block").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("turns"))
    left = searched.join(visits, ["cells", "block"]).withColumn("turn", F.pmod(F.hash("key", F.lit(1)), "turns")).drop("turns")
    right = placed.join(visits, ["cells", "block"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).drop("turns")

    def rerank(query: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        """The ids of one block that can be among the nearest of each query, from its best k + 1 entries."""
        if not len(query) or not len(entry):
            return pd.DataFrame({"key": [], "qv": [], "vec_id": [], "score": []})
        scores = unit(np.stack(query["v"])) @ unit(np.stack(entry["v"])).T
        least = query["least"].to_numpy().copy()
        many = np.flatnonzero((scores >= least[:, None]).sum(axis=1) > k + 1)
        if len(many):
            least[many] = np.partition(scores[many], scores.shape[1] - k - 1, axis=1)[:, -k - 1] - 1e-12
        keys, vectors, ids = query["key"].to_numpy(), query["v"].to_numpy(), entry["ids"].to_numpy()
        rows = [(keys[q], vectors[q], int(i), float(scores[q, at])) for q, at in zip(*np.nonzero(scores >= least[:, None])) for i in ids[at]]
        return pd.DataFrame(rows, columns=["key", "qv", "vec_id", "score"])

    by = ["cells", "block", "turn"]
    found = left.groupBy(by).cogroup(right.groupBy(by)).applyInPandas(rerank, "key long, qv array<double>, vec_id long, score double")
    # Best first, within each vector asked for; the first k + 1 ids suffice for every row that has it.
    best = Window.partitionBy("key", "qv").orderBy(F.desc("score"), "vec_id")
    top = found.groupBy("key", "qv", "vec_id").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    own = asked.select(F.col("vec_id").alias("query_id"), "key", F.col("v").alias("qv"))
    joined = own.join(top, ["key", "qv"]).where("query_id <> vec_id")
    order = Window.partitionBy("query_id", "key").orderBy("n")
    return joined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
