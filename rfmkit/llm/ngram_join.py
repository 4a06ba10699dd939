"""Near-duplicate documents by T-occurrence search over word n-grams.

A document is the set of its distinct runs of ``WIDTH`` words.  Two documents link
when their sets' Jaccard similarity is at least 3/4, so a document of n shingles
has all its partners on at least 3n/4 of its shingles' inverted lists.  That bound
drives every step, and none of them loses a link:

1. A document with more than n/4 shingles of its own can have no partner.  Most
   documents drop out after looking at a share of their shingles.
2. Equal sets become one node.  Lists are ordered by length; a partner must be on
   one of the n/4 + 1 shortest, so only those propose partners.
3. Each node first meets two leaders that neighbours mostly share, then those of
   every short list.  Verified links give components, and only pairs across
   components are proposed afterwards, so a group of thousands of near copies
   isn't expanded into all its pairs.
4. Pairs are verified by DivideSkip: short lists are merged with a heap and the
   long ones are only probed for the documents the merge has found.  Parity
   sketches rule out most other pairs before any set is sent to a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.graph import components
from rfmkit.llm.texts import (
    byte_classes,
    key_filter,
    mixed,
    passing,
    saved,
    sequence_hashes,
    slices,
    text_bytes,
    tokenise,
    with_text_columns,
)

CLASSES = byte_classes(word=sorted(set(range(256)) - {9, 10, 11, 12, 13, 32}))
WIDTH = 5
#: Bits of a set's parity sketch.
SKETCH_BITS = 1024


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one shingle of them all."""
    tokens = tokenise(*text_bytes(texts), CLASSES)
    first = np.searchsorted(tokens.row, np.arange(len(texts) + 1))
    runs = sequence_hashes(tokens.hash, WIDTH)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= WIDTH:
            sets.append(np.unique(runs[begin : end - WIDTH + 1]))
        else:
            sets.append(sequence_hashes(tokens.hash[begin:end], end - begin)[: end - begin])
    return sets


def set_digest(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    total = np.add.reduce(mixed(shingles), dtype=np.uint64) if len(shingles) else np.uint64(0)
    return int(mixed(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For every slot, whether an odd number of shingles falls in it.

    Two sketches differ in at most as many bits as their sets differ in members.
    """
    slots = (mixed(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=SKETCH_BITS) & 1).view(np.int64)


def described(texts: pa.Array) -> dict:
    """Size, digest, sketch and members of each text's set."""
    sets = shingle_sets(texts)
    return {
        "n": [len(s) for s in sets], "node": [set_digest(s) for s in sets],
        "sketch": pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
        "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
    }


def spare(n: str = "n") -> Column:
    """Shingles that a partner of a set of n may miss: n less the smallest possible overlap."""
    return F.floor(F.col(n) / 4)


def first_look(n: int) -> int:
    """How many of a set's n shingles are looked at before the lists of the rest are built.

    Partners look at different numbers of shingles, so one that both have may be seen
    on one side only.  At two fifths of n and a bit, such shingles and those that the
    partner really lacks never exceed ``spare`` together.
    """
    return (2 * n + 7) // 5


def unshared_counts(docs: DataFrame) -> DataFrame:
    """For each node (distinct set), how many of its first shingles by hash no other node has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            firsts = [s[: first_look(len(s))] for s in sets]
            owner = np.repeat(np.array([set_digest(s) for s in sets], np.int64), [len(f) for f in firsts])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(firsts).view(np.int64)), pa.array(owner)], names=["shingle", "node"])

    lists = docs.select("text").mapInArrow(run, "shingle long, node long").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("other")
    )
    return lists.where("node = other").groupBy("node").agg(F.count("*").alias("unshared"))


def node_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Columns node, n, sketch and shingles, one row per distinct set, for the documents in ``chosen`` and maybe a few more."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(chosen, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passing(wanted.value, batch.column("doc_id").to_numpy())))

    few = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string")
    sets = with_text_columns(few, "n long, node long, sketch array<long>, shingles array<long>", described, []).where("n > 0")
    return sets.groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "sketch", "shingles")))


def occurrences(query: np.ndarray, members: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """Which members have at least ``needed`` shingles of the query (all sorted), by DivideSkip."""
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    values = np.concatenate(members)
    place = np.minimum(np.searchsorted(query, values), len(query) - 1)
    hit = query[place] == values
    place, owner = place[hit], owner[hit]
    order = np.lexsort((owner, place))
    place, owner = place[order], owner[order]
    lengths = np.bincount(place, minlength=len(query))
    short = np.argsort(lengths, kind="stable")[: max(len(query) - int(needed.min()) + 1, 0)]
    begins = np.cumsum(lengths) - lengths
    merged = heapq.merge(*(owner[begins[k] : begins[k] + lengths[k]].tolist() for k in short if lengths[k]))
    counts = {member: sum(1 for _ in run) for member, run in groupby(merged)}
    found = np.array(sorted(counts), np.int64)
    if not len(found):
        return np.zeros(len(members), bool)
    total = np.zeros(len(members), np.int64)
    total[found] = [counts[m] for m in found.tolist()]
    long = np.setdiff1d(np.arange(len(query)), short)
    listed = place * len(members) + owner
    probes = (long[:, None] * len(members) + found).ravel()
    at = np.minimum(np.searchsorted(listed, probes), len(listed) - 1)
    total[found] += (listed[at] == probes).reshape(len(long), len(found)).sum(axis=0)
    return total >= needed


def possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for the similarity."""
    side = lambda s: nodes.select(F.col("node").alias(s), F.col("n").alias(f"n{s}"), F.col("sketch").alias(f"sketch_{s}"))
    differing = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits
    )
    # Sets of this similarity differ in at most a seventh of their summed sizes.
    return pairs.join(side("a"), "a").join(side("b"), "b").where(differing * 7 <= F.col("na") + F.col("nb")).select("a", "b")


def verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
            sets_a, sets_b = batch.column("set_a"), batch.column("set_b")
            order = np.argsort(a, kind="stable")
            bounds = np.flatnonzero(np.append(True, np.diff(a[order]) != 0)) if len(a) else np.zeros(0, int)
            kept = []
            for rows in np.split(order, bounds[1:]) if len(a) else []:
                query = as_hashes(sets_a, rows[0])
                members = [as_hashes(sets_b, r) for r in rows]
                sizes = np.array([len(m) for m in members]) + len(query)
                # 100 * shared >= 75 * (sizes - shared)
                kept.append(rows[occurrences(query, members, -(-3 * sizes // 7))])
            rows = np.concatenate(kept) if kept else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(a[rows]), pa.array(b[rows])], names=["a", "b"])

    left = nodes.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return possible(pairs, nodes).join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def as_hashes(lists: pa.Array, row: int) -> np.ndarray:
    return lists[int(row)].values.to_numpy().view(np.uint64)


def short_lists(nodes: DataFrame) -> DataFrame:
    """The rows (shingle, node, n, place) of each node's shortest lists, place being its rank by list length.

    Lists with one node come first in that order; they propose nothing but use up places.
    """
    every = nodes.select("node", "n", F.explode("shingles").alias("shingle"))
    lengths = every.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    shared = every.join(lengths, "shingle").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("length", "shingle"))).alias("lists"))
    own = F.col("n") - F.size("lists")
    used = F.slice("lists", F.lit(1), F.greatest(spare() + 1 - own, F.lit(0)).cast("int"))
    return shared.select("node", "n", own.alias("own"), F.posexplode(used).alias("rank", "list")).select(
        "list.shingle", "node", "n", (F.col("own") + F.col("rank")).alias("place")
    )


def common_leaders(lists: DataFrame) -> DataFrame:
    """Each node with two others: of all nodes on its short lists, those that come first and last by a hash."""
    rank = lambda node: F.xxhash64(F.lit(0), node)
    leaders = lists.groupBy("shingle").agg(F.min_by("node", rank("node")).alias("low"), F.max_by("node", rank("node")).alias("high"))
    met = lists.join(leaders, "shingle").groupBy("node").agg(
        F.array(F.min_by("low", rank("low")), F.max_by("high", rank("high"))).alias("leaders")
    )
    return met.select(F.explode("leaders").alias("a"), F.col("node").alias("b")).where("a <> b").distinct()


def reach() -> Column:
    """Three times the size up to which another node can link with this one, if this is the first list that both are on.

    The shingles before it are missing from the other node, and linked sets share three sevenths of their summed sizes.
    """
    return 4 * F.col("n") - 7 * F.col("place")


def list_leaders(lists: DataFrame) -> DataFrame:
    """Each node with two nodes of each of its short lists: the one with most reach for its size, and one chosen anew for every list."""
    rank = F.xxhash64("shingle", "node")
    leaders = lists.groupBy("shingle").agg(F.array(F.max_by("node", F.struct(reach() - 3 * F.col("n"), rank)), F.min_by("node", rank)).alias("leaders"))
    return lists.join(leaders, "shingle").select(F.explode("leaders").alias("a"), F.col("node").alias("b")).where("a <> b").distinct()


def across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) that aren't in one group."""
    side = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"c{s}"))
    return pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").where("ca IS NULL OR cb IS NULL OR ca <> cb").select("a", "b")


def crossing_pairs(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs on one short list that are in different groups and may still reach the similarity.

    Groups meet first, then their members, so pairs inside a group are never made.  All
    bounds are part of the joins: what they rule out is never a row.
    """
    grouped = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).withColumn("reach", reach())
    # Only lists that hold more than one group can propose anything.
    mixed_lists = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    grouped = saved(grouped.join(mixed_lists.select("shingle"), "shingle"))
    meeting = saved(grouped.groupBy("shingle", "component").agg(F.min("n").alias("n"), F.max("reach").alias("reach")))
    fits = lambda a, b: (F.col(f"n{a}") * 3 <= F.col(f"reach_{b}")) & (F.col(f"n{b}") * 3 <= F.col(f"reach_{a}"))
    group = lambda s: meeting.select(F.col("shingle").alias(f"list_{s}"), F.col("component").alias(f"c{s}"), F.col("n").alias(f"n{s}"), F.col("reach").alias(f"reach_{s}"))
    pairs = group("a").join(group("b"), (F.col("list_a") == F.col("list_b")) & (F.col("ca") < F.col("cb")) & fits("a", "b"))
    pairs = pairs.select(F.col("list_a").alias("shingle"), "ca", "cb", "nb", "reach_b")
    side = lambda s, as_: grouped.select("shingle", F.col("component").alias(f"c{s}"), F.col("node").alias(s), F.col("n").alias(f"n{as_}"), F.col("reach").alias(f"reach_{as_}"))
    same = lambda left, right, s: (left["shingle"] == right["shingle"]) & (left[f"c{s}"] == right[f"c{s}"])
    one, other = side("a", "x"), side("b", "y")
    met = pairs.join(one, same(pairs, one, "a") & fits("x", "b")).select(pairs["shingle"], "cb", "a", "nx", "reach_x")
    met = met.join(other, same(met, other, "b") & fits("x", "y"))
    return met.select("a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included.  Words are separated by ASCII white space and A-Z is lower-cased.  Null and
    empty texts have no shingles and link with nothing.  Repeated rows are each
    returned; rows without a doc_id are returned with a null component.
    """
    profile = saved(with_text_columns(docs, "n long, node long", described, ["doc_id"]))
    present = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    distinct = profile.where("n > 0 AND doc_id IS NOT NULL").groupBy("node", "n").agg(F.min("doc_id").alias("doc_id"))
    chosen = distinct.join(unshared_counts(present), "node", "left").where(F.coalesce("unshared", F.lit(0)) <= spare())
    nodes = saved(node_sets(present, chosen))
    lists = saved(short_lists(nodes))
    links = saved(verified(common_leaders(lists), nodes))
    more = across(list_leaders(lists), components(links))
    links = saved(links.union(verified(more, nodes)))
    links = links.union(saved(verified(crossing_pairs(lists, components(links)), nodes)))
    groups = components(links)
    joined = profile.join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    least = joined.where("n > 0").groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "_group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNull(), None).when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
