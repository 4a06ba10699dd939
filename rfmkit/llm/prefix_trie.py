"""Prefix trie of conversations, measured with an Euler tour.

Conversations that begin with the same turns share a path from the root.  The trie
is walked once around: every node has an arc that enters it and one that leaves it,
each pointing to the next.  Ranking that list gives the sums of what lies before
every arc, and a subtree's total is the difference between its two arcs.

The list is ranked by contraction.  In each round arcs absorb their successors
where a hash has a local minimum, about a third of all, so the work over all rounds
is proportional to the number of arcs.  The absorbed arcs get their sums in reverse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rfmkit.llm.texts import saved, stored

#: Number of the root; other nodes are numbered by a hash of their turns.
ROOT = 0
#: Arcs left when contraction stops; so few are ranked at once.
FEW = 4096
#: Groups that the children of one node are dealt to, so that no task orders them all.
DEALT = 256
#: Conversation ids of one run of this length are joined to text together.
ID_RUN = 1 << 16


def placed_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, its node, the node before it, its length and whether it is the last."""
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("said"),
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A set of (place, turn) pairs fixes the sequence, so their hashes can be combined in any order.
    path = said.withColumn("depth", F.row_number().over(order).cast("long")).withColumn(
        "path", F.bit_xor(F.xxhash64("depth", "said")).over(so_far)).withColumn("node", F.xxhash64("depth", "path"))
    return path.select(
        "conv_id", "depth", "node", F.coalesce(F.lag("node").over(order), F.lit(ROOT).cast("long")).alias("parent"), "chars",
        F.lead("node").over(order).isNull().alias("last"),
    )


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """The tour as a list: arc, next (null at its end), leaves and saved of the node it enters.

    A node is entered by the arc of its own number and left by that number's complement.
    """
    group = F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(DEALT))
    children = nodes.where(F.col("node") != ROOT).select("parent", "node", group.alias("group"))
    inside = Window.partitionBy("parent", "group").orderBy("node")
    groups = children.groupBy("parent", "group").agg(F.min("node").alias("first"))
    between = Window.partitionBy("parent").orderBy("group")
    groups = groups.select("parent", "group", F.lead("first").over(between).alias("following"), "first", F.row_number().over(between).alias("n"))
    siblings = children.withColumn("sibling", F.lead("node").over(inside)).join(groups, ["parent", "group"]).select(
        "node", F.coalesce("sibling", "following").alias("sibling"))
    firsts = groups.where("n = 1").select(F.col("parent").alias("node"), F.col("first").alias("child"))
    linked = nodes.join(siblings, "node", "left").join(firsts, "node", "left")
    leave = lambda node: F.bitwise_not(F.col(node))
    enter = F.struct(
        F.col("node").alias("arc"), F.coalesce("child", leave("node")).alias("next"),
        F.col("child").isNull().cast("long").alias("leaves"), F.col("saved").alias("saved"),
    )
    out = F.struct(
        leave("node").alias("arc"), F.coalesce("sibling", leave("parent")).alias("next"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"),
    )
    return linked.select(F.inline(F.array(enter, out)))


def list_sums(arcs: DataFrame, few: int = FEW) -> DataFrame:
    """For every arc of one list (arc, next, leaves, saved): the leaves and saved of all arcs before it."""
    rank = lambda arc, turn: F.xxhash64(F.lit(turn), arc)
    left, absorbed = saved(arcs), []
    while left.count() > few:
        turn = len(absorbed)
        falls = F.col("next").isNotNull() & (rank("arc", turn) > rank("next", turn))
        takers = left.where(falls).select(*(F.col(c).alias(f"{c}_a") for c in left.columns))
        others = left.where(~falls)
        met = saved(takers.join(others, F.col("next_a") == F.col("arc"), "full"))
        both = F.col("arc_a").isNotNull() & F.col("arc").isNotNull()
        absorbed.append(met.where(both).select("arc", F.col("arc_a").alias("owner"), F.col("leaves_a").alias("leaves"), F.col("saved_a").alias("saved")))
        left = met.select(
            F.coalesce("arc_a", "arc").alias("arc"), F.when(F.col("arc").isNull(), F.col("next_a")).otherwise(F.col("next")).alias("next"),
            *((F.coalesce(f"{c}_a", F.lit(0)) + F.coalesce(c, F.lit(0))).alias(c) for c in ("leaves", "saved")),
        )
    sums = arcs.sparkSession.createDataFrame(walk(left.collect()), "arc long, leaves long, saved long")
    for part in reversed(absorbed):
        owner = sums.select(F.col("arc").alias("owner"), F.col("leaves").alias("before"), F.col("saved").alias("saved_before"))
        later = part.join(owner, "owner").select("arc", (F.col("leaves") + F.col("before")).alias("leaves"), (F.col("saved") + F.col("saved_before")).alias("saved"))
        sums = saved(sums.union(later))
    return sums


def walk(arcs: list) -> list[tuple[int, int, int]]:
    """Sums before each arc of a short list."""
    by_arc = {a["arc"]: a for a in arcs}
    at = next(iter(by_arc.keys() - {a["next"] for a in arcs}), None)
    leaves, saved_sum, sums = 0, 0, []
    while at is not None:
        sums.append((at, leaves, saved_sum))
        leaves, saved_sum, at = leaves + by_arc[at]["leaves"], saved_sum + by_arc[at]["saved"], by_arc[at]["next"]
    return sums


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and comma-joined, fed piece by piece."""
    run = F.floor(F.col("conv_id") / ID_RUN)
    pieces = ends.groupBy("node", run.alias("run")).agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for number, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if number == node:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = number, hashlib.sha256(ids.encode())
            yield rows(done)
        if state is not None:
            yield rows([(node, state.hexdigest())])

    def rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(digest, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by ``turn``, null first; equal turns in a fixed order of their content.
    Null roles and texts count as empty, rows without a conv_id are left out and
    repeated rows are turns of their own.  ``conversations`` may name (conv_id) those
    that have no turns; they belong to the root alone.  Without any conversation the
    result is empty.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in the subtree, the node itself included),
    saved_tokens (characters that members after the first need not store, over the
    subtree) and ends_sha256 (digest of the members that end here).
    """
    placed = stored(placed_turns(turns))
    known = placed.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast(placed.schema["conv_id"].dataType)).where("conv_id IS NOT NULL"))
    known = known.distinct()
    below = placed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("chars").alias("chars"),
    )
    null: Column = F.lit(None).cast("long")
    top = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).cast("long").alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), null.alias("parent"), "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = stored(top.unionByName(below).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))

    sums = list_sums(tour_arcs(nodes))
    enter = sums.select(F.col("arc").alias("node"), F.col("leaves").alias("leaves_in"), F.col("saved").alias("saved_in"))
    leave = sums.select(F.bitwise_not("arc").alias("node"), F.col("leaves").alias("leaves_out"), F.col("saved").alias("saved_out"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = placed.where("last").select("node", "conv_id")
    turnless = known.join(ends.select("conv_id"), "conv_id", "left_anti").select(F.lit(ROOT).cast("long").alias("node"), "conv_id")
    return (
        nodes.drop("saved").join(enter, "node").join(leave, "node").join(children, "node", "left")
        .join(parents, "parent", "left").join(id_digests(ends.union(turnless)), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            (F.col("leaves_out") - F.col("leaves_in")).alias("n_leaves"), (F.col("saved_out") - F.col("saved_in")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
