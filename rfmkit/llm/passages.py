"""Removing passages that an earlier document already has, by sampled suffix sorting.

A byte goes if a string of ``SPAN`` bytes that covers it also starts in a document
with a smaller doc_id.  Sorting every suffix of the corpus would answer that;
instead only sampled suffixes are sorted and the others follow from them:

1. Every string of SPAN bytes is anchored at the GRAM-byte piece in it that hashes
   lowest.  Equal strings have equal anchors, and neighbouring strings mostly share
   theirs, so about one position in thirteen is an anchor.
2. Anchors that only one document has are dropped.
3. Equal surroundings of the rest are merged, keeping their first document.  Where
   an anchor has different ones, these are sorted by anchor and document in Spark's
   external sort and their strings are compared.
4. Every document looks up the surroundings it contains and cuts what is covered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.llm.texts import (
    key_filter,
    mixed,
    passing,
    powers,
    prefix_hashes,
    slices,
    span_hashes,
    stored,
    text_bytes,
)

SPAN, GRAM = 50, 24


class Runs(NamedTuple):
    """Neighbouring SPAN-byte strings with one anchor: text, first string, number of strings, anchor, whole content."""

    row: np.ndarray
    begin: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """All SPAN-byte strings of the texts, by anchor; hashes are signed as Spark's are."""
    if len(data) < SPAN:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    sums = prefix_hashes(data)
    grams = sums[GRAM:] - sums[:-GRAM]
    grams *= powers(len(data))[1][: len(grams)]
    grams = mixed(grams)
    # The position in the low bits makes the first of equal pieces the anchor.
    low = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    have, width = 1, SPAN - GRAM + 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    at = low.astype(np.uint32)
    # A string that would reach into the next text belongs to none.
    change = np.empty(len(at) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(at[1:], at[:-1], out=change[1:-1])
    edges = np.concatenate([offsets[:-1], np.maximum(offsets[1:] - SPAN + 1, offsets[:-1])])
    change[edges[edges < len(at)]] = True
    bounds = np.flatnonzero(change)
    begin, end = bounds[:-1], bounds[1:]
    row = np.searchsorted(offsets, begin, side="right") - 1
    inside = begin + SPAN <= offsets[row + 1]
    row, begin, end = row[inside], begin[inside], end[inside]
    content = span_hashes(sums, begin, end + SPAN - 1)
    return Runs(row, begin, end - begin, grams[at[begin]].view(np.int64), content.view(np.int64))


#: Anchors are told apart by this many low bits when looking for shared ones; a mix-up only lets more through.
SLOT_BITS = 40
#: Anchors that a task gathers before it sends them on.
GATHERED = 1 << 20


def packed_slots(slots: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Sorted slots by bucket as differences, bytes of equal weight together: three bytes a slot once compressed."""
    bounds = np.searchsorted(slots, (np.arange(buckets + 1) << SLOT_BITS) // buckets)
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        steps = np.diff(slots[bounds[bucket] : bounds[bucket + 1]], prepend=0)
        yield bucket, steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_slots(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def shared_anchors(docs: DataFrame) -> np.ndarray:
    """Filter with a bit for every anchor that at least two documents have; a few others pass too."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sent(anchors: list[np.ndarray]) -> pa.RecordBatch:
        rows = list(packed_slots(np.sort(np.concatenate(anchors)), buckets))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "packed"]
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches):
            runs = anchored_runs(*text_bytes(part.column("text")))
            ids, slots = part.column("doc_id").to_numpy()[runs.row], runs.anchor & ((1 << SLOT_BITS) - 1)
            order = np.lexsort((ids, slots))
            ids, slots = ids[order], slots[order]
            # Once per document, and at most twice per slice, which is enough to be shared.
            new = np.append(True, (np.diff(slots) != 0) | (np.diff(ids) != 0))[: len(slots)]
            slots = slots[new]
            held.append(slots[np.append([True, True], slots[2:] != slots[:-2])[: len(slots)]])
            if sum(map(len, held)) >= GATHERED:
                yield sent(held)
                held = []
        if held:
            yield sent(held)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots that were sent at least twice; rows come sorted by bucket."""
        held, current = [], None
        for batch in batches:
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed")):
                if bucket != current and held:
                    yield twice(held)
                    held = []
                current = bucket
                held.append(unpacked_slots(packed.as_py()))
        if held:
            yield twice(held)

    def twice(parts: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(np.concatenate(parts))
        return pa.RecordBatch.from_arrays([pa.array(np.unique(slots[1:][slots[1:] == slots[:-1]]))], names=["slot"])

    sorted_slots = docs.mapInArrow(gather, "bucket int, packed binary").repartition("bucket").sortWithinPartitions("bucket")
    return key_filter(sorted_slots.mapInArrow(repeated, "slot long"), "slot")


def shared_contents(docs: DataFrame, bits) -> DataFrame:
    """Every distinct content around shared anchors, with the first and the last document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs = anchored_runs(*text_bytes(part.column("text")))
            used = passing(bits.value, runs.anchor)
            ids = part.column("doc_id").to_numpy()[runs.row[used]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.anchor[used]), pa.array(runs.content[used]), pa.array(ids)], names=["anchor", "content", "doc_id"]
            )

    return docs.mapInArrow(run, "anchor long, content long, doc_id long").groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )


def surroundings(docs: DataFrame, contents: DataFrame) -> DataFrame:
    """The bytes around anchors that have several contents, brought together by anchor.

    Only the first document of a content sends them.
    """
    several = contents.withColumn("n", F.count("content").over(Window.partitionBy("anchor"))).where("n > 1")
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(several.select(F.expr("content ^ first").alias("key")), "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            runs = anchored_runs(data, offsets)
            ids = part.column("doc_id").to_numpy()[runs.row]
            used = np.flatnonzero(passing(bits.value, runs.content ^ ids))
            # Once per slice and content, so repeats within a document don't pile up on one task.
            used = used[np.lexsort((ids[used], runs.content[used]))]
            used = used[np.append(True, np.diff(runs.content[used]) != 0)[: len(used)]]
            texts = [data[a : a + n + SPAN - 1].tobytes() for a, n in zip(runs.begin[used].tolist(), runs.count[used].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.anchor[used]), pa.array(runs.content[used]), pa.array(ids[used]), pa.array(texts, pa.binary())],
                names=["anchor", "content", "doc_id", "bytes"],
            )

    return docs.mapInArrow(run, "anchor long, content long, doc_id long, bytes binary").repartition("anchor")


def covered_strings(rows: DataFrame) -> DataFrame:
    """For each content: its first document, and a bit for each of its strings that an even earlier one has."""

    def judge(part: pa.Table) -> pa.RecordBatch:
        """``part`` holds whole anchors, sorted by anchor, content and document."""
        anchor, content, ids = (part.column(c).to_numpy() for c in ("anchor", "content", "doc_id"))
        first = np.flatnonzero(np.append(True, (np.diff(content) != 0) | (np.diff(anchor) != 0)))
        anchor, content, ids = anchor[first], content[first], ids[first]
        texts = part.column("bytes").take(pa.array(first)).combine_chunks()
        data, offsets = text_bytes(texts.cast(pa.binary()).view(pa.string()))
        count = np.diff(offsets) - SPAN + 1
        owner = np.repeat(np.arange(len(first)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begin = offsets[owner] + place
        strings = span_hashes(prefix_hashes(data), begin, begin + SPAN)
        order = np.lexsort((ids[owner], strings))
        groups = np.flatnonzero(np.append(True, np.diff(strings[order]) != 0))
        least = np.repeat(ids[owner[order[groups]]], np.diff(np.append(groups, len(order))))
        early = order[least < ids[owner[order]]]
        mask = np.zeros(len(first), np.int64)
        np.bitwise_or.at(mask, owner[early], np.int64(1) << place[early])
        return pa.RecordBatch.from_arrays([pa.array(content), pa.array(ids), pa.array(mask)], names=["content", "first", "mask"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            anchor = batch.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last or (held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
                yield judge(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield judge(pa.Table.from_batches(held))

    return rows.sortWithinPartitions("anchor", "content", "doc_id").mapInArrow(run, "content long, first long, mask long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` plus n_bytes, n_removed, n_spans, kept (the bytes that are left) and kept_sha256.

    Texts are judged as UTF-8 on the input, not on what is left of it, and matches
    never cross documents.  A null text counts as empty.  Rows without a doc_id keep
    everything and take nothing from others; rows that share a doc_id take nothing
    from each other.  ``kept`` is binary, since a cut may fall inside a character.
    Existing columns of these names are replaced.
    """
    present = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    bits = docs.sparkSession.sparkContext.broadcast(shared_anchors(present))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs = anchored_runs(*text_bytes(part.column("text")))
            used = passing(bits.value, runs.anchor)
            ids = part.column("doc_id").to_numpy()[runs.row[used]]
            yield pa.RecordBatch.from_arrays([pa.array(runs.content[used]), pa.array(ids)], names=["content", "doc_id"])

    whole = stored(shared_contents(present, bits))
    partly = covered_strings(surroundings(present, whole)).where("mask <> 0")
    judged = stored(whole.where("first < last").select("content", "first", F.lit(0).cast("long").alias("mask")).union(partly))
    held = present.mapInArrow(contents, "content long, doc_id long")
    # In a later document everything goes that the first one has; in the first, what its mask says.
    gone = held.join(judged, "content").where("doc_id > first OR mask <> 0").groupBy("doc_id").agg(
        F.collect_set(F.struct("content", F.when(F.col("doc_id") > F.col("first"), F.lit(-1)).otherwise(F.col("mask")).alias("mask"))).alias("_gone")
    )
    added = "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    names = [c for c in docs.columns if c not in {part.split()[0] for part in added.split(", ")}]
    # The text travels once, beside the other columns.
    others = F.struct(*(c for c in names if c != "text")).alias("_row")
    joined = docs.select(others, F.col("doc_id").cast("long").alias("doc_id"), "text").join(gone, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            runs, lists = anchored_runs(data, offsets), part.column("_gone")
            first = np.searchsorted(runs.row, np.arange(len(part) + 1))
            rows = []
            for at in range(len(part)):
                text, own = data[offsets[at] : offsets[at + 1]], slice(first[at], first[at + 1])
                edges = np.zeros(len(text) + 1, np.int64)
                if lists[at].is_valid:
                    known, mask = lists[at].values.flatten()
                    known, mask = known.to_numpy(), mask.to_numpy()
                    order = np.argsort(known)
                    place = np.minimum(np.searchsorted(known, runs.content[own], sorter=order), len(known) - 1)
                    hit = known[order[place]] == runs.content[own]
                    begins = runs.begin[own][hit] - offsets[at]
                    for begin, count, bits_set in zip(begins, runs.count[own][hit], mask[order[place[hit]]]):
                        if bits_set == -1:
                            edges[begin] += 1
                            edges[begin + count + SPAN - 1] -= 1
                        else:
                            for k in range(count):
                                if bits_set >> k & 1:
                                    edges[begin + k] += 1
                                    edges[begin + k + SPAN] -= 1
                removed = np.cumsum(edges[:-1]) > 0
                kept = text[~removed].tobytes()
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                rows.append((len(text), int(removed.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("_row"), part.column("text"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
                names=["_row", "text", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    row_type = joined.schema["_row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"_row {row_type}, text string, {added}").select(
        *(c if c == "text" else f"_row.`{c}`" for c in names), *(c.split()[0] for c in added.split(", "))
    )
