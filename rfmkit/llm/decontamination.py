"""Benchmark decontamination: finds benchmark passages inside documents.

An item is cut into windows of ``window`` consecutive words; a shorter item is one
window.  A document is contaminated where a whole window occurs in it.

The search is a prefix-filtered join.  Every window is a set of word shingles of
which a containing document needs all, so the rarest one is enough to find it.
Document frequencies are counted over all documents, the windows' rarest shingles
are looked up in the documents, the shingle's place in the window says where the
window would have to lie, and the words there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.texts import (
    byte_classes,
    key_filter,
    passing,
    saved,
    sequence_hashes,
    slices,
    text_bytes,
    tokenise,
    with_text_columns,
)

CLASSES = byte_classes(word=[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Words in a shingle; items with fewer words use one shingle of all of them.
SHINGLE = 3


def shingles(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of each shingle that lies within one text."""
    whole = sequence_hashes(hashes, width)
    inside = np.flatnonzero(row[: len(whole)] == row[width - 1 :]) if len(whole) else np.zeros(0, np.int64)
    return inside, whole[inside].view(np.int64)


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row for each shingle of each window: item_id, the window's words, shingle hash, width and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            items, (data, offsets) = part.column("item_id").to_pylist(), text_bytes(part.column("text"))
            tokens = tokenise(data, offsets, CLASSES)
            rows: list[tuple] = []
            for at, item in enumerate(items):
                own = np.flatnonzero(tokens.row == at)
                if not len(own):
                    continue
                size, width = min(window, len(own)), min(SHINGLE, len(own))
                words = [data[a:b].tobytes().decode().translate(LOWER) for a, b in zip(tokens.start[own], tokens.end[own])]
                _, hashes = shingles(tokens.hash[own], tokens.row[own], width)
                for begin in range(len(own) - size + 1):
                    text = " ".join(words[begin : begin + size])
                    rows += [(item, text, size, int(hashes[begin + k]), width, k) for k in range(size - width + 1)]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (part.column("item_id").type, pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32()))],
                names=["item_id", "words", "size", "shingle", "width", "place"],
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, words string, size int, shingle long, width int, place int"
    return benchmark.where("item_id IS NOT NULL").select("item_id", "text").mapInArrow(run, schema)


LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_frequencies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Number of occurrences in all documents of each wanted shingle, summed in the tasks first."""
    shared = docs.sparkSession.sparkContext.broadcast((key_filter(wanted, "shingle"), widths(wanted)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, used = shared.value
        for part in slices(batches):
            tokens = tokenise(*text_bytes(part.column("text")), CLASSES)
            for width in used:
                _, found = shingles(tokens.hash, tokens.row, width)
                values, counts = np.unique(found[passing(bits, found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["shingle", "n"])

    found = docs.select("text").mapInArrow(run, "shingle long, n long")
    return found.groupBy("shingle").agg(F.sum("n").alias("n"))


def widths(table: DataFrame) -> list[int]:
    return sorted(r.width for r in table.select("width").distinct().collect())


def rarest_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The rarest shingle of each window; ties go to the first in the window."""
    counted = windows.join(shingle_frequencies(docs, windows), "shingle")
    parts = counted.groupBy("item_id", "words", "size", "width").agg(
        F.count("*").alias("found"), F.min(F.struct("n", "place", "shingle")).alias("rarest")
    )
    # A window with a shingle that no document holds occurs nowhere.
    return parts.where("found = size - width + 1").select("item_id", "words", "size", "width", "rarest.place", "rarest.shingle")


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` plus n_words, and hits: an array of (item_id, begin, end) word ranges, end exclusive.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.
    A null or empty text has no words and no hits, and an item without words or
    without an id matches nothing.  Equal rows and equal items are each reported.
    Existing columns named n_words or hits are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_words", "hits")]
    windows = saved(rarest_shingles(docs, saved(item_windows(benchmark, window).distinct())))
    shared = docs.sparkSession.sparkContext.broadcast((key_filter(windows, "shingle"), widths(windows)))

    def probe(texts: pa.Array) -> dict:
        """Places of possible windows with the words around them, for each text."""
        bits, used = shared.value
        data, offsets = text_bytes(texts)
        tokens = tokenise(data, offsets, CLASSES)
        first = np.searchsorted(tokens.row, np.arange(len(texts) + 1))
        near: list[list[dict]] = [[] for _ in range(len(texts))]
        for width in used:
            at, found = shingles(tokens.hash, tokens.row, width)
            chosen = passing(bits, found)
            for word, shingle in zip(at[chosen].tolist(), found[chosen].tolist()):
                row = int(tokens.row[word])
                begin, end = max(word - window, first[row]), min(word + window, first[row + 1])
                words = [data[a:b].tobytes().decode() for a, b in zip(tokens.start[begin:end], tokens.end[begin:end])]
                near[row].append({"shingle": shingle, "at": int(word - first[row]), "before": int(word - begin),
                                  "around": " ".join(words).translate(LOWER)})
        return {"n_words": np.diff(first), "near": pa.array(near, NEAR)}

    NEAR = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.string())]))
    ddl = "n_words long, near array<struct<shingle: long, at: long, before: long, around: string>>"
    probed = saved(with_text_columns(docs.select(F.struct(*names).alias("_row"), "text"), ddl, probe, ["_row"])
                   .withColumn("_key", F.monotonically_increasing_id()))
    places = probed.select("_key", F.inline("near")).join(windows, "shingle")
    begin = F.col("before") - F.col("place")
    there = F.slice(F.split("around", " "), (F.greatest(begin, F.lit(0)) + 1).cast("int"), F.col("size"))
    hits = places.where((begin >= 0) & (F.array_join(there, " ") == F.col("words"))).select(
        "_key", "item_id", (F.col("at") - F.col("place")).alias("begin"), (F.col("at") - F.col("place") + F.col("size")).alias("end")
    )
    grouped = hits.groupBy("_key").agg(F.collect_set(F.struct("item_id", "begin", "end")).alias("hits"))
    return probed.join(grouped, "_key", "left").select("_row.*", "n_words", F.coalesce("hits", F.array()).alias("hits"))


def covered(ranges: str) -> Column:
    """Number of places covered by an array of (begin, end) structs, overlaps counted once."""
    return F.expr(
        f"aggregate(array_sort(transform({ranges}, h -> struct(h.begin, h.end))), struct(0L AS n, 0L AS upto), "
        "(s, h) -> struct(s.n + greatest(h.end - greatest(h.begin, s.upto), 0L) AS n, greatest(s.upto, h.end) AS upto), s -> s.n)"
    )
