"""Vectorised tokenising and hashing of text columns inside Arrow batches.

Python tasks receive the UTF-8 bytes of many texts in one buffer.  The helpers
here find tokens and hash them with a handful of NumPy passes over that buffer,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.workspace import checkpoint_root, new_work_dir

#: Text bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


class Tokens(NamedTuple):
    """Tokens of many texts in order: text number, byte span in the buffer, hash, class."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    kind: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all input bits."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(_STEP), -1, 1 << 64)
    ones = np.ones(size, np.uint64)
    forward, back = ones.copy(), ones
    forward[1:], back[1:] = _STEP, np.uint64(inverse)
    return np.cumprod(forward), np.cumprod(back)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, for prefix hashes."""
    return _powers(max(SLICE_BYTES * 2, 1 << int(size).bit_length()))


#: A random 64-bit code for each byte value.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)

_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_CODES = BYTE_CODES[_LOWER]


def byte_classes(**chars: range | list[int]) -> np.ndarray:
    """Class of each byte value: 0 separates tokens, the n-th argument's bytes get class n."""
    classes = np.zeros(256, np.uint8)
    for number, values in enumerate(chars.values(), 1):
        classes[list(values)] = number
    return classes


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running polynomial hash; with ``span_hashes`` it gives the hash of any byte span."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


def tokenise(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, codes: np.ndarray = LOWER_CODES) -> Tokens:
    """Maximal runs of bytes of one class, never across texts; A-Z hash like a-z by default."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Tokens(none, none, none, none.astype(np.uint64), none.astype(np.uint8))
    kinds = classes[data]
    first = np.empty(len(data), bool)
    first[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=first[1:])
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.flatnonzero(first)
    ends = np.append(bounds[1:], len(data))
    used = kinds[bounds] > 0
    start, end = bounds[used], ends[used]
    row = np.searchsorted(offsets, start, side="right") - 1
    return Tokens(row, start, end, span_hashes(prefix_hashes(data, codes), start, end), kinds[start])


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive token hashes (also across texts)."""
    count = len(hashes) - width + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(width if count > 0 else 0):
        total = total * _STEP + hashes[k : k + count]
    return mixed(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = text_bytes(column)
        begin = 0
        while begin < len(column):
            end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, begin + 1), len(column))
            yield batch.slice(begin, end - begin)
            begin = end


def with_text_columns(
    docs: DataFrame, columns: str, compute: Callable[[pa.Array], dict], keep: list[str] | None = None
) -> DataFrame:
    """Adds columns computed from ``text`` to the kept ones (all by default).

    ``columns`` is their schema in DDL.  ``compute`` gets the texts of one slice,
    without nulls, and returns an array for each new column.  An existing column
    of the same name is replaced.
    """
    added = T.StructType.fromDDL(columns)
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.fieldNames()]
    schema = T.StructType([docs.schema[c] for c in names] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            new = compute(part.column("text").cast(pa.string()).fill_null(""))
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in names] + [pa.array(new[c]) if not isinstance(new[c], pa.Array) else new[c]
                                                   for c in added.fieldNames()],
                names=names + added.fieldNames(),
            )

    wanted = list(dict.fromkeys([*names, "text"]))
    return docs.select(*wanted).mapInArrow(run, schema)


def key_filter(keys: DataFrame, column: str, bits: int = 28) -> np.ndarray:
    """A bit for every slot that a 64-bit key of ``column`` falls in: 32 MB by default, however many keys there are.

    Sent to the tasks, it keeps most rows that no join would match out of the
    shuffle.  It never drops a wanted key and lets some others through, so an exact
    join or count has to follow.
    """
    slot = f"({column} & {(1 << bits) - 1})"
    words = keys.groupBy(F.expr(f"cast(shiftright({slot}, 6) AS int)").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({slot} & 63 AS int)))").alias("bits")
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    for part in words.select("word", "bits").toArrow().to_batches():
        table[part.column("word").to_numpy()] = part.column("bits").to_numpy()
    return table.view(np.uint64)


def passing(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through."""
    slot = keys.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def saved(df: DataFrame) -> DataFrame:
    """Cuts lineage by a checkpoint in the session's shared folder, so a lost executor repeats little."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
    """Like ``saved``, but as Parquet: smaller, with columns read as needed, and without the partitioning.

    Writing and reading hold many rows in memory, which is too much for rows of many megabytes;
    ``rows_at_once`` bounds their number.
    """
    path = f"{new_work_dir(df.sparkSession, 'corpus-step')}/rows"
    writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
