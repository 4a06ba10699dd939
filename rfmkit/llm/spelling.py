"""Spelling variants: groups words of a corpus that are one typing error apart.

The vocabulary is searched with a bit-sliced position index.  For every position and
letter, one bit per word says whether the word has that letter there.  Reading a
query letter by letter, a few bit operations keep the set of words without an error
so far and the sets with one, for all words of the index at the same time; a letter
that the query has in addition shifts the position that is compared.

One error leaves the first or the second half of a word untouched.  So words meet
only where they share a half, and the index is cut into blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.texts import saved, slices, stored

#: Maximal runs of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of an index block, and queries that one task puts to it.
INDEX_BLOCK, QUERY_BLOCK = 4096, 8192
#: Distinct words that a task gathers before it hands them on.
GATHERED = 500_000


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Columns word and n: the words of all texts, A-Z in lower case, that are long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for part in slices(batches):
            for text in part.column("text").to_pylist():
                # Only A-Z change as bytes.
                counts.update(WORD.findall(text.encode().lower().decode()) if text else [])
            if len(counts) >= GATHERED:
                yield rows()
                counts.clear()
        yield rows()

    every = docs.select("text").mapInArrow(run, "word string, n long").where(F.char_length("word") >= min_chars)
    return every.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters(words: pd.Series, length: int) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def position_bits(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters at one position, and for each the words that have it as bits; the last row is for all other letters."""
    present = np.unique(column)
    bits = np.zeros((len(present) + 1, -(-len(column) // 64) * 8), np.uint8)
    packed = np.packbits(column == present[:, None], axis=1, bitorder="little")
    bits[:-1, : packed.shape[1]] = packed
    return present, bits.view(np.uint64)


def having(index: tuple[np.ndarray, np.ndarray], letter: np.ndarray) -> np.ndarray:
    """For each query letter the words that have it at the indexed position."""
    present, bits = index
    at = np.minimum(np.searchsorted(present, letter), len(present) - 1)
    return bits[np.where(present[at] == letter, at, len(present))]


def one_error(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) of rows that differ by one replaced letter, or by one more in the query.

    All queries have one length, and all words have that length or one less.
    """
    length, longer = words.shape[1], queries.shape[1] > words.shape[1]
    clean = np.full((len(queries), -(-len(words) // 64)), ~np.uint64(0))
    wrong, before = np.zeros_like(clean), None
    for place in range(queries.shape[1]):
        letter = queries[:, place]
        here = position_bits(words[:, place]) if place < length else None
        same = having(here, letter) if here else None
        if longer:
            # Either the letter too many is this one, or it came before and the query is a place ahead.
            wrong = clean | (wrong & having(before, letter) if before else wrong)
        else:
            wrong = (wrong & same) | (clean & ~same)
        if here:
            clean = clean & same
        before = here
    query, block = np.nonzero(wrong)
    bits = np.unpackbits(wrong[query, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    query, word = query[at], block[at] * 64 + bit
    real = word < len(words)
    return query[real], word[real]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n) of words (word, n) that are one inserted, deleted or replaced letter apart."""
    sized = stored(words.select("word", "n", F.char_length("word").alias("chars")))
    half = F.floor(F.col("length") / 2).cast("int")
    rest = (F.col("length") - half).cast("int")
    keys = F.array(F.xxhash64(F.lit(0), F.left("word", half)), F.xxhash64(F.lit(1), F.right("word", rest)))
    # Buckets of halves for each length, so that an index block is about full.
    buckets = sized.groupBy(F.col("chars").alias("length")).agg(F.ceil(F.count("*") * 2 / INDEX_BLOCK).alias("buckets"))

    def placed(lengths) -> DataFrame:
        at = sized.select("word", "n", F.explode(lengths).alias("length")).select("word", "n", "length", F.explode(keys).alias("key"))
        return at.join(buckets, "length").select("word", "n", "length", F.pmod("key", "buckets").alias("bucket")).distinct()

    index = placed(F.array("chars"))
    queries = placed(F.array("chars", F.col("chars") - 1))
    by = ["length", "bucket"]
    # A bucket with more words than planned, such as those of one common half, is cut into blocks by turns of queries.
    blocks = index.groupBy(by).agg(F.ceil(F.count("*") / (2 * INDEX_BLOCK)).cast("int").alias("blocks"))
    turns = queries.groupBy(by).agg(F.ceil(F.count("*") / (2 * QUERY_BLOCK)).cast("int").alias("turns"))
    grid = saved(blocks.join(turns, by))
    dealt = lambda n: F.pmod(F.xxhash64(F.lit(2), "word"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(grid, by).withColumn("turn", dealt("turns")).withColumn("block", every("blocks")).select(
        *(F.col(c).alias(f"asked_{c}") for c in ("length", "bucket", "block", "turn", "word", "n")))
    right = index.join(grid, by).withColumn("block", dealt("blocks")).withColumn("turn", every("turns")).drop("blocks", "turns")

    def search(asked: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        pairs = [pd.DataFrame({"word": [], "near": [], "near_n": []})]
        if len(asked) and len(listed):
            length = int(listed["length"].iat[0])
            word, n = listed["word"].to_numpy(), listed["n"].to_numpy()
            rows = letters(listed["word"], length)
            for chars, some in asked.groupby(asked["asked_word"].str.len()):
                query, found = one_error(letters(some["asked_word"], chars), rows)
                one, its_n = some["asked_word"].to_numpy()[query], some["asked_n"].to_numpy()[query]
                pairs.append(pd.DataFrame({"word": one, "near": word[found], "near_n": n[found]}))
                if chars > length:
                    pairs.append(pd.DataFrame({"word": word[found], "near": one, "near_n": its_n}))
        return pd.concat(pairs)

    by = [*by, "block", "turn"]
    return left.groupBy([f"asked_{c}" for c in by]).cogroup(right.groupBy(by)).applyInPandas(search, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Columns word and root from (word, form): where following the forms ends.

    Every pass doubles the steps taken.  A form is at least twice as frequent as its
    word, so few passes reach the end of every chain.
    """
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Adds form, root, n_near and form_n to distinct words with their counts (word, n).

    ``n_near`` counts the words that one inserted, deleted or replaced letter makes of
    a word.  Its ``form`` is the most frequent of them (of equal ones the first in
    code-point order) if that is at least ``ratio`` (2 or more) times as frequent as the word
    itself, else null; ``form_n`` is the form's count.  ``root`` is where following the
    forms ends, the word itself if it has none.  An empty table gives an empty result.
    """
    words = saved(words.where("word IS NOT NULL").select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    judged = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
