"""Line dedup: removes lines that repeat, exactly or within a few edits, anywhere in the corpus.

The first of a set of equal lines stays; first means smallest doc_id, then place in
the document.  A line of at least ``MIN_CHARS`` characters also goes if an earlier
line can be turned into it by at most ``EDITS`` edits.

Near lines are found by a segment-partition join.  Of EDITS + 1 segments of a line
at least one survives EDITS edits, so lines are looked up by their segments.  The
cut points depend only on a band of lengths, so both lines cut alike; a segment is
looked for only where the edits before it or after it could have moved it.
Everything is SQL expressions over built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.texts import saved, stored

EDITS = 2
MIN_CHARS = 20
#: Lines whose lengths fall in one band of this many characters share cut points.
BAND = 16
#: Lines on a list longer than this are looked up by their outlines, which cut them into so many pieces.
CROWD, PIECES = 64, 8


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def segments(line: Column, chars: Column, edits: int) -> Column:
    """Array of (key, indexed): hashes of the line's segments, and of their possible shifted places.

    Only unshifted segments of the line's own length band are indexed; the others
    are looked up.  Segments of the first half count from the start of the line and
    the rest from its end, where fewer edits can have moved them.
    """
    own = F.floor(chars / BAND).cast("int")
    bands = F.array_distinct(F.array(own, F.floor((chars - edits) / BAND).cast("int")))

    def of_band(band: Column) -> Column:
        width = F.floor(band * BAND / (edits + 1)).cast("int")
        found = []
        for part in range(edits + 1):
            moves = min(part, edits - part)
            for move in range(-moves, moves + 1):
                from_start = part <= edits // 2
                begin = width * part + move + 1 if from_start else chars - width * (edits + 1 - part) + move + 1
                key = F.xxhash64(band, F.lit(part), F.substring(line, begin, width))
                found.append(F.struct(key.alias("key"), ((band == own) & F.lit(move == 0)).alias("indexed")))
        return F.array(*found)

    return F.flatten(F.transform(bands, of_band))


def outlines(line: Column, chars: Column, edits: int) -> Column:
    """Array of (key, indexed) like ``segments``, but each key is a hash of all but two pieces of the line.

    Up to two edits leave alone what is before the first, between them and after the
    last, where only the part between can have moved, by one place.  So near lines share
    an outline, while lines that merely have a passage in common rarely do.
    """
    own = F.floor(chars / BAND).cast("int")
    bands = F.array_distinct(F.array(own, F.floor((chars - edits) / BAND).cast("int")))

    def of_band(band: Column) -> Column:
        width = F.floor(band * BAND / PIECES).cast("int")
        found = []
        for first, last in combinations(range(PIECES), 2):
            between = last - first - 1
            for move in (-1, 0, 1) if between else (0,):
                middle = F.substring(line, width * (first + 1) + move + 1, width * between)
                key = F.xxhash64(
                    band, F.lit(first), F.lit(last), F.left(line, width * first), middle, F.right(line, width * (PIECES - 1 - last)))
                found.append(F.struct(key.alias("key"), ((band == own) & F.lit(move == 0)).alias("indexed")))
        return F.array(*found)

    return F.array_distinct(F.flatten(F.transform(bands, of_band)))


def trimmed(a: Column, b: Column, chars: Column, edits: int) -> Column:
    """(a, b) without most of their common beginning and end, which no edit distance depends on."""
    # Halving steps from the greatest possible length on, so that less than 8 common characters are left.
    steps = F.array(*(F.lit(1 << k) for k in range(30, 2, -1)))
    start = F.struct(a.alias("a"), b.alias("b"), chars.alias("left"))

    def cut(from_end: bool):
        def step(state: Column, size: Column) -> Column:
            same = F.right(state["a"], size) == F.right(state["b"], size) if from_end else F.left(state["a"], size) == F.left(state["b"], size)
            rest = [
                F.left(state[c], F.length(state[c]) - size) if from_end else F.right(state[c], F.length(state[c]) - size)
                for c in ("a", "b")
            ]
            shorter = F.struct(rest[0].alias("a"), rest[1].alias("b"), (state["left"] - size).alias("left"))
            return F.when((state["left"] - size >= 2 * edits) & same, shorter).otherwise(state)
        return step

    return F.aggregate(steps, F.aggregate(steps, start, cut(False)), cut(True))


def middles_agree(a: Column, b: Column, edits: int) -> Column:
    """False only for trimmed strings that are more than ``edits`` edits apart.

    Trimming leaves a difference among the first 8 characters and one among the
    last 8.  Each takes an edit, so of edits - 1 pieces in between one is untouched.
    """
    margin, pieces = 16, max(edits - 1, 1)
    width = F.floor((F.length(a) - 2 * margin) / pieces).cast("int")
    same = F.lit(False)
    for piece in range(pieces):
        begin = width * piece + margin + 1
        for move in range(-edits, edits + 1):
            same = same | (F.substring(a, begin, width) == F.substring(b, begin + move, width))
    return (F.length(a) < 3 * margin + 2 * edits) | same


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two character arrays is at most ``edits``; neither may be shorter than that.

    Only the 2 * edits + 1 diagonals around the main one matter.  One integer holds
    the vertical differences of a column inside that band, and a few bit operations
    give those of the next column.
    """
    top, mask = 2 * edits, (1 << (2 * edits + 1)) - 1
    rows, columns = F.size(a), F.size(b)

    def matches(char: Column, at: Column) -> Column:
        bits = [F.when(F.get(a, at - edits + d) == char, F.lit(1 << d)).otherwise(0) for d in range(top + 1)]
        total = bits[0]
        for bit in bits[1:]:
            total = total + bit
        return F.struct(total.cast("long").alias("match"), (at + 1).alias("column"))

    def bits_not(x: Column) -> Column:
        return F.bitwise_not(x).bitwiseAND(F.lit(mask).cast("long"))

    def step(s: Column, c: Column) -> Column:
        """Diagonal zeros first, as a field of their own, so that they are computed once."""
        up, down, match = s["up"], s["down"], c["match"]
        zero = ((match.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(match).bitwiseOR(down).bitwiseAND(F.lit(mask).cast("long"))
        return computed_once(zero, lambda z: after(z, up, down, s["score"], c["column"]))

    def after(zero: Column, up: Column, down: Column, score: Column, column: Column) -> Column:
        plus, minus = down.bitwiseOR(bits_not(zero.bitwiseOR(up))), zero.bitwiseAND(up)
        moved = F.shiftright(zero, 1)
        last = F.greatest(rows - column + edits, F.lit(0))
        bit = lambda x, at: F.getbit(x, at).cast("int")
        change = F.when(column + edits <= rows, 1 - bit(zero, F.lit(top))).otherwise(bit(plus, last) - bit(minus, last))
        return F.struct(
            minus.bitwiseOR(bits_not(moved.bitwiseOR(plus))).alias("up"), moved.bitwiseAND(plus).alias("down"),
            (score + change).alias("score"),
        )

    first = F.struct(
        F.lit(mask - (1 << edits) + 1).cast("long").alias("up"), F.lit(0).cast("long").alias("down"), F.lit(edits).alias("score")
    )
    distance = F.aggregate(F.transform(b, matches), first, step, lambda s: s["score"])
    return (F.abs(rows - columns) <= edits) & (distance <= edits)


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: doc_id, place, line and its id, a pair of 64-bit hashes."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    )
    return lines.where(F.trim("line") != "").select(
        "doc_id", "place", "line", F.xxhash64("line").alias("id"), F.xxhash64(F.lit(1), "line").alias("check")
    )


def letter_parity(line: Column) -> Column:
    """A bit for each character code modulo 64: whether the line has an odd number of such characters.

    An edit changes two bits at most.
    """
    flip = lambda bits, char: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char)))
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), flip)


def alike(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Of each pair of line ids (a, b) within ``edits`` of each other, the later line (id, check)."""
    side = lambda s: lines.select(F.col("id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("check", "first", "line", "chars")))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where("check_a <> check_b").where(F.abs(F.col("chars_a") - F.col("chars_b")) <= edits)
    rest = trimmed(F.col("line_a"), F.col("line_b"), F.least("chars_a", "chars_b"), edits)
    signs = lambda r: F.struct(F.split(r["a"], "").alias("a"), F.split(r["b"], "").alias("b"))
    near = both.where(computed_once(rest, lambda r: middles_agree(r["a"], r["b"], edits) & computed_once(
        signs(r), lambda s: within_edits(s["a"], s["b"], edits))))
    one = lambda s: F.struct(F.col(s).alias("id"), F.col(f"check_{s}").alias("check"), F.col(f"chars_{s}").alias("chars"))
    later = near.select(F.when(F.col("first_a") > F.col("first_b"), one("a")).otherwise(one("b")).alias("later"))
    return later.where(F.col("later.chars") >= MIN_CHARS).select("later.id", "later.check").distinct()


def meeting(listed: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of line ids (a, b) that share a list and may be near, where the later line is still open.

    A long list mostly holds lines that have one passage in common and differ elsewhere.
    Comparing all of them would take the square of their number, so they meet by their outlines.
    """
    side = lambda rows, s: rows.select(F.col("key").alias(f"key_{s}"), F.col("id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("chars", "doc", "open", "letters")))
    searching = (F.col("open_b") & (F.col("doc_a") <= F.col("doc_b"))) | (F.col("open_a") & (F.col("doc_b") <= F.col("doc_a")))
    near = (
        (F.col("a") != F.col("b")) & F.col("chars_b").between(F.col("chars_a"), F.col("chars_a") + edits)
        & (F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * edits)
    )

    def met(rows: DataFrame) -> DataFrame:
        both = side(rows.where("indexed"), "a").join(side(rows, "b"), (F.col("key_a") == F.col("key_b")) & near & searching)
        return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    if edits > 2:
        return met(listed).distinct()
    crowded = listed.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("open").alias("open")).where(F.col("open") & (F.col("n") > CROWD)).select("key")
    crowd = listed.join(crowded, "key", "left_semi").select("id", "check", "chars", "doc", "open", "letters").distinct()
    outlined = crowd.join(lines.select("id", "check", "line"), ["id", "check"]).select(
        "id", "chars", "doc", "open", "letters", F.inline(outlines(F.col("line"), F.col("chars"), edits)))
    return met(listed.join(crowded, "key", "left_anti")).union(met(outlined)).distinct()


def near_repeats(docs: DataFrame, edits: int) -> DataFrame:
    """Ids (id, check) of lines that an earlier line comes within ``edits`` of.

    It only matters whether there is an earlier near line, not how many.  So each line
    is first compared with the earliest lines that share a segment with it, which
    settles large groups of near copies.  Only lines that are still open are then compared with
    all earlier ones that they meet, as far as their letters allow two lines to be near.
    """
    long = document_lines(docs).withColumn("chars", F.char_length("line")).where(F.col("chars") >= MIN_CHARS - edits)
    keys = long.select("id", F.inline(segments(F.col("line"), F.col("chars"), edits))).distinct()
    # Most segments belong to one line; what is left after them is small.
    lists = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("indexed").alias("any")).where("low < high AND any")
    shared = stored(keys.join(lists.select("key"), "key"))
    lines = stored(long.join(shared.select("id").distinct(), "id", "left_semi").groupBy("id", "check").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.first("line").alias("line"), F.first("chars").alias("chars")
    ).withColumn("letters", letter_parity(F.col("line"))))
    known = stored(shared.join(lines.select("id", "check", "chars", "letters", F.col("first.doc_id").alias("doc")), "id"))
    firsts = known.groupBy("key").agg(F.min_by("id", F.when(F.col("indexed"), F.col("doc"))).alias("first_indexed"), F.min_by("id", "doc").alias("first"))
    partner = F.when(F.col("indexed"), F.col("first")).otherwise(F.col("first_indexed"))
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    leading = known.join(firsts, "key").select(*ordered(partner, F.col("id"))).where("a <> b").distinct()
    settled = stored(alike(leading, lines, edits))

    listed = known.join(settled.withColumn("settled", F.lit(True)), ["id", "check"], "left").withColumn("open", F.col("settled").isNull())
    rest = meeting(listed, lines, edits)
    return settled.union(alike(rest.join(leading, ["a", "b"], "left_anti"), lines, edits)).distinct()


def dedup_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus n_lines, n_removed and n_near.

    ``n_removed`` counts removed lines and ``n_near`` those of them that were removed
    for resembling an earlier line.  Every line is judged on the input, not on what
    is left.  Blank lines always stay.  A text whose lines all go becomes empty; a
    null text stays null and has no lines.  Rows without a doc_id are returned as
    they are and remove nothing.  Equal rows lose the same lines.  Existing columns of
    the three names are replaced.
    """
    lines = saved(document_lines(docs).select("doc_id", "place", "id", "check"))
    # The smallest place is taken within the first document only, so two plain minima do.
    owners = lines.groupBy("id", "check").agg(F.min("doc_id").alias("owner"))
    firsts = lines.groupBy("id", "check", "doc_id").agg(F.min("place").alias("first"))
    near = near_repeats(docs, edits).withColumn("near", F.lit(True))
    repeated = (
        lines.join(owners, ["id", "check"]).join(firsts, ["id", "check", "doc_id"]).join(near, ["id", "check"], "left")
        .withColumn("near", F.coalesce("near", F.lit(False)))
        .where("near OR doc_id > owner OR place > first")
    )
    # Places are unique within a document; repeated rows of one document give each place again.
    gone = repeated.select("doc_id", "place", (F.col("near") & (F.col("doc_id") == F.col("owner")) & (F.col("place") == F.col("first"))).alias("near"))
    gone = gone.distinct().groupBy("doc_id").agg(
        F.array_sort(F.collect_list("place")).alias("_gone"), F.count_if("near").alias("_near")
    )
    rest = docs.drop("n_lines", "n_removed", "n_near").join(gone, "doc_id", "left")
    parts = F.split("text", "\n", -1)
    # Runs of kept lines between the removed ones: linear in the number of lines.
    bounds = F.concat(F.array(F.lit(-1)), F.col("_gone"), F.array(F.size("_lines")))
    runs = F.transform(F.sequence(F.lit(0), F.size("_gone")), lambda k: F.slice(
        F.col("_lines"), F.get(F.col("_bounds"), k) + 2, F.get(F.col("_bounds"), k + 1) - F.get(F.col("_bounds"), k) - 1))
    kept = F.array_join(F.flatten(runs), "\n")
    counted = rest.withColumn("_lines", F.when(F.col("text").isNotNull(), parts)).withColumn("_bounds", bounds)
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    return counted.withColumn("text", text).select(
        *(c for c in docs.columns if c not in ("n_lines", "n_removed", "n_near")),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("_near", F.lit(0)).cast("long").alias("n_near"),
    )
