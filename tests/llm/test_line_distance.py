import random

from pyspark.sql import functions as F

from rfmkit.llm.line_dedup import computed_once, dedup_lines, middles_agree, trimmed


def test_no_close_pair_is_ruled_out(spark):
    """Made-up lines with up to four edits, against the built-in edit distance."""
    rnd, rows = random.Random(5), []
    for _ in range(1500):
        line = [rnd.choice("ab c") for _ in range(rnd.randint(20, 300))]
        other = list(line)
        for _ in range(rnd.randint(1, 4)):
            at = rnd.randrange(len(other))
            other[at : at + 1] = rnd.choice([[], ["x"], [other[at], "y"]])
        rows.append(("".join(line), "".join(other)))
    pairs = spark.createDataFrame(rows, "a string, b string").withColumn("distance", F.levenshtein("a", "b"))
    for edits in (1, 2, 3):
        rest = trimmed(F.col("a"), F.col("b"), F.least(F.length("a"), F.length("b")), edits)
        judged = pairs.withColumn("kept", computed_once(rest, lambda r: middles_agree(r["a"], r["b"], edits)))
        assert judged.where((F.col("distance") <= edits) & ~F.col("kept")).count() == 0
        assert judged.where(~F.col("kept")).count() > 0


def test_long_lines_with_edits_far_from_their_ends(spark):
    """Made-up lines of 20,000 and 35,000 characters, edited in one or two places, and one pair edited in three."""
    rnd, rows, near = random.Random(6), [], 0
    for size, places in [(20_000, (17_000, 19_000)), (20_000, (1_000, 3_000)), (35_000, (17_500,)), (35_000, (17_000, 18_000)), (35_000, (9, 17_500, 30_000))]:
        line = "".join(rnd.choices("abcdefgh ", k=size))
        other = list(line)
        for at in places:
            other[at] = "X"
        rows += [(len(rows), line), (len(rows) + 1, "".join(other))]
        near += len(places) <= 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {r.doc_id for r in dedup_lines(docs).where("n_near = 1").collect()}
    assert removed == {2 * k + 1 for k in range(near)}
