"""Line dedup against a comparison of all pairs of lines.  The lines are made up."""

import random

from pyspark.sql import functions as F

from rfmkit.llm.line_dedup import MIN_CHARS, dedup_lines, meeting, segments


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(line, edits):
    for _ in range(edits):
        at = random.randrange(len(line))
        line = line[:at] + random.choice(["", "x", "é", "ab"]) + line[at + random.randrange(2) :]
    return line


def test_matches_all_pairs_in_groups_of_near_copies(spark):
    """Copies of one line with up to three edits each, so that being near isn't transitive, and lines about the smallest length."""
    random.seed(8)
    base = "The quick brown fox jumps over the lazy dog."
    lines = [edited(base, random.randrange(4)) for _ in range(150)]
    lines += [base[:30] + "".join(random.choices("abcdefgh", k=14)) for _ in range(60)]
    lines += [edited("exactly twenty chars", random.randrange(3)) for _ in range(40)]
    random.shuffle(lines)
    docs = [(k, "\n".join(lines[at : at + 5])) for k, at in enumerate(range(0, len(lines), 5))]
    kept = {}
    for k, text in docs:
        kept[k] = []
        for place, line in enumerate(text.split("\n")):
            earlier = lines[: 5 * k + place]
            if line not in earlier and not (len(line) >= MIN_CHARS and any(abs(len(e) - len(line)) < 3 and distance(e, line) <= 2 for e in earlier)):
                kept[k].append(line)
    found = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {k: "\n".join(rest) for k, rest in kept.items()}
    assert len({r.n_removed for r in found}) > 2


def test_lines_with_one_passage_in_common_rarely_meet(spark):
    """600 made-up lines that agree but for four words, and one near copy: few of their 180,000 pairs are looked at."""
    random.seed(9)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    shared = [word() for _ in range(40)]
    texts = []
    for _ in range(600):
        line = list(shared)
        for at in random.sample(range(14, 40), 4):
            line[at] = word()
        texts.append(" ".join(line))
    texts.append(texts[300][:120] + texts[300][121:200] + "x" + texts[300][200:])
    lines = spark.createDataFrame(list(enumerate(texts)), "id long, line string").select(
        "id", F.col("id").alias("check"), F.col("id").alias("doc"), "line", F.char_length("line").alias("chars"),
        F.lit(0).cast("long").alias("letters"), F.lit(True).alias("open"))
    listed = lines.select("*", F.inline(segments(F.col("line"), F.col("chars"), 2))).drop("line").distinct()
    pairs = {(r.a, r.b) for r in meeting(listed, lines, 2).collect()}
    assert (300, 600) in pairs
    assert len(pairs) < 30_000
