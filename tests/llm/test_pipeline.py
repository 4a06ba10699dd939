"""Every stage of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_removed string, hits string, n_words int, component_id string"
OWN = ("own", "own", "own", 1, "own")
PASSAGE = "what is the name of the tallest mountain between the two long rivers"


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), *OWN) for i, t in rows], SCHEMA)


def words(seed, letters="abcdefgh", n=60):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(letters, k=5)) for _ in range(n))


def kept(stage, spark, rows, folder=""):
    docs = documents(spark, rows)
    result = stage(spark, docs, folder)
    assert result.columns[: len(docs.columns)] == docs.columns
    found = result.collect()
    assert all(tuple(r)[5:10] == OWN for r in found)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)
    return sorted(((r.doc_id, r.text) for r in found), key=repr)


def test_poor_documents_go(spark, tmp_path):
    good, poor = "river stone cloud meadow harvest".split(), "zzz qqq click xxx www".split()
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices(poor if i % 2 else good, k=30))) for i in range(200)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(150)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept(corpus_pipeline.keep_good, spark, rows, str(tmp_path)) == sorted((r for r in rows if r[0] % 2 == 0), key=repr)


def test_repeated_lines_go(spark):
    line, other = words(1, n=12), words(2, n=12)
    rows = [(1, f"{line}\n{other}"), (2, f"{line}\nsomething else that only this text says"), (3, line), (4, None), (5, ""), (None, line)]
    assert kept(corpus_pipeline.drop_repeated_lines, spark, rows) == sorted(
        [rows[0], (2, "something else that only this text says"), *rows[3:]], key=repr)


def test_one_document_of_each_group_stays(spark):
    text = words(3)
    rows = [(5, text), (2, f"{text} more"), (7, f"{text} more words"), (9, words(4)), (1, None), (3, None), (None, text)]
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, rows) == sorted([rows[1], *rows[3:]], key=repr)


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{words(5)} {PASSAGE.upper()} {words(6)}"), (2, words(7)), (3, None), (4, ""), (5, "what is the name of the tallest"), (5, "what is the name of the tallest")]
    assert kept(corpus_pipeline.drop_contaminated, spark, rows, str(tmp_path)) == sorted(rows[1:], key=repr)


def test_the_mix_holds_whole_documents_with_words(spark):
    rows = [(i, words(i, n=20)) for i in range(60)] + [(100, None), (101, " ")]
    found = corpus_pipeline.mix(spark, documents(spark, rows), "").collect()
    assert len(found) > 30 and {(r.doc_id, r.text) for r in found} <= set(rows[:60])


@pytest.mark.parametrize("number", range(5))
def test_stages_take_an_empty_table(spark, tmp_path, number):
    for name, schema in (("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.STAGES[number][1](spark, documents(spark, []), str(tmp_path)).count() == 0
