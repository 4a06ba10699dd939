from pyspark.sql import functions as F

from rfmkit.llm.mixing import fit_topics, mix_documents, with_topics, with_word_use


def test_a_rare_source_does_not_shrink_the_mix(spark):
    """Made-up documents of two common sources and one with a null source."""
    common = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words of number"), F.col("id") % 50).alias("text"),
        F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"),
    )
    rare = spark.createDataFrame([(9999, "some words of its own", None)], "doc_id long, text string, source string")
    docs = common.union(rare)
    total = 4001 * 5
    for size in (1.0, 0.5):
        rows = mix_documents(docs, ["source"], size=size).collect()
        expected = {s: sum(r.n_tokens * r.probability * r.repeats for r in rows if r.source == s) for s in ("a", "b", None)}
        assert abs(sum(expected.values()) - size * total) < 0.01 * size * total
        raised = {"a": 5000**0.7, "b": 15000**0.7, None: 5**0.7}
        for source, tokens in expected.items():
            assert abs(tokens / sum(expected.values()) - raised[source] / sum(raised.values())) < 0.001
        assert sum(r.selected for r in rows) > 0.75 * size * len(rows)
        assert [(r.probability, r.selected, r.repeats > 3) for r in rows if r.source is None] == [(1.0, True, True)]


def test_topics_are_learned_from_all_documents(spark):
    """Made-up texts: thousands of copies of one text, and a few documents about two other things.

    The copied text has the smallest hash, so the first texts by hash would be nothing but copies.
    """
    candidates = spark.range(2000).select(F.concat(F.lit("one text copied everywhere "), F.col("id")).alias("text"))
    copied = candidates.orderBy(F.xxhash64("text")).first().text
    copies = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(copied).alias("text"))
    own = [(10_000 + i, f"{'stars planets orbit moon' if i % 2 else 'flour butter sugar oven'} {i}") for i in range(12)]
    docs = copies.union(spark.createDataFrame(own, "doc_id long, text string"))
    used = with_word_use(docs)
    rows = with_topics(used, fit_topics(used, topics=2)).where("doc_id >= 10000").collect()
    stars, flour = ({r.topic for r in rows if r.doc_id % 2 == odd} for odd in (1, 0))
    assert len(stars) == len(flour) == 1 and stars != flour
