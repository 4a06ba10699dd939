import random

from rfmkit.llm.ngram_join import first_look, near_duplicates


def test_texts_that_differ_by_an_added_word_are_linked(spark):
    """Made-up texts of 7 to 11 words, each with a copy that has one word more: 3 of 4 shingles shared at least."""
    rnd, rows = random.Random(7), []
    for k in range(200):
        words = ["".join(rnd.choices("abcdefgh", k=9)) for _ in range(8 + k % 5)]
        rows += [(2 * k, " ".join(words[:-1])), (2 * k + 1, " ".join(words))]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_first_look_never_rules_out_a_partner():
    """For the smallest overlap of two sizes, with the shared shingles placed as badly as possible."""
    for n in range(1, 600):
        for m in range(-(-3 * n // 4), 4 * n // 3 + 1):
            shared = -(-3 * (n + m) // 7)
            if shared <= min(n, m):
                seen_on_one_side = first_look(n) - first_look(m) + min(m - shared, first_look(m))
                assert max(n - shared, min(seen_on_one_side, first_look(n))) <= n // 4
