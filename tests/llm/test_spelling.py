import random
from itertools import combinations

import pytest

from rfmkit.llm import spelling
from rfmkit.llm.spelling import near_words, spelling_variants, word_counts


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block", [64, 4096])
def test_near_words_match_all_pairs(spark, monkeypatch, block):
    """Words over few letters, so that many are near; small blocks cut the common halves apart."""
    monkeypatch.setattr(spelling, "INDEX_BLOCK", block)
    monkeypatch.setattr(spelling, "QUERY_BLOCK", block)
    random.seed(3)
    words = {"".join(random.choice("abé") for _ in range(random.randrange(1, 9))) for _ in range(600)}
    words |= {"common" + w for w in list(words)[:200]} | {"x" * 70_000, "x" * 69_999, "x" * 35_000 + "y" + "x" * 34_999}
    counts = {w: k + 1 for k, w in enumerate(sorted(words))}
    wanted = {(a, b) for a, b in combinations(words, 2) if abs(len(a) - len(b)) < 2 and one_apart(a, b)}
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in found) == sorted(wanted | {(b, a) for a, b in wanted})
    assert all(r.near_n == counts[r.near] for r in found)


def test_forms_lead_to_the_most_frequent_word(spark):
    rows = [("colour", 100), ("color", 40), ("colr", 9), ("colur", 9), ("lamp", 5), ("lams", 8), ("lamb", 10), ("lama", 10)]
    found = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {
        "colour": (None, "colour", 2, None), "color": ("colour", "colour", 3, 100), "colr": ("color", "colour", 2, 40),
        "colur": ("colour", "colour", 3, 100), "lamp": ("lama", "lama", 3, 10), "lams": (None, "lams", 3, None),
        "lamb": (None, "lamb", 3, None), "lama": (None, "lama", 3, None),
    }


def test_words_of_texts(spark):
    """Only A-Z change case; nulls have no words and repeated rows count again."""
    docs = spark.createDataFrame([("Ébène ÉBÈNE's",), ("LAMPS-lamps Lamps7",), (None,), ("",), ("of lamps",), ("of lamps",)], "text string")
    assert {tuple(r) for r in word_counts(docs, 5, 1).collect()} == {("Ébène", 1), ("ÉbÈne", 1), ("lamps", 5)}
    assert word_counts(docs.limit(0)).collect() == []
    assert spelling_variants(word_counts(docs.limit(0))).collect() == []
