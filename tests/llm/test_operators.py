"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmkit.llm.decontamination import contaminated_words
from rfmkit.llm.graph import components
from rfmkit.llm.line_dedup import dedup_lines, within_edits
from rfmkit.llm.mixing import mix_documents, rake, tempered_shares
from rfmkit.llm.neighbours import nearest
from rfmkit.llm.ngram_join import near_duplicates
from rfmkit.llm.passages import remove_repeats
from rfmkit.llm.quality import fit_quality, score_quality
from rfmkit.llm.secrets import scan_secrets
from rfmkit.llm.token_counts import build_automaton, count_pieces, count_tokens, read_pieces
from rfmkit.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, lang string, score string, key long, row string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i is not None else None, None, "x", 1, "y") for i, t in rows], SCHEMA)


def corpus(seed=0):
    """Made-up texts that share passages, with near copies, equal texts, and null, empty and long ones."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 6))) for _ in range(60)] + ["Ab", "cD."]
    draw = lambda n: " ".join(rnd.choices(words, k=n))
    passages = [draw(14) for _ in range(6)]
    texts = ["", None, "one", "One", "two words", " \n\n ", draw(4000)]
    for _ in range(25):
        texts.append("\n".join(rnd.choice([draw(rnd.randint(3, 15)), rnd.choice(passages)]) for _ in range(6)))
    for _ in range(30):
        copy = rnd.choice(texts[7:]).split(" ")
        for _ in range(rnd.randint(0, 3)):
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts.append(" ".join(copy))
    return list(enumerate(texts)), passages


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_components_follow_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_duplicates_match_all_pairs(spark):
    rows, _ = corpus()
    sets = {}
    for i, text in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", lowered(text)) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i, _ in rows}
    assert len(set(group.values())) < len(rows) - 10


def test_repeated_passages_match_brute_force(spark):
    rows, _ = corpus(1)
    rows.append(rows[20])
    seen, expected = {}, []
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            seen[data[p : p + 50]] = min(i, seen.get(data[p : p + 50], i))
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if seen[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int(np.sum(gone[:-1] & ~gone[1:]))
        expected.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(frame(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_contamination_matches_search(spark):
    rows, passages = corpus(2)
    items = [(k, p) for k, p in enumerate(passages)] + [(7, "One"), (8, "two words"), (9, ""), (10, None), (11, "not there at all")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, text in rows:
        words = pattern.findall(lowered(text))
        hit, found = set(), set()
        for item, passage in items:
            own = pattern.findall(lowered(passage))
            size = min(10, len(own))
            for window in {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        found.add(item)
        expected[i] = (len(words), hit, found)
    result = contaminated_words(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, {w for h in r.hits for w in range(h.begin, h.end)}, {h.item_id for h in r.hits}) for r in result}
    assert got == expected


def test_line_dedup_keeps_the_first_of_near_lines(spark):
    # Made-up lines; the second text holds one edited and one equal line of the first.
    line = "the quick brown fox jumps over the lazy dog again"
    rows = [(1, f"{line}\n\nshort\nshort"), (2, f"{line.replace('quick', 'quack')}\nnew line of its own here\nshort"),
            (3, None), (4, ""), (None, line), (5, line), (5, line), (6, line.replace("brown", "green"))]
    got = {(r.doc_id, r.text, r.n_lines, r.n_removed) for r in dedup_lines(frame(spark, rows)).collect()}
    assert got == {
        (1, f"{line}\n\nshort", 4, 1), (2, "new line of its own here", 3, 2), (3, None, 0, 0), (4, "", 1, 0),
        (None, line, 1, 0), (5, "", 1, 1), (6, line.replace("brown", "green"), 1, 0),
    }


def test_banded_distance_agrees_with_levenshtein(spark):
    rnd = random.Random(3)
    pairs = []
    for _ in range(500):
        a = rnd.choices("abcé", k=rnd.randint(8, 30))
        b = list(a)
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(b))
            b[at : at + rnd.randint(0, 1)] = rnd.choices("abc", k=rnd.randint(0, 1))
        pairs.append(("".join(a), "".join(b)))
    both = spark.createDataFrame(pairs, "a string, b string")
    close = within_edits(F.split("a", ""), F.split("b", ""), 2)
    assert both.where(close != (F.levenshtein("a", "b") <= 2)).count() == 0


def test_secrets_are_judged_by_owners(spark):
    # Made-up credentials.
    shared, own = "EXAMPLEKEY123456", "q9Zt77Lm20Xc81"
    rows = [(i, f"api_key = '{shared}'") for i in range(3)] + [(4, f"é PassWord: {own} secret: x AKIA{'Z' * 14} {'ab' * 8}"), (5, None), (6, "")]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in scan_secrets(frame(spark, rows)).collect()}
    assert got[0] == got[1] == got[2] == [("assign", 0, 27, False)]
    assert got[4] == [("assign", 2, 26, True), ("access", 37, 55, True), ("hex", 56, 72, True)]
    assert got[5] == got[6] == []


def test_pieces_match_greedy_search(spark):
    vocabulary = ["▁", "▁a", "▁ab", "b", "abc", "bcd", "cde", "de", "▁abcdeg", "c", "a", "d"]
    automaton = build_automaton(vocabulary)
    rnd = random.Random(0)
    for _ in range(2000):
        word, at, pieces = "▁" + "".join(rnd.choices("abcdegé", k=rnd.randint(0, 9))), 0, 0
        while at < len(word):
            size = max((len(p) for p in vocabulary if word.startswith(p, at)), default=0)
            pieces += 1 if size else len(word[at].encode())
            at += size or 1
        assert count_pieces(word, automaton) == pieces
    if "TOKENIZER_DIR" in os.environ:
        model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        assert len(read_pieces(model)) > 30_000
        got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(frame(spark, [(1, None), (2, ""), (3, "the cat.")]), model).collect()}
        assert got[1] == got[2] == (0, 0) and got[3][0] == 3 <= got[3][1]


def test_neighbours_find_what_brute_force_finds(spark):
    rnd = np.random.default_rng(0)
    vectors = rnd.normal(size=(600, 8)).astype(np.float32).astype(float)
    vectors[300:] = vectors[:300] + rnd.normal(scale=0.05, size=(300, 8))
    vectors[10:30] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] + [1.0] * 7), (1003, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {}
    for r in nearest(table, table.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 600, 10))
    found = 0
    for query, hits in got.items():
        scores = units @ units[query]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(12))) if i != query][:5]
        assert [h[0] for h in sorted(hits)] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in hits)
        found += len(set(best) & {h[1] for h in hits})
    assert found >= 0.9 * 5 * len(got)
    assert [v for _, v, _ in sorted(got[10])] == [11, 12, 13, 14, 15]


@pytest.mark.parametrize("fit, score, label", [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, fit, score, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = score(docs, fit(docs, labels.where(~held)), ["doc_id"]).where(held).join(labels, "doc_id").select("score", label).collect()
    right = sum((r.score >= 0.5) == (r[label] == 1) for r in rows) / len(rows)
    assert right > 0.95


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_classifiers_without_usable_labels(spark, fit, score):
    docs = frame(spark, [(1, "some text"), (2, None), (3, "")])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score(docs, fit(docs, none)).collect()} == {0.5}


def test_mixing_reaches_its_marginals(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 30), ("b", "x", 20), (None, "y", 5)], "source string, lang string, tokens long")
    targets = {c: tempered_shares(cells, c, 0.5) for c in ("source", "lang")}
    raked = rake(cells, targets).collect()
    for column, target in targets.items():
        for row in target.collect():
            assert abs(sum(r.weight for r in raked if r[column] == row[column]) - row.share) < 0.01


def test_every_operator_takes_an_empty_table(spark):
    docs = frame(spark, []).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [near_duplicates(docs), remove_repeats(docs), contaminated_words(docs, items), dedup_lines(docs),
               scan_secrets(docs), nearest(vectors, vectors), mix_documents(docs)]
    assert [r.count() for r in results] == [0] * len(results)
