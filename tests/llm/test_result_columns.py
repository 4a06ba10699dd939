"""Columns and digests that the corpus queries return, recomputed from plain patterns."""

import hashlib
import os
import re
import zlib

from rfmkit.llm import queries

KINDS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 18),
    "hex": (r"[0-9a-f]+", 0, 0, 16),
}


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}


def test_base_secrets_equal_plain_patterns(spark, odd_dir, tmp_path):
    # Made-up credentials, some too short, beside the given documents.
    made_up = [(10**9, "é API_KEY = 'q9Zt77Lm20Xc81' token: short Passwd=abcabcabcabc1 AKIA" + "Z9" * 7), (10**9 + 1, "secret=" + "0a" * 8 + " " + "f" * 15), (10**9 + 2, None)]
    given = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", "source")
    given.union(spark.createDataFrame([(*r, "s") for r in made_up], "doc_id long, text string, source string")).write.parquet(f"{tmp_path}/documents.parquet")
    documents, found = texts(spark, str(tmp_path)), queries.secret_spans(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(documents)
    for row in found:
        spans = []
        for order, (kind, (pattern, flags, group, least)) in enumerate(KINDS.items()):
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, documents[row.doc_id], flags) if len(m[group]) >= least]
        base = [label for _, _, label in sorted(spans)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(b.startswith(kind) for b in base) for kind in KINDS]
        assert row.base_sha256 == digest(base)
        assert [s for s in row.spans.split(",") if s and not s.startswith("live")] == base
    assert sum(r.n_assign for r in found if r.doc_id >= 10**9) == 3


def test_contamination_columns(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(10, item), (9, "short item"), (8, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, f"x {item}, Short ITEM! y"), (2, None), (3, "one two three")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in queries.benchmark_contamination(spark, str(tmp_path)).collect()) == [
        (1, 15, 13, 2, digest(["10", "9"]), True), (2, 0, 0, 0, digest([]), False), (3, 3, 0, 0, digest([]), False)]


def test_scores_and_predictions(spark, small_dir):
    documents = texts(spark, small_dir)
    for query, threshold in ((queries.toxicity_scores, 0.5), (queries.quality_scores, 0.3)):
        found = query(spark, small_dir)
        assert found.columns == ["doc_id", "held_out", "score", "predicted"]
        rows = found.collect()
        assert {r.doc_id for r in rows} == set(documents) and len(rows) == len(documents)
        for r in rows:
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
