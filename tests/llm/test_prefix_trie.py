"""All conversations are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rfmkit.llm.prefix_trie import list_sums, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """The trie of {conv_id: [(role, text)]} by plain loops."""
    members, ends, leaves, saved = defaultdict(list), defaultdict(list), Counter(), Counter()
    for c in sorted(conversations):
        said = tuple(conversations[c])
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
        ends[said].append(c)
    children = Counter(node[:-1] for node in members if node)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], digest(ends[n])) for n, m in members.items()
    )


def found(trie):
    return sorted(tuple(r) for r in trie.collect())


def test_matches_plain_loops(spark):
    random.seed(1)
    talks = {c: [(random.choice(["user", "assistant"]), random.choice(["", "hi", "why?", "ça va"])) for _ in range(random.randrange(6))] for c in range(120)}
    talks[500] = talks[501] = [("user", "x" * 50_000)] * 30
    rows = [(c, t, role, text) for c, said in talks.items() for t, (role, text) in enumerate(said)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).withColumn("node", F.lit("another column")).withColumn("depth", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(prefix_trie(turns, ids)) == expected(talks)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", None), (2, 1, "user", ""), (2, 2, "user", "b"), (2, 2, "user", "b"), (None, 1, "user", "b")]
    talks = {1: [("user", ""), ("user", "b")], 2: [("user", ""), ("user", "b"), ("user", "b")]}
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS))) == expected(talks)


def test_without_conversations(spark):
    assert found(prefix_trie(spark.createDataFrame([], TURNS))) == []


def test_ranking_by_contraction(spark):
    """Long enough for many rounds: the sums before each arc follow from its place."""
    random.seed(2)
    arcs = random.sample(range(-(1 << 60), 1 << 60), 2000)
    rows = [(a, b, k % 2, k) for k, (a, b) in enumerate(zip(arcs, [*arcs[1:], None]))]
    random.shuffle(rows)
    sums = list_sums(spark.createDataFrame(rows, "arc long, next long, leaves long, saved long"), few=20)
    place = {a: k for k, a in enumerate(arcs)}
    assert sorted((place[r.arc], r.leaves, r.saved) for r in sums.collect()) == [(k, k // 2, k * (k - 1) // 2) for k in range(2000)]
