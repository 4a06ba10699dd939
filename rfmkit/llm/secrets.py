"""Secret scan: finds credential-like strings and tells owned ones from widely copied examples.

Patterns find candidates in every text.  The same value is then counted over the
whole corpus: one that many owners or repositories hold is a documentation example, one
that stays with few looks live.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.texts import saved, with_text_columns

#: Kind of secret, its pattern, the group holding the value, and the characters that group needs at least.
PATTERNS = [
    ("assign", re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
#: Lower-case parts, one of which every match of the first pattern holds; most texts have none.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))


def candidates(text: str) -> list[dict]:
    """Spans of every kind by start, then kind in the listed order; values only as digests."""
    found, lowered = [], text.lower()
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not any(hint in lowered for hint in ASSIGN_HINTS):
            continue
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least:
                digest = hashlib.sha256(value.encode()).hexdigest()
                found.append((match.start(), order, {"kind": kind, "start": match.start(), "end": match.end(), "value": digest}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 3,
                 example_repositories: int = 20) -> DataFrame:
    """``docs`` plus secrets: an array of (kind, start, end, value, owners, repositories, live).

    Offsets count code points, end exclusive; ``value`` is the SHA-256 of the secret.
    ``owners`` and ``repositories`` count the distinct ones that hold the value
    anywhere in the corpus, nulls aside.  A value is live-looking while fewer than
    ``example_owners`` owners and fewer than ``example_repositories`` repositories hold it,
    so an example that one owner has copied many times isn't live either.  Null and empty texts have no secrets;
    repeated rows are each reported but count as one repository.  An existing
    column named secrets is replaced.
    """
    names = [c for c in docs.columns if c != "secrets"]
    found = saved(with_text_columns(
        docs.select(F.struct(*names).alias("_row"), F.col(owner).alias("_owner"), F.col(repository).alias("_repository"), "text"),
        "spans array<struct<kind: string, start: long, end: long, value: string>>",
        lambda texts: {"spans": pa.array([candidates(t) for t in texts.to_pylist()], SPANS)},
        ["_row", "_owner", "_repository"],
    ).withColumn("_key", F.monotonically_increasing_id()))
    spans = found.select("_key", "_owner", "_repository", F.inline("spans"))
    # Distinct pairs first: a value copied into very many texts is no hot key.
    owners = spans.select("value", "_owner").distinct().groupBy("value").agg(F.count("_owner").alias("owners"))
    homes = spans.select("value", "_repository").distinct().groupBy("value").agg(F.count("_repository").alias("repositories"))
    judged = spans.join(owners, "value").join(homes, "value").withColumn("live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
    order = F.array_position(F.array(*(F.lit(kind) for kind, *_ in PATTERNS)), F.col("kind"))
    grouped = judged.groupBy("_key").agg(F.array_sort(F.collect_list(
        F.struct("start", order.alias("order"), "kind", "end", "value", "owners", "repositories", "live")
    )).alias("secrets"))
    ordered = F.transform("secrets", lambda s: F.struct(*(s[c].alias(c) for c in (
        "kind", "start", "end", "value", "owners", "repositories", "live"))))
    empty = F.array().cast("array<struct<kind: string, start: long, end: long, value: string, owners: long, repositories: long, live: boolean>>")
    return found.join(grouped, "_key", "left").select("_row.*", F.coalesce(ordered, empty).alias("secrets"))
