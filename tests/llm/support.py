"""Small corpora and helpers for the text-processing tests. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "score",
    "fingerprint",
    "ids",
    "row",
    "features",
    "passage",
    "spans",
    "offset",
    "n_rows",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences in which every third word is a stop word."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return (
            rng.choice(("the", "of", "and", "to", "in"))
            if position % 3 == 1
            else random_word + "." * (position % 11 == 10)
        )

    return " ".join(map(generate_word, range(n_words)))


EDGE_CASE_DOCS = [
    (7, None),
    (-3, ""),
    (4, " \t\n"),
    (5, "one"),
    (6, "Two words"),
    (2, "two\u000b\r\n WORDS"),
    (1, "Two \t words"),
    (
        9,
        "Ünï çödé 😀 漢字かな İß\u00a0 x\u2003  y\u0085 , it's <|endoftext|> a.b,c\x00",
    ),
    (10, generate_text(1, 30_000)),
    (11, "x" * 20_000),
    (12, generate_text(2, 80)),
    (12, generate_text(2, 80)),
    (2**62, generate_text(2, 80)),
    (None, generate_text(3, 20)),
]
# The same rows as the operators see them: null IDs are dropped and null text becomes an empty string.
DOCS_WITH_IDS = sorted(
    (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS if doc_id is not None
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by minimum-label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
