"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.documents import (
    select_texts_parallel,
    text_or_empty,
    exclude_documents,
)
from seriesmill.runtime import join_summary, materialize
from seriesmill.sources.filesystem import Folder

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(text, _WHITESPACE_PATTERN, " "), 256))


class DigestIndex:
    """Map the SHA-256 of every text seen so far to its canonical document, bucketed and sorted by digest.

    The index is stored at ``path`` and persists across sessions. ``buckets`` applies only when the index is created.
    Incoming data is repartitioned to match the buckets, so the index itself is never shuffled. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1024) -> None:
        folder = Folder(spark, path)
        if not folder.exists("buckets"):
            folder.make("digests")
            folder.publish("buckets", str(buckets))
        self._spark = spark
        self._buckets = int(folder.read_text("buckets"))
        self._table = (
            f"digest_index_{hashlib.sha256(folder.location.encode()).hexdigest()[:16]}"
        )
        location = f"{folder.location}/digests".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{location}'"""
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current (digest, keep_id) rows."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def merge(self, digests: DataFrame, how: str) -> DataFrame:
        """Join a DataFrame of distinct digests to the index using a bucketed sort-merge join."""
        return digests.repartition(self._buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def add(self, candidates: DataFrame) -> None:
        """Append the (digest, keep_id) rows whose digest is new. Idempotent, so safe to retry after a crash."""
        self.merge(
            candidates.select("digest", "keep_id"), "left_anti"
        ).write.insertInto(self._table)


def mark_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return doc_id, keep_id, group_size, kept and text_sha256 for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. The
    canonical document is the one indexed by an earlier batch, if any, and otherwise the smallest ``doc_id``.
    ``group_size`` counts matching rows in this batch only. Repeated rows are each counted and get the same result;
    rows with a null id are dropped. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.

    Only digests are shuffled, after map-side aggregation. Results are joined back in a way that lets Spark split
    skewed partitions when a text is heavily duplicated.
    """
    digests = materialize(
        select_texts_parallel(documents).select(
            "doc_id", _digest(F.col("text")).alias("digest")
        )
    )
    groups = materialize(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    index.add(groups)
    return join_summary(
        digests, index.merge(groups.drop("keep_id"), "inner"), ["digest"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, unchanged and deduplicated by id and normalised text."""
    marked = mark_exact_duplicates(documents, index)
    id_stats = marked.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.bool_and("kept").alias("kept")
    )
    excluded_ids = materialize(id_stats.filter((F.col("n_rows") > 1) | ~F.col("kept")))
    unique_docs = exclude_documents(documents, excluded_ids)
    repeated_ids = excluded_ids.filter(F.col("n_rows") > 1)
    if repeated_ids.isEmpty():
        return unique_docs
    canonical_keys = marked.filter("kept").join(repeated_ids, "doc_id", "left_semi")
    canonical_keys = canonical_keys.select(
        "doc_id", F.unhex("text_sha256").alias("digest")
    ).distinct()
    hashed = documents.select(
        "doc_id",
        _digest(text_or_empty("text")).alias("digest"),
        F.struct("*").alias("row"),
    )
    deduplicated = hashed.join(
        canonical_keys, ["doc_id", "digest"], "left_semi"
    ).dropDuplicates(["doc_id", "digest"])
    return unique_docs.union(deduplicated.select("row.*"))
