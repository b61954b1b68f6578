"""Shared helpers for normalising input documents and filtering out rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.runtime import (
    input_bytes,
    limit_arrow_batches,
    materialize,
    repartition_by_size,
)

MAX_BROADCAST_IDS = 1_000_000
_SPLITTABLE_BYTES = 8 << 20


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and treating null text as empty.

    Also sets a small Arrow batch size unless the session already has a custom limit. A batch of 10,000 texts takes
    tens of megabytes, and an executor holds several off-heap copies per core.
    """
    limit_arrow_batches(documents.sparkSession)
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty("text")
    )


def select_texts_parallel(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts``, repartitioning to use all cores only if the table is too small for the scan to split."""
    texts = select_texts(documents)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_by_size(texts, "doc_id")
        if 0 < input_bytes(documents) < n_cores * _SPLITTABLE_BYTES
        else texts
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``rejected``, preserving all columns.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the text. Larger sets use a shuffle anti join.
    """
    rejected_ids = materialize(rejected.select("doc_id"))
    rejected_ids = (
        rejected_ids.hint("broadcast")
        if rejected_ids.count() <= MAX_BROADCAST_IDS
        else rejected_ids
    )
    valid_documents = documents.filter(documents["doc_id"].isNotNull())
    return valid_documents.join(
        rejected_ids, documents["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
