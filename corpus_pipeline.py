"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but the last filter rows
and leave every column unchanged. Null text is treated as empty, rows without a ``doc_id`` are dropped, duplicate rows
are kept or dropped together until exact deduplication leaves one of them, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.decontamination import drop_contaminated
from seriesmill.llm.documents import exclude_documents
from seriesmill.llm.exact_dedup import drop_exact_duplicates
from seriesmill.llm.jobs import (
    get_or_create_digest_index,
    build_packing_plan,
    read_training_labels,
)
from seriesmill.llm.quality import rank_by_labels
from seriesmill.llm.simhash import drop_near_duplicates
from seriesmill.llm.tables import read_table
from seriesmill.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    ranked = rank_by_labels(docs, read_training_labels(spark, sf_dir))
    return exclude_documents(docs, ranked.filter(~F.col("accepted")))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest ID."""
    return drop_exact_duplicates(docs, get_or_create_digest_index(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
