"""Schemas and reader for the text jobs' input tables, each stored as ``NAME.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels for a subset of the documents (1 = yes, 0 = no).
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items that must be excluded from the training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    # One row per turn.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``tables_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )
