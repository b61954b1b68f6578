"""Ingest downloaded bars: audit, consolidate, upsert, and export and reload as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.times import calendar_parts
from seriesmill.operators.filters import filter_session, keep_latest
from seriesmill.operators.splits import union_parts
from seriesmill.runtime import (
    materialize,
    ensure_min_parallelism,
    run_concurrently,
    save,
    scratch_path,
)
from seriesmill.sources.bars import (
    BAR_SCHEMA,
    VALUE_COLUMNS,
    audit_files,
    read_bar_files,
)
from seriesmill.sources.delimited import write_table
from seriesmill.sources.files import Files, TableFiles
from seriesmill.sources.store import BAR_KEY, VersionedTable
from seriesmill.sources.tables import read_table


def audit_download(files: Files, output: str) -> DataFrame:
    """Write each file's validation status to ``output/audit`` without modifying the source files."""
    return save(audit_files(files), f"{output}/audit")


def consolidate_download(
    files: Files, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``output/bars`` with the bars from all valid files. ``output/audit`` records skipped files."""
    bars = read_bar_files(files, f"{output}/audit")
    return write_table(bars.drop("line_no"), f"{output}/bars", file_format)


def downloaded_bars(files: Files, output: str) -> DataFrame:
    """Read bars from valid files and deduplicate by ticker and timestamp, keeping the last occurrence."""
    bars = read_bar_files(files, f"{output}/audit")
    return materialize(keep_latest(bars, BAR_KEY, "line_no").drop("line_no"))


def merge_bars(store: VersionedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert downloaded bars, including null values, and return the full table with each row's ``outcome``.

    Only the updates are written, and only existing bars within their time range are compared with them.
    """
    existing_df = store.read()
    store.upsert(updates_df)
    min_ts, max_ts = updates_df.agg(
        F.min("ts").cast("string"), F.max("ts").cast("string")
    ).first()
    in_range = F.expr(
        f"ts between timestamp_ntz'{min_ts}' and timestamp_ntz'{max_ts}'"
        if min_ts
        else "false"
    )
    combined_df = union_parts(
        {0: existing_df.filter(in_range), 1: updates_df}, "is_new"
    )
    outcome_expr = "case when max(is_new) = 0 then 'kept' when min(is_new) = 0 then 'replaced' else 'inserted' end"
    latest_values = (F.max_by(name, "is_new").alias(name) for name in VALUE_COLUMNS)
    merged_df = combined_df.groupBy(*BAR_KEY).agg(
        *latest_values, F.expr(outcome_expr).alias("outcome")
    )
    return (
        existing_df.filter(~in_range)
        .withColumn("outcome", F.lit("kept"))
        .unionByName(merged_df)
    )


def add_calendar_columns(bars: DataFrame, session_only: bool = True) -> DataFrame:
    """Add date, weekday name and time-of-day columns, filtering to the trading session by default."""
    return (filter_session(bars) if session_only else bars).withColumns(
        calendar_parts("ts")
    )


def audit_bar_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check a download for empty and malformed files before loading it."""
    return audit_download(
        TableFiles.of(spark, tables, "bar_files"),
        output or scratch_path(spark, "audit"),
    )


def consolidate_bar_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load a download into one long-format table. Files with any invalid line are skipped entirely."""
    return consolidate_download(
        TableFiles.of(spark, tables, "bar_files"), output or scratch_path(spark, "bars")
    )


def merge_downloaded_bars(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a download into the bar store, which is initialised with the latest version of each consolidated bar."""
    output = output or scratch_path(spark, "store")
    store = VersionedTable(spark, f"{output}/store", BAR_SCHEMA)

    def init_store() -> None:
        if store.version < 0:
            store.upsert(
                keep_latest(
                    read_table(spark, tables, "minute_bars"), BAR_KEY, "bar_id"
                ).drop("bar_id")
            )

    files = TableFiles.of(spark, tables, "bar_files")
    _, updates_df = run_concurrently(
        spark, init_store, lambda: downloaded_bars(files, output)
    )
    return merge_bars(store, updates_df)


def load_session_bars(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    session_only: bool = True,
) -> DataFrame:
    """Export the bar table as CSV with a header, then reload it and add calendar columns."""
    bars = ensure_min_parallelism(read_table(spark, tables, "minute_bars"), "bar_id")
    output = output or scratch_path(spark, "export")
    return add_calendar_columns(
        write_table(bars, f"{output}/bars", "csv"), session_only
    )
