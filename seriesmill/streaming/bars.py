"""Incrementally update bar tables from a stream.

Rows can arrive days late, so no watermark could evict state safely. These queries are therefore stateless: the target
table holds the state, and each micro-batch adds only its own aggregated rows. Commits are keyed by batch ID,
so replaying a batch after a restart is idempotent. Each job stores its table and checkpoint under ``output``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesmill.functions.times import Frequency
from seriesmill.operators.filters import filter_session, keep_latest
from seriesmill.operators.resample import (
    OHLCV,
    finalise_bars,
    merge_summaries,
    summarise_bars,
)
from seriesmill.runtime import save
from seriesmill.sources.bars import BAR_SCHEMA, audit_files, read_bar_files
from seriesmill.sources.files import FolderFiles, TableFiles
from seriesmill.sources.filesystem import Folder
from seriesmill.sources.store import BAR_KEY, VersionedTable
from seriesmill.sources.tables import BAR_VALUES

_HOURLY = OHLCV | {"n_rows": "count"}
_OPEN_CLOSE_TYPE = "struct<second: bigint, arrival: bigint, value: double>"
_HOURLY_SCHEMA = (
    f"ticker string, ts timestamp_ntz, open_px {_OPEN_CLOSE_TYPE}, high_px double, low_px double, close_px {_OPEN_CLOSE_TYPE}, "
    "volume bigint, n_rows bigint"
)
_LATEST_SCHEMA = f"ticker string, ts timestamp_ntz, bar_id bigint, {BAR_VALUES}"


def _for_each_batch(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/progress"
    )


def watch_downloads(
    spark: SparkSession, input_dir: str, max_files: int = 10_000
) -> DataFrame:
    """Stream the ticker files that land in a directory. Spark skips zero-byte files."""
    files = spark.readStream.option("maxFilesPerTrigger", max_files).text(
        input_dir, wholetext=True
    )
    return files.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name",
        "value as body",
    )


def ingest_bar_files(
    downloads: DataFrame, output: str, watched: str | None = None
) -> DataStreamWriter:
    """Append the bars of each valid file exactly once, and record every file's validation result in ``audit``.

    Zero-byte files in the ``watched`` directory never appear in a micro-batch, so they are audited as batch -1.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        bars = read_bar_files(TableFiles(batch_df), f"{output}/audit/batch={batch_id}")
        save(bars.drop("line_no"), f"{output}/bars/batch={batch_id}")
        if watched:
            source_files = FolderFiles(batch_df.sparkSession, watched)
            empty_files = source_files.paths().join(
                source_files.contents(), "path", "left_anti"
            )
            save(
                audit_files(TableFiles(empty_files.withColumn("body", F.lit("")))),
                f"{output}/audit/batch=-1",
            )

    Folder(downloads.sparkSession, output).make("bars")
    return _for_each_batch(downloads, output, ingest_batch)


def read_ingested_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars that :func:`ingest_bar_files` has loaded so far."""
    return spark.read.schema(BAR_SCHEMA).parquet(f"{output}/bars").drop("batch")


def _merge_hours(summaries: DataFrame) -> DataFrame:
    return merge_summaries(summaries, ["ticker"], _HOURLY)


def _hourly_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/bars", _HOURLY_SCHEMA, _merge_hours)


def maintain_hourly_bars(stream: DataFrame, output: str) -> DataStreamWriter:
    """Aggregate trading-session bars by hour and upsert them into the hourly table.

    Each stored bar tracks which rows supplied its open and close, so late-arriving rows merge correctly.
    """

    def upsert_batch(bars: DataFrame, batch_id: int) -> None:
        hourly_summaries = summarise_bars(
            bars, ["ticker"], Frequency.parse("hour"), _HOURLY, "bar_id"
        )
        _hourly_table(bars.sparkSession, output).upsert(
            _merge_hours(hourly_summaries), batch_id
        )

    return _for_each_batch(
        filter_session(stream).withColumn("n_rows", F.lit(1)), output, upsert_batch
    )


def read_hourly_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written by :func:`maintain_hourly_bars`, each with its source row count in ``n_rows``."""
    return finalise_bars(_hourly_table(spark, output).read(), ["ticker"], _HOURLY)


def _latest_bars(bars: DataFrame) -> DataFrame:
    return keep_latest(bars, BAR_KEY, "bar_id")


def _latest_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/bars", _LATEST_SCHEMA, _latest_bars)


def maintain_latest_bars(stream: DataFrame, output: str) -> DataStreamWriter:
    """Upsert bars, keeping the highest ``bar_id`` per ticker and timestamp regardless of arrival order."""

    def upsert_batch(bars: DataFrame, batch_id: int) -> None:
        _latest_table(bars.sparkSession, output).upsert(_latest_bars(bars), batch_id)

    return _for_each_batch(stream, output, upsert_batch)


def read_latest_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written by :func:`maintain_latest_bars`."""
    return _latest_table(spark, output).read()
