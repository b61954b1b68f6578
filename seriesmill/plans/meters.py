"""Resample 15-minute meter exports to hourly series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.times import HOUR, timestamp_literal
from seriesmill.operators.align import reindex_regular
from seriesmill.operators.filters import find_active_series
from seriesmill.operators.resample import resample_sum_right_closed
from seriesmill.plans.forecasting import forecast_data
from seriesmill.runtime import join_summary, materialize, scratch_path
from seriesmill.sources.delimited import write_table
from seriesmill.sources.files import Files, TableFiles
from seriesmill.sources.wide import read_meter_files

ACTIVE_BY = datetime(2012, 1, 7, 16)
SINCE = datetime(2012, 1, 1)


def prepare_meters(
    files: Files,
    output: str,
    active_by: datetime = ACTIVE_BY,
    since: datetime = SINCE,
    file_format: str = "parquet",
) -> DataFrame:
    """Write hourly usage from ``since`` onward to ``output/usage`` for meters with non-zero usage by ``active_by``.

    All meters are reindexed to the same continuous hourly grid, with missing usage filled with 0.
    """
    hourly_df = materialize(
        resample_sum_right_closed(read_meter_files(files), ["meter"], "usage", HOUR)
    )
    bounds = hourly_df.agg(
        F.greatest(F.min("ts"), timestamp_literal(since)).alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    spans = join_summary(
        find_active_series(hourly_df, "meter", "usage", active_by), bounds, []
    )
    return write_table(
        reindex_regular(hourly_df, spans, ["meter"]).fillna(0, ["usage"]),
        f"{output}/usage",
        file_format,
    )


def prepare_meter_series(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build hourly series for meters with enough history for forecasting."""
    return prepare_meters(
        TableFiles.of(spark, tables, "meter_files"),
        output or scratch_path(spark, "meters"),
    )


def prepare_meter_forecast_dataset(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Prepare one univariate forecasting series per meter, split and standardised, with calendar covariates."""
    output = output or scratch_path(spark, "meter-data")
    return forecast_data(
        prepare_meter_series(spark, tables, output), "meter", ["usage"], output
    ).steps
