"""Resample session bars and compute returns and lag features for price models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.times import Frequency
from seriesmill.operators import windows
from seriesmill.operators.filters import filter_date_range, filter_session
from seriesmill.operators.resample import OHLCV, resample
from seriesmill.operators.splits import DateBounds, split_by_dates, union_parts
from seriesmill.operators.timeline import Timeline
from seriesmill.sources.tables import read_table

# Price models train on October 2023 and are tested on 1 through 6 November.
STUDY_PERIOD = DateBounds(
    train_start=date(2023, 10, 1),
    train_end=date(2023, 11, 1),
    test_end=date(2023, 11, 7),
)
N_LAGS = 18
CLOSE = {"close_px": "last"}


def session_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Read the consolidated bars within the trading session, including duplicates."""
    return filter_session(read_table(spark, tables, "minute_bars"))


def ticker_bars(
    bars: DataFrame, aggregates: Mapping[str, str] = OHLCV, frequency: str = "hour"
) -> DataFrame:
    """Resample to one bar per ticker and non-empty period."""
    return resample(bars, ["ticker"], frequency, aggregates, arrival="bar_id")


def ticker_timeline(bars: DataFrame, frequency: str = "hour") -> Timeline:
    """Build the timeline for :func:`ticker_bars` from the raw bars to avoid resampling twice."""
    return Timeline.of(bars, ["ticker"], "ts", step=Frequency.parse(frequency).seconds)


def return_column_mapping(columns: Mapping[str, str]) -> dict[str, str]:
    """Map return column names to their source columns, e.g. ``close_ret`` to ``close_px``."""
    return {f"{column.removesuffix('_px')}_ret": column for column in columns}


def lag_samples(
    hourly_df: DataFrame,
    timeline: Timeline,
    value: str,
    bounds: DateBounds = STUDY_PERIOD,
) -> DataFrame:
    """Return bars with complete ``target`` and ``lags``, labelled by split. Lags may cross split boundaries."""
    lagged_df = windows.lag_features(
        hourly_df.withColumn("target", F.col(value)), timeline, "target", N_LAGS
    )
    return split_by_dates(lagged_df, bounds)


def hourly_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly OHLCV bars per ticker, with the hourly mean close as a regression target."""
    bars = session_bars(spark, tables).withColumn("mean_close", F.col("close_px"))
    return ticker_bars(bars, OHLCV | {"mean_close": "mean"})


def calendar_bars(
    spark: SparkSession,
    tables: str,
    frequencies: tuple[str, ...] = ("15min", "day", "week", "month"),
) -> DataFrame:
    """Resample bars to each frequency. Weekly and monthly bars are labelled with the period end date.

    Daily, weekly and monthly bars share the same daily aggregates, which Spark computes and shuffles once.
    """
    bars = session_bars(spark, tables)
    resampled = {
        frequency: ticker_bars(bars, OHLCV, frequency) for frequency in frequencies
    }
    return union_parts(resampled, "frequency").select(
        "frequency", "ticker", "ts", *OHLCV
    )


def hourly_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the relative change in each OHLCV column between consecutive hourly bars per ticker."""
    bars = session_bars(spark, tables)
    return_columns = return_column_mapping(OHLCV)
    return windows.pct_change(
        ticker_bars(bars), ticker_timeline(bars), return_columns
    ).select("ticker", "ts", *return_columns)


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build the baseline feature table: each hourly close with its 18 lagged values."""
    bars = filter_date_range(session_bars(spark, tables), None, STUDY_PERIOD.test_end)
    samples = lag_samples(ticker_bars(bars, CLOSE), ticker_timeline(bars), "close_px")
    return samples.select("split", "ticker", "ts", "target", "lags")
