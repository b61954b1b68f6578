"""Row, series and channel filters."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seriesmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEKDAYS,
    timestamp_literal,
    to_seconds,
    weekday_number,
)
from seriesmill.runtime import join_summary


def filter_session(
    df: DataFrame,
    start: time = time(17, 30),
    end: time = time(22, 59),
    closed_days: Collection[str] = ("Saturday",),
) -> DataFrame:
    """Keep rows with ``start <= time of day < end``, excluding ``closed_days``. A session may span midnight."""
    start_seconds, end_seconds = (
        bound.hour * HOUR + bound.minute * MINUTE + bound.second
        for bound in (start, end)
    )
    in_session = (
        F.pmod(to_seconds("ts") - start_seconds, DAY)
        < (end_seconds - start_seconds) % DAY
    )
    return df.filter(
        in_session
        & ~weekday_number("ts").isin([WEEKDAYS.index(day) for day in closed_days])
    )


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep rows with ``start <= ts < end``. A bound of None leaves that side unbounded."""
    if start:
        df = df.filter(F.col("ts") >= timestamp_literal(start))
    return df.filter(F.col("ts") < timestamp_literal(end)) if end else df


def filter_universe(
    df: DataFrame, key: str, universe: DataFrame | Collection[str] | None
) -> DataFrame:
    """Keep rows whose key is in ``universe``, or all rows if ``universe`` is None."""
    if universe is None:
        return df
    if isinstance(universe, DataFrame):
        return df.join(universe.select(key), key, "left_semi")
    return df.filter(F.col(key).isin(list(universe)))


def distinct_series(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct series keys."""
    return df.select(*keys).distinct()


def find_missing_series(
    expected_df: DataFrame, actual_df: DataFrame, key: str
) -> DataFrame:
    """Return the series in ``expected_df`` that have no rows in ``actual_df``."""
    return expected_df.join(distinct_series(actual_df, key), key, "left_anti")


def filter_by_null_ratio(
    df: DataFrame, key: str, value: str, max_ratio: float = 0.3
) -> DataFrame:
    """Return the series whose missing ratio, over all distinct timestamps in ``df``, is strictly below ``max_ratio``.

    ``df`` must have at most one row per series and timestamp. The ratio is derived from counts, which avoids
    building a dense grid.
    """
    non_null_counts_df = df.groupBy(key).agg(F.count(value).alias("n_filled"))
    counts_df = join_summary(
        non_null_counts_df, df.agg(F.count_distinct("ts").alias("n_times")), []
    )
    missing_df = counts_df.selectExpr(key, "n_times", "n_times - n_filled as n_missing")
    return missing_df.withColumn("missing_ratio", F.expr("n_missing / n_times")).filter(
        F.col("missing_ratio") < max_ratio
    )


def filter_by_coverage(
    counts_df: DataFrame, count_col: str, min_ratio: float = 0.7
) -> DataFrame:
    """Add ``coverage`` (count divided by the maximum count) and keep the series strictly above ``min_ratio``."""
    coverage = F.try_divide(count_col, counts_df.agg(F.max(count_col)).scalar())
    return counts_df.withColumn("coverage", coverage).filter(
        F.col("coverage") > min_ratio
    )


def find_active_series(df: DataFrame, key: str, value: str, cutoff: date) -> DataFrame:
    """Return the keys of series whose values have a non-zero sum over ``ts <= cutoff``.

    Values are summed as decimals, so offsetting values give exactly zero regardless of summation order.
    """
    history_df = df.filter(F.col("ts") <= timestamp_literal(cutoff))
    totals_df = history_df.groupBy(key).agg(
        F.sum(F.col(value).cast("decimal(38, 10)")).alias("total")
    )
    return totals_df.filter("total != 0").select(key)


def drop_incomplete_times(
    df: DataFrame, panel_keys: Sequence[str], key: str, value: str
) -> DataFrame:
    """Keep the timestamps at which every series in a panel has a non-null value.

    ``df`` must have at most one row per series and timestamp.
    """
    panel_sizes_df = df.groupBy(*panel_keys).agg(
        F.count_distinct(key).alias("n_series")
    )
    counts_df = join_summary(
        df.groupBy(*panel_keys, "ts").agg(F.count(value).alias("n_filled")),
        panel_sizes_df,
        panel_keys,
    )
    return df.join(
        counts_df.filter("n_filled = n_series"), [*panel_keys, "ts"], "left_semi"
    )


def select_channels(
    channels: Sequence[str], univariate: bool = False, target: str | None = None
) -> list[str]:
    """Return the channels to forecast: ``target`` if given, the last channel if ``univariate``, otherwise all."""
    if target is not None and target not in channels:
        raise ValueError(f"There is no channel {target!r} among {list(channels)}.")
    return [target or channels[-1]] if univariate or target else list(channels)


def cast_numeric(df: DataFrame, dtype: str = "float") -> DataFrame:
    """Cast every numeric column to ``dtype``, by default the 32-bit float that forecasters expect."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns({name: F.col(name).cast(dtype) for name in numeric_cols})


def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``, including its null values.

    Rows with the same key and version must be exact duplicates.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(
            F.expr(f"max_by(`{name}`, `{version_col}`) as `{name}`")
            for name in non_key_cols
        )
    )
