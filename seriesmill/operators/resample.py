"""Resample time series to a lower frequency.

Bars are built from partial aggregates that can be merged in any order. This allows skewed series to be pre-aggregated
before the shuffle, fine periods to be rolled up into coarser ones, and streaming jobs to update stored bars.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.times import Frequency, from_seconds, to_seconds

OHLCV = {
    "open_px": "first",
    "high_px": "max",
    "low_px": "min",
    "close_px": "last",
    "volume": "sum",
}

# A row's rank within its bucket is packed into a 64-bit integer: 17 bits for the offset in seconds, then the low bits
# of its arrival sequence number. A fixed-width rank keeps the first aggregation hash-based; the remaining high bits
# of the sequence number become part of the grouping key.
_ARRIVAL_BITS = 46


class _Aggregate(NamedTuple):
    """SQL templates for the partial, merge and final stages of an aggregation."""

    partial: str
    merge: str
    final: str = "{column}"


def _first_last_aggregate(agg_fn: str) -> _Aggregate:
    rank = "if({column} is null, null, _rank)"
    selected_rank = f"{agg_fn}({rank})"
    partial_sql = (
        f"struct(_start + shiftright({selected_rank}, {_ARRIVAL_BITS}) as second, "
        f"shiftleft(_high, {_ARRIVAL_BITS}) + pmod({selected_rank}, {1 << _ARRIVAL_BITS}) as arrival, "
        f"{agg_fn}_by({{column}}, {rank}) as value)"
    )
    return _Aggregate(
        f"if({selected_rank} is null, null, {partial_sql})",
        f"{agg_fn}({{column}})",
        "{column}.value",
    )


_AGGREGATES = {
    "first": _first_last_aggregate("min"),
    "last": _first_last_aggregate("max"),
    "min": _Aggregate("min({column})", "min({column})"),
    "max": _Aggregate("max({column})", "max({column})"),
    "sum": _Aggregate("sum({column})", "sum({column})", "coalesce({column}, 0)"),
    "count": _Aggregate("count({column})", "sum({column})"),
    "mean": _Aggregate(
        "struct(sum(double({column})) as total, count({column}) as n)",
        "struct(sum({column}.total) as total, sum({column}.n) as n)",
        "try_divide({column}.total, {column}.n)",
    ),
}


def _build_aggregate_exprs(aggregates: Mapping[str, str], stage: str) -> list[Column]:
    unsupported = sorted(set(aggregates.values()) - set(_AGGREGATES))
    if unsupported:
        raise ValueError(
            f"Unsupported aggregates {unsupported}: choose from {sorted(_AGGREGATES)}."
        )
    return [
        F.expr(
            f"{getattr(_AGGREGATES[agg_fn], stage).format(column=f'`{name}`')} as `{name}`"
        )
        for name, agg_fn in aggregates.items()
    ]


def summarise_bars(
    df: DataFrame,
    keys: Sequence[str],
    frequency: Frequency,
    aggregates: Mapping[str, str],
    arrival: str | None = None,
) -> DataFrame:
    """Compute one or more mergeable partial aggregates per series and period, with the period label in ``ts``."""
    epoch_seconds = "unix_timestamp(ts)"
    arrival = f"bigint(`{arrival}`)" if arrival else "0L"
    offset = f"pmod({epoch_seconds}, {frequency.seconds})"
    ranked_df = df.selectExpr(
        "*",
        f"{epoch_seconds} - {offset} as _start",
        f"shiftright({arrival}, {_ARRIVAL_BITS}) as _high",
        f"shiftleft({offset}, {_ARRIVAL_BITS}) | ({arrival} & {(1 << _ARRIVAL_BITS) - 1}) as _rank",
    )
    partials_df = ranked_df.groupBy(*keys, "_start", "_high").agg(
        *_build_aggregate_exprs(aggregates, "partial")
    )
    start = from_seconds(F.col("_start"))
    return partials_df.select(
        *keys,
        (start if frequency.is_fixed else frequency.label(start)).alias("ts"),
        *aggregates,
    )


def merge_summaries(
    partials_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Merge partial aggregates into one row per series and ``ts``."""
    return partials_df.groupBy(*keys, "ts").agg(
        *_build_aggregate_exprs(aggregates, "merge")
    )


def finalise_bars(
    merged_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Convert merged partial aggregates to final bar values."""
    return merged_df.select(*keys, "ts", *_build_aggregate_exprs(aggregates, "final"))


def _has_arrival_overflow(df: DataFrame, arrival: str | None) -> bool:
    """Check whether any arrival sequence number is negative or needs more than ``_ARRIVAL_BITS`` bits.

    A Parquet scan can answer this from column statistics.
    """
    return (
        bool(arrival)
        and not df.filter(
            f"`{arrival}` < 0 or `{arrival}` >= {1 << _ARRIVAL_BITS}"
        ).isEmpty()
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    frequency: str,
    aggregates: Mapping[str, str | Callable[[str], Column]],
    arrival: str | None = None,
) -> DataFrame:
    """Aggregate to one row per series and non-empty period.

    ``aggregates`` maps a column to ``first``, ``last``, ``min``, ``max``, ``sum``, ``count``, ``mean`` or any Spark
    aggregate function. Nulls are ignored per column. ``first`` and ``last`` order by ``ts`` truncated to seconds and
    then by the integer column ``arrival``, never by physical row order.
    """
    period = Frequency.parse(frequency)
    builtin_aggs = {
        column: agg_fn
        for column, agg_fn in aggregates.items()
        if isinstance(agg_fn, str)
    }
    arrival = arrival if {"first", "last"} & set(builtin_aggs.values()) else None
    result_dfs = []
    if builtin_aggs:
        partials_df = summarise_bars(df, keys, period, builtin_aggs, arrival)
        if not period.is_fixed or _has_arrival_overflow(df, arrival):
            partials_df = merge_summaries(partials_df, keys, builtin_aggs)
        result_dfs.append(finalise_bars(partials_df, keys, builtin_aggs))
    if custom_exprs := [
        agg_fn(column).alias(column)
        for column, agg_fn in aggregates.items()
        if column not in builtin_aggs
    ]:
        result_dfs.append(
            df.groupBy(*keys, period.label("ts").alias("ts")).agg(*custom_exprs)
        )
    return reduce(
        lambda left, right: left.join(right, [*keys, "ts"]), result_dfs
    ).select(*keys, "ts", *aggregates)


def resample_sum_right_closed(
    df: DataFrame, keys: Sequence[str], value: str, bucket_seconds: int
) -> DataFrame:
    """Sum readings with end-of-interval timestamps into right-closed buckets ``(ts, ts + bucket_seconds]``."""
    shifted_seconds = to_seconds("ts") - 1
    sums_df = df.groupBy(
        *keys, (shifted_seconds - F.pmod(shifted_seconds, bucket_seconds)).alias("ts")
    ).agg(F.sum(value).alias(value))
    return sums_df.withColumn("ts", from_seconds(F.col("ts"))).fillna(0, [value])
