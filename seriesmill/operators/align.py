"""Align series to common time grids and fill gaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.times import HOUR, from_seconds, to_seconds
from seriesmill.operators.filters import distinct_series
from seriesmill.operators.timeline import LAST, Timeline
from seriesmill.runtime import block_rows, materialize, repartition_by_size


def expand_range(
    df: DataFrame, output_col: str, first: Column, last: Column, step: int = 1
) -> DataFrame:
    """Explode each row over ``first``, ``first + step``, ... through ``last``. Long ranges are split across tasks."""
    stride = block_rows(df.sparkSession) * step
    ranges = df.withColumns(
        {"_first": first.cast("long"), "_last": last.cast("long")}
    ).filter("_first <= _last")
    chunks = repartition_by_size(
        ranges.withColumn(
            "_first", F.expr(f"explode(sequence(_first, _last, {stride}L))")
        )
    )
    values = F.expr(
        f"explode(sequence(_first, least(_first + {stride - 1}, _last), {step}L))"
    )
    return chunks.withColumn(output_col, values).drop("_first", "_last")


def align_shared_grid(df: DataFrame, panel_timeline: Timeline, key: str) -> DataFrame:
    """Reindex each series to all timestamps observed in its panel and add ``pos``.

    ``panel_timeline`` is the timeline of each panel's distinct timestamps.
    """
    panel_keys = panel_timeline.keys
    time_axis = materialize(
        panel_timeline.number(df.select(*panel_keys, "ts").distinct(), "n_times")
    )
    lengths = time_axis.filter("pos = 0").select(*panel_keys, "n_times")
    series = distinct_series(df, *panel_keys, key).join(
        lengths, list(panel_keys), "left"
    )
    grid = expand_range(series, "pos", F.lit(0), F.expr("n_times - 1")).drop("n_times")
    with_timestamps = grid.join(time_axis.drop("n_times"), [*panel_keys, "pos"], "left")
    return with_timestamps.join(df, [*panel_keys, key, "ts"], "left")


def reindex_regular(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], step: int = HOUR
) -> DataFrame:
    """Reindex each series in ``spans`` to one row every ``step`` seconds from ``first_ts`` through ``last_ts``.

    Timestamps missing from ``df`` get null values.
    """
    grid = expand_range(
        spans, "ts", to_seconds("first_ts"), to_seconds("last_ts"), step
    )
    return grid.select(*keys, from_seconds(F.col("ts")).alias("ts")).join(
        df, [*keys, "ts"], "left"
    )


def interpolate_linear(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Interpolate nulls linearly by ``pos``, not by elapsed time. Leading and trailing nulls take the nearest value."""
    temp_cols = []
    for side in ("before", "after"):
        fill_aggs = {
            f"_{side}_{i}": (LAST, F.expr(f"double(`{name}`)"))
            for i, name in enumerate(columns)
        }
        for i, name in enumerate(columns):
            fill_aggs[f"_{side}_pos_{i}"] = (
                LAST,
                F.expr(f"if(`{name}` is null, null, pos)"),
            )
        df = timeline.running(df, fill_aggs, backwards=side == "after")
        temp_cols += fill_aggs

    def interpolate_column(i: int) -> Column:
        fraction = (
            f"try_divide(pos - _before_pos_{i}, _after_pos_{i} - _before_pos_{i})"
        )
        return F.expr(
            f"coalesce(_before_{i} + (_after_{i} - _before_{i}) * {fraction}, _before_{i}, _after_{i})"
        )

    return df.withColumns(
        {name: interpolate_column(i) for i, name in enumerate(columns)}
    ).drop(*temp_cols)


def compact_time_axis(df: DataFrame, timeline: Timeline, step: int = HOUR) -> DataFrame:
    """Add ``step_ts``, which advances ``step`` seconds per row from the series start, removing gaps such as closures."""
    with_origin = timeline.totals(
        df if "pos" in df.columns else timeline.number(df), {"_origin": F.min("ts")}
    )
    return with_origin.withColumn(
        "step_ts", from_seconds(to_seconds("_origin") + F.col("pos") * step)
    ).drop("_origin")


def join_feature_sets(
    keys: Sequence[str], *tables: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join features and targets on ``keys``, never by row order. By default, keep only keys present in all tables."""
    return reduce(lambda left, right: left.join(right, list(keys), how), tables)


def anchor_last_train(train: DataFrame, key: str, level_col: str) -> DataFrame:
    """Return each series' ``level_col`` at its last training timestamp as ``anchor``, dropping null anchors."""
    return (
        train.groupBy(key)
        .agg(F.max_by(level_col, "ts").alias("anchor"))
        .filter("anchor is not null")
    )
