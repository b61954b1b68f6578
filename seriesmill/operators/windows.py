"""Lag and sliding-window features. Offsets are always measured in rows, not elapsed time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from seriesmill.operators.timeline import (
    BLOCK,
    LAST,
    PRODUCT,
    Timeline,
    assign_overlapping_blocks,
)
from seriesmill.runtime import block_rows, repartition_by_size


def shift_series(
    df: DataFrame,
    timeline: Timeline,
    columns: Mapping[str, str],
    offset: int,
    fill: object = None,
) -> DataFrame:
    """Add columns lagged by ``offset`` rows (a lead if negative), using ``fill`` outside the series.

    ``columns`` maps output names to source columns.
    """

    def add_shifted(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {
                name: F.lag(source, offset, fill).over(window)
                for name, source in columns.items()
            }
        )

    return timeline.sliding(
        df, add_shifted, before=max(offset, 0), after=max(-offset, 0)
    )


def pct_change(
    df: DataFrame, timeline: Timeline, columns: Mapping[str, str]
) -> DataFrame:
    """Add the relative change from the previous row. ``columns`` maps output names to source columns.

    Nulls are forward-filled first. The change is null where the previous value is null or zero.
    """
    ffill_aggs = {
        f"_{name}": (LAST, F.expr(f"double(`{source}`)"))
        for name, source in columns.items()
    }
    lagged = shift_series(
        timeline.running(df, ffill_aggs),
        timeline,
        {name: f"_{name}" for name in columns},
        1,
    )
    changes = {name: F.expr(f"try_divide(`_{name}`, `{name}`) - 1") for name in columns}
    return lagged.withColumns(changes).drop(*ffill_aggs)


def lag_features(
    df: DataFrame, timeline: Timeline, value: str, n_lags: int = 18
) -> DataFrame:
    """Add ``lags``, the previous ``n_lags`` values, most recent first. Rows with a null value or lag are dropped."""

    def add_lags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "lags",
            F.array(*(F.lag(value, k).over(window) for k in range(1, n_lags + 1))),
        )

    is_complete = f"`{value}` is not null and forall(lags, lag -> lag is not null)"
    return timeline.sliding(df, add_lags, before=n_lags).filter(is_complete)


def compound_returns(
    df: DataFrame,
    timeline: Timeline,
    columns: Mapping[str, str],
    anchor: str = "anchor",
) -> DataFrame:
    """Compound returns into levels: ``anchor`` times the cumulative product of one plus the return.

    ``columns`` maps output names to return columns. A null return gives a null level and is skipped in later
    products. Zero and negative factors are applied unchanged.
    """
    growth = timeline.running(
        df,
        {
            name: (PRODUCT, F.expr(f"1 + `{source}`"))
            for name, source in columns.items()
        },
    )
    levels = {
        name: F.expr(f"if(`{source}` is null, null, `{anchor}` * `{name}`)")
        for name, source in columns.items()
    }
    return growth.withColumns(levels)


def difference(
    df: DataFrame, timeline: Timeline, value: str, order: Column, max_order: int
) -> DataFrame:
    """Difference each series ``order`` times, where ``order`` is at most ``max_order``.

    The first ``order`` rows are dropped and ``pos`` restarts at 0.
    """

    def add_lags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "_recent",
            F.array(
                value, *(F.lag(value, k + 1).over(window) for k in range(max_order))
            ),
        )

    terms, diff_exprs = [f"_recent[{k}]" for k in range(max_order + 1)], []
    while terms:
        diff_exprs.append(terms[0])
        terms = [f"({later} - {earlier})" for later, earlier in zip(terms, terms[1:])]
    diff_value = F.get(F.expr(f"array({', '.join(diff_exprs)})"), order)
    trimmed = timeline.sliding(df, add_lags, before=max_order).filter(
        F.col("pos") >= order
    )
    return trimmed.withColumns({value: diff_value, "pos": F.col("pos") - order}).drop(
        "_recent"
    )


def add_context_window(
    df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    output_col: str,
    start: int,
    end: int,
) -> DataFrame:
    """Add ``output_col``, a flat, time-major array of the channels from ``pos + start`` through ``pos + end``.

    Positions outside the series are padded with nulls. Each block is packed into one array that its rows slice. This
    costs one array copy per row, whereas a sliding window frame would re-aggregate the whole frame for every row.
    """
    block_size = block_rows(df.sparkSession)
    width = len(channels)
    before, after = max(-start, 0), max(end, 0)
    step_struct = F.struct(
        "pos", *(column for column in df.columns if column not in (*keys, "pos"))
    )
    blocks = repartition_by_size(
        assign_overlapping_blocks(df, block_size, before, after), *keys, BLOCK
    )
    packed = blocks.groupBy(*keys, BLOCK).agg(
        F.sort_array(F.collect_list(step_struct)).alias("_steps")
    )
    values_sql = ", ".join(f"double(step.`{channel}`)" for channel in channels)
    padded_expr = (
        f"concat(array_repeat(double(null), {before * width}), flatten(transform(_steps, step -> array({values_sql}))), "
        f"array_repeat(double(null), {after * width}))"
    )
    buffers = packed.selectExpr(
        "*", f"{padded_expr} as _cells", f"_steps[0].pos - {before} as _origin"
    )
    steps = buffers.select(
        *keys, BLOCK, "_cells", "_origin", F.inline("_steps")
    ).filter(f"{BLOCK} = pos div {block_size}")
    slice_expr = f"slice(_cells, int(pos + {start} - _origin) * {width} + 1, {(end - start + 1) * width})"
    return steps.select(*df.columns, F.expr(slice_expr).alias(output_col))


def sliding_contexts(
    df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    stride: int = 1,
    padding: int = 200,
    causal: bool = True,
) -> DataFrame:
    """Return every ``stride``-th step with a ``context`` window for input to a sequence model.

    The window holds ``padding`` preceding steps, ``stride`` steps starting at the current one and, unless ``causal``,
    ``padding`` following steps.
    """
    end = stride - 1 + (0 if causal else padding)
    return add_context_window(df, keys, channels, "context", -padding, end).filter(
        f"pos % {stride} = 0"
    )


def horizon_labels(
    df: DataFrame,
    timeline: Timeline,
    channels: Sequence[str],
    horizon: int,
    warm_up: int = 0,
) -> DataFrame:
    """Add ``labels``, the channel values of the next ``horizon`` steps.

    Steps whose labels extend beyond their ``split`` are dropped, as are the first ``warm_up`` training steps.
    """
    shifted = shift_series(df, timeline, {"_split_ahead": "split"}, -horizon)
    is_usable = F.expr(
        f"split = _split_ahead and (split != 'train' or pos >= {warm_up})"
    )
    flagged = shifted.withColumn("_usable", is_usable).drop("_split_ahead")
    return (
        add_context_window(flagged, timeline.keys, channels, "labels", 1, horizon)
        .filter("_usable")
        .drop("_usable")
    )
