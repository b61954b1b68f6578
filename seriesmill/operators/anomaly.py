"""Score points, raise alerts from the scores, and match alerts to labelled anomaly segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmill.operators.align import expand_range
from seriesmill.operators.timeline import BLOCK, LAST, SUM, Timeline
from seriesmill.operators.windows import shift_series
from seriesmill.runtime import block_rows, materialize

TRAILING_POINTS = 21
WARM_UP_POINTS = 22
THRESHOLD_STDDEVS = 4
MIN_TRAILING_MEAN = 1e-9

_FLAGGED_EXPR = "int(coalesce(score > threshold, false))"


def relative_to_trailing_mean(
    df: DataFrame, timeline: Timeline, value: str, n: int = TRAILING_POINTS
) -> DataFrame:
    """Add ``trailing_mean`` of the ``n`` previous values and ``score``, the value's relative deviation from it.

    Both are null until ``n`` previous values exist, and the score is also null where the mean is near zero. The mean of
    equal values is exactly that value, so a constant segment scores 0 with no floating-point error.
    """

    def add_trailing_mean(rows: DataFrame, window: WindowSpec) -> DataFrame:
        count, low, high, mean = (
            agg(value).over(window.rowsBetween(-n, -1))
            for agg in (F.count, F.min, F.max, F.avg)
        )
        return rows.withColumn(
            "trailing_mean",
            F.when(count < n, None).when(low == high, low).otherwise(mean),
        )

    score = f"if(abs(trailing_mean) < {MIN_TRAILING_MEAN}, null, (`{value}` - trailing_mean) / trailing_mean)"
    return timeline.sliding(df, add_trailing_mean, before=n).withColumn(
        "score", F.expr(score)
    )


def threshold_from_train(
    df: DataFrame, timeline: Timeline, is_train: str, k: float = THRESHOLD_STDDEVS
) -> DataFrame:
    """Return test rows, ``flagged`` where the score exceeds the series' training mean plus ``k`` standard deviations.

    ``is_train`` is a SQL predicate that is true for a prefix of each series. The first ``WARM_UP_POINTS`` scores are
    excluded when computing ``threshold``. In the result, ``pos`` is relative to the first test row.
    """
    train_score = f"if({is_train} and pos >= {WARM_UP_POINTS}, score, null)"
    train_stats = {
        f"_{name}": F.expr(f"{name}({train_score})")
        for name in ("min", "max", "avg", "stddev_pop")
    }
    train_stats["_n_train"] = F.expr(f"count(if({is_train}, 1, null))")
    test_rows = timeline.totals(df, train_stats).filter(f"not ({is_train})")
    threshold = F.expr(f"if(_min = _max, _min, _avg + {k} * _stddev_pop)")
    test_rows = test_rows.withColumns(
        {"threshold": threshold, "pos": F.expr("pos - _n_train")}
    ).drop(*train_stats)
    return test_rows.withColumn("flagged", F.expr(_FLAGGED_EXPR))


def threshold_expanding(
    df: DataFrame, timeline: Timeline, warm_up_col: str, k: float = THRESHOLD_STDDEVS
) -> DataFrame:
    """Mark scores as ``flagged`` above the expanding mean plus ``k`` standard deviations, including the current row.

    ``threshold`` is null until the score count reaches the value in ``warm_up_col``. Sums are centred on the series'
    first score, which keeps the variance numerically stable and exactly zero for constant scores.
    """
    with_baseline = timeline.totals(
        df, {"_base": F.expr("min_by(score, if(score is null, null, pos))")}
    )
    sums = {
        "_n": (SUM, F.expr("bigint(score is not null)")),
        "_sum": (SUM, F.expr("score - _base")),
        "_squares": (SUM, F.expr("(score - _base) * (score - _base)")),
    }
    stddev = "sqrt(greatest(_squares / _n - (_sum / _n) * (_sum / _n), 0))"
    threshold = F.expr(
        f"if(_n >= greatest(`{warm_up_col}`, 1), _base + _sum / _n + {k} * {stddev}, null)"
    )
    with_threshold = (
        timeline.running(with_baseline, sums)
        .withColumn("threshold", threshold)
        .drop("_base", *sums)
    )
    return with_threshold.withColumn("flagged", F.expr(_FLAGGED_EXPR))


def suppress_repeat_alerts(df: DataFrame, timeline: Timeline, delay: int) -> DataFrame:
    """Add ``alert``, which equals ``flagged`` unless one of the ``delay`` previous rows raised an alert.

    A suppressed flag does not extend the cooldown, and a series' first ``delay`` rows are never suppressed. Each
    decision therefore depends on the previous one. This sequential scan visits only flagged positions and runs per
    block for long series.
    """
    rows = materialize(df)
    block_size = (
        block_rows(df.sparkSession) if timeline.in_blocks else timeline.longest + 1
    )
    flags_by_block = rows.filter("flagged = 1").groupBy(
        *timeline.keys, F.expr(f"pos div {block_size} * {block_size}").alias(BLOCK)
    )
    blocks = flags_by_block.agg(F.sort_array(F.collect_list("pos")).alias("flags"))
    if timeline.in_blocks:
        blocks = blocks.join(
            _last_alert_before(blocks, timeline.keys, delay), [*timeline.keys, BLOCK]
        )
    else:
        blocks = blocks.withColumn("last_alert", F.expr(f"{-delay - 1}L"))
    alerts_expr = f"""aggregate(flags, array(last_alert),
        (alerts, pos) -> if({_not_suppressed_expr("element_at(alerts, -1)", delay)}, array_append(alerts, pos), alerts),
        alerts -> slice(alerts, 2, size(alerts)))"""
    alerts = blocks.select(
        *timeline.keys,
        F.explode(F.expr(alerts_expr)).alias("pos"),
        F.lit(1).alias("alert"),
    )
    return rows.join(alerts, [*timeline.keys, "pos"], "left").fillna(0, ["alert"])


def _not_suppressed_expr(last_alert: str, delay: int) -> str:
    return f"pos < {delay} or pos - {last_alert} > {delay}"


def _last_alert_before(blocks: DataFrame, keys: Sequence[str], delay: int) -> DataFrame:
    """Return the position of the latest alert before each block of flags.

    A block has only ``delay + 1`` possible entry states, determined by the distance to that alert. Each block
    precomputes its last alert for every state. These small transition tables are composed along the series, restarting
    after each gap between flags longer than ``delay``.
    """
    exit_states = f"""transform(sequence(0, {delay}), gap ->
        aggregate(flags, {BLOCK} - 1 - gap, (latest, pos) -> if({_not_suppressed_expr("latest", delay)}, pos, latest)))"""
    previous_flag = F.lag("last_flag").over(Window.partitionBy(*keys).orderBy(BLOCK))
    chain_start = F.when(F.col("first_flag") - previous_flag > delay, F.col(BLOCK))
    transition_expr = f"struct({BLOCK} as start, {exit_states} as exits) as table"
    transitions = blocks.selectExpr(
        *keys,
        BLOCK,
        transition_expr,
        "flags[0] as first_flag",
        "element_at(flags, -1) as last_flag",
    )
    transitions = transitions.withColumn(
        "chain", F.max(chain_start).over(Window.partitionBy(*keys).orderBy(BLOCK))
    )
    preceding_window = (
        Window.partitionBy(*keys, "chain")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_alert_expr = f"aggregate(earlier, {-delay - 1}L, (latest, b) -> b.exits[int(least(b.start - 1 - latest, {delay}))])"
    history = transitions.withColumn(
        "earlier", F.collect_list("table").over(preceding_window)
    )
    return history.select(*keys, BLOCK, F.expr(last_alert_expr).alias("last_alert"))


def assign_slots(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add each point's ``slot`` on a regular grid whose ``slot_step`` is the smallest gap in its series.

    Also adds ``slot_origin``, the series' first timestamp, and ``next_slot``, which is null for its last point.
    """
    (time_col,) = timeline.order
    with_next = shift_series(df, timeline, {"_next": time_col}, -1)
    with_gap = timeline.totals(
        with_next,
        {"slot_origin": F.min(time_col), "_gap": F.expr(f"min(_next - `{time_col}`)")},
    )
    with_step = with_gap.withColumn("slot_step", F.expr("coalesce(_gap, 1)"))
    slot_exprs = {
        "slot": f"(`{time_col}` - slot_origin) div slot_step",
        "next_slot": "(_next - slot_origin) div slot_step",
    }
    return with_step.withColumns(
        {name: F.expr(expr) for name, expr in slot_exprs.items()}
    ).drop("_next", "_gap")


def densify_slots(
    df: DataFrame, keys: Sequence[str], flag_cols: Sequence[str]
) -> DataFrame:
    """Return one row per slot, with its ``slot_time`` and whether a point was ``observed``. Flags are 0 in empty slots."""
    points = df.select(
        *keys,
        *flag_cols,
        "slot_origin",
        "slot_step",
        "next_slot",
        F.col("slot").alias("_own"),
    )
    grid = expand_range(
        points, "slot", F.col("_own"), F.expr("coalesce(next_slot - 1, _own)")
    )
    return grid.selectExpr(
        *keys,
        "slot",
        "slot_origin + slot * slot_step as slot_time",
        "slot = _own as observed",
        *(f"if(slot = _own, `{flag}`, 0) as `{flag}`" for flag in flag_cols),
    )


def adjust_by_segment(df: DataFrame, timeline: Timeline, delay: int) -> DataFrame:
    """Apply point adjustment to alerts, adding the slot columns and ``adjusted``.

    A segment is a run of consecutive slots with ``is_anomaly`` 1. ``adjusted`` is 1 throughout a segment that has an
    alert in its first ``delay + 1`` slots, and 0 in other segments. Outside segments it equals ``alert``. Empty slots
    only terminate segments, so they are never materialised.
    """

    def annotate_segments(rows: DataFrame, window: WindowSpec) -> DataFrame:
        anomalous_slot = F.expr("if(is_anomaly = 1, slot, null)")
        slot = F.col("slot")
        is_start = ~F.lag(anomalous_slot).over(window).eqNullSafe(slot - 1)
        is_end = ~F.lead(anomalous_slot).over(window).eqNullSafe(slot + 1)
        detection_window = window.rowsBetween(0, delay)
        first_alert = F.expr("min(if(alert = 1, slot, null))").over(detection_window)
        segment_end = F.expr("min(if(_ends, slot, null))").over(detection_window)
        with_boundaries = rows.withColumns({"_starts": is_start, "_ends": is_end})
        return with_boundaries.withColumns(
            {"_first_alert": first_alert, "_run_end": segment_end}
        )

    annotated = timeline.sliding(
        assign_slots(df, timeline), annotate_segments, before=1, after=delay + 1
    )
    is_detected = "int(coalesce(_first_alert <= _run_end, _first_alert is not null))"
    forward_filled = timeline.running(
        annotated,
        {
            "_found": (
                LAST,
                F.expr(f"if(is_anomaly = 1 and _starts, {is_detected}, null)"),
            )
        },
    )
    adjusted = forward_filled.withColumn(
        "adjusted", F.expr("if(is_anomaly = 1, _found, alert)")
    )
    return adjusted.drop("_starts", "_ends", "_first_alert", "_run_end", "_found")
