"""Evaluation metrics for regression, classification, alerts and sample-based forecasts."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.timeline import SUM, Timeline
from seriesmill.runtime import materialize

BAND_QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

# Builds an aggregate expression from the actual and predicted columns.
Metric = Callable[[Column, Column], Column]

ERROR_METRICS: dict[str, Metric] = {
    "mse": lambda actual, predicted: F.avg((predicted - actual) * (predicted - actual)),
    "rmse": lambda actual, predicted: F.sqrt(ERROR_METRICS["mse"](actual, predicted)),
    "mae": lambda actual, predicted: F.avg(F.abs(predicted - actual)),
    "mape": lambda actual, predicted: F.avg(
        F.abs(predicted - actual)
        / F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
    ),
}


def regression_metrics(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
    metrics: Mapping[str, Metric] = ERROR_METRICS,
) -> DataFrame:
    """Compute ``n_pairs`` and ``metrics`` over rows where both values are non-null. ``mape`` is a fraction."""
    pair = F.col(actual_col), F.col(predicted_col)
    metric_exprs = (metric(*pair).alias(name) for name, metric in metrics.items())
    return (
        df.filter(pair[0].isNotNull() & pair[1].isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("n_pairs"), *metric_exprs)
    )


def pivot_metric(
    scores_df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    metric: str,
) -> DataFrame:
    """Pivot ``metric`` on ``pivot_col``, producing a ``<metric>_<value>`` column for each of ``values``."""
    pivot_exprs = (
        F.max(F.when(F.col(pivot_col) == value, F.col(metric))).alias(
            f"{metric}_{value}"
        )
        for value in values
    )
    return scores_df.groupBy(*by).agg(*pivot_exprs)


def accuracy(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_test`` and the fraction of rows where ``predicted`` equals ``class_name`` for each group."""
    return df.groupBy(*by).agg(
        F.expr("count(*) as n_test"),
        F.expr("avg(int(predicted <=> class_name)) as accuracy"),
    )


def average_precision(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute macro average precision for each group.

    Expects one row per instance and ``candidate`` class, with a ``score`` and the true ``class_name``. Tied scores
    share a threshold, and precision is not interpolated. Classes with no positive instances are excluded. With
    exactly two classes, only the one that sorts last is scored, as the positive class.
    """
    thresholds_df = materialize(
        scores_df.groupBy(*by, "candidate", F.expr("-score as _descending")).agg(
            F.expr("count(*) as _cases"),
            F.expr("count_if(candidate = class_name) as _hits"),
        )
    )
    timeline = Timeline.of(thresholds_df, [*by, "candidate"], "_descending")
    curve_df = timeline.running(
        thresholds_df,
        {"_all_cases": (SUM, F.col("_cases")), "_all_hits": (SUM, F.col("_hits"))},
    )
    area = F.expr(
        "try_divide(sum(_hits * (_all_hits / _all_cases)), sum(_hits)) as area"
    )
    per_class_df = curve_df.groupBy(*by, "candidate").agg(area)
    macro_average = F.expr("if(count(*) = 2, max_by(area, candidate), avg(area))")
    return per_class_df.groupBy(*by).agg(macro_average.alias("average_precision"))


def alert_metrics(df: DataFrame) -> DataFrame:
    """Compute overall confusion counts, precision, recall and F1 of ``adjusted`` against ``is_anomaly``.

    Returns a single row. Undefined metrics are reported as 0.
    """
    counts_df = df.selectExpr(
        "count_if(is_anomaly = 1 and adjusted = 1) as tp",
        "count_if(is_anomaly = 0 and adjusted = 1) as fp",
        "count_if(is_anomaly = 1 and adjusted = 0) as fn",
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fp), 0) as precision",
        "coalesce(try_divide(tp, tp + fn), 0) as recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) as f1",
    )


def exact_quantiles(
    df: DataFrame, timeline: Timeline, quantiles: Mapping[str, float] = BAND_QUANTILES
) -> DataFrame:
    """Compute ``n_samples`` and linearly interpolated quantiles of the timeline's first ordering column per key.

    Each quantile is interpolated from the two nearest ranks, which avoids collecting a whole group in memory.
    """
    value_sql = f"`{timeline.order[0]}`"
    ranked_df = timeline.totals(
        timeline.number(df, "_length"), {"_n": F.expr(f"count({value_sql})")}
    )
    rank = "pos - (_length - _n)"
    agg_exprs = [F.expr("max(_n) as n_samples")]
    for name, q in quantiles.items():
        target_rank = f"({q!r}D * (_n - 1))"
        lower, upper = (
            f"max(if({rank} = {round_fn}({target_rank}), {value_sql}, null))"
            for round_fn in ("floor", "ceil")
        )
        agg_exprs.append(
            F.expr(
                f"{lower} + ({upper} - {lower}) * max({target_rank} - floor({target_rank})) as `{name}`"
            )
        )
    return ranked_df.groupBy(*timeline.keys).agg(*agg_exprs)


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = BAND_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute ``n_values`` and quantiles per group from a mergeable sketch, within ``rank_error`` of the true rank."""
    sketch = F.percentile_approx(value, list(quantiles.values()), int(1 / rank_error))
    estimates_df = df.groupBy(*by).agg(
        F.count(value).alias("n_values"), sketch.alias("_quantiles")
    )
    return estimates_df.selectExpr(
        *by,
        "n_values",
        *(f"_quantiles[{i}] as `{name}`" for i, name in enumerate(quantiles)),
    )
