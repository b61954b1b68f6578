"""Standardisation and label encoding. Statistics are fitted on the training rows and applied to all rows.

Constant columns are detected by comparing the minimum and maximum, because floating-point error can leave the
computed standard deviation slightly above zero. Their values are scaled to exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.timeline import Timeline
from seriesmill.runtime import join_summary

IS_TRAIN = "split = 'train'"
SCALE_COLUMN = "scale"


def _scale(minimum: str, maximum: str, mean: str, stddev: str, sample: bool) -> str:
    constant_scale = (
        f"struct({minimum} as mean, double({'null' if sample else 1}) as deviation)"
    )
    return f"if({minimum} = {maximum} or {stddev} = 0, {constant_scale}, struct({mean} as mean, {stddev} as deviation))"


def _build_statistic_exprs(column: str, fit_condition: str, sample: bool) -> list[str]:
    agg_fns = ("min", "max", "avg", "stddev_samp" if sample else "stddev_pop")
    return [
        f"{agg_fn}(if({fit_condition}, double(`{column}`), null))" for agg_fn in agg_fns
    ]


def zscore_per_series(
    df: DataFrame,
    timeline: Timeline,
    column: str,
    output_col: str,
    fit_condition: str = IS_TRAIN,
    sample: bool = False,
) -> DataFrame:
    """Add the z-score of ``column``, fitted per series on rows matching the SQL predicate ``fit_condition``.

    Uses the population standard deviation by default, substituting 1 for a constant series. If ``sample`` is set,
    uses the sample standard deviation, and a constant series yields nulls.
    """
    stats = {
        f"_statistic_{i}": F.expr(sql)
        for i, sql in enumerate(_build_statistic_exprs(column, fit_condition, sample))
    }
    scale = _scale(*stats, sample)
    zscore = F.expr(f"(`{column}` - {scale}.mean) / {scale}.deviation")
    return timeline.totals(df, stats).withColumn(output_col, zscore).drop(*stats)


def fit_scales(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fit_condition: str = IS_TRAIN,
    sample: bool = False,
) -> DataFrame:
    """Return one row per key with a ``scale`` array holding the ``mean`` and ``deviation`` of each column."""
    scales_sql = ", ".join(
        _scale(*_build_statistic_exprs(column, "true", sample), sample)
        for column in columns
    )
    return (
        df.filter(fit_condition)
        .groupBy(*keys)
        .agg(F.expr(f"array({scales_sql}) as {SCALE_COLUMN}"))
    )


def apply_scales(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add an array of z-scores for ``columns``, using each row's ``scale``."""
    zscores = (
        f"(`{column}` - {SCALE_COLUMN}[{i}].mean) / {SCALE_COLUMN}[{i}].deviation"
        for i, column in enumerate(columns)
    )
    return df.withColumn(output_col, F.expr(f"array({', '.join(zscores)})"))


def fit_channel_scales(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with a ``scale`` array holding each channel's mean and standard deviation.

    Expects long-format input with ``channel`` and ``value`` columns.
    """
    scale = _scale(*_build_statistic_exprs("value", "true", sample=False), sample=False)
    scales_df = values_df.groupBy(*keys, "channel").agg(
        F.expr(scale).alias(SCALE_COLUMN)
    )
    return scales_df.groupBy(*keys).agg(
        F.expr(
            f"sort_array(collect_list(struct(channel, {SCALE_COLUMN}))).{SCALE_COLUMN} as {SCALE_COLUMN}"
        )
    )


def _zscore_step_sql(vector_sql: str) -> str:
    return f"transform({vector_sql}, (value, i) -> (value - get({SCALE_COLUMN}, i).mean) / get({SCALE_COLUMN}, i).deviation)"


def zscore_vectors(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    fit_condition: str = IS_TRAIN,
) -> DataFrame:
    """Standardise each dimension of a vector column per key. The fitted statistics are stored in ``scale``."""
    values_df = df.filter(fit_condition).select(
        *keys, F.posexplode(column).alias("channel", "value")
    )
    return join_summary(df, fit_channel_scales(values_df, keys), keys).withColumn(
        output_col, F.expr(_zscore_step_sql(f"`{column}`"))
    )


def zscore_global(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    fit_condition: str = IS_TRAIN,
) -> DataFrame:
    """Standardise all elements of an array column using a single mean and standard deviation per key."""
    values_df = df.filter(fit_condition).select(
        *keys, F.lit(0).alias("channel"), F.explode(column).alias("value")
    )
    zscores = f"transform(`{column}`, value -> (value - {SCALE_COLUMN}[0].mean) / {SCALE_COLUMN}[0].deviation)"
    return join_summary(df, fit_channel_scales(values_df, keys), keys).withColumn(
        output_col, F.expr(zscores)
    )


def zscore_packed(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    fit_condition: str = IS_TRAIN,
) -> DataFrame:
    """Standardise each channel of a ``(steps, channels)`` array column across all steps and instances of a key."""
    steps_df = df.filter(fit_condition).select(*keys, F.explode(column).alias("step"))
    scales_df = fit_channel_scales(
        steps_df.select(*keys, F.posexplode("step").alias("channel", "value")), keys
    )
    return join_summary(df, scales_df, keys).withColumn(
        output_col, F.expr(f"transform(`{column}`, step -> {_zscore_step_sql('step')})")
    )


def inverse_scale(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Convert a standardised vector of one or more steps back to the original units, using each row's ``scale``."""
    channel_scale = f"{SCALE_COLUMN}[i % size({SCALE_COLUMN})]"
    return df.withColumn(
        output_col,
        F.expr(
            f"transform(`{column}`, (z, i) -> z * {channel_scale}.deviation + {channel_scale}.mean)"
        ),
    )


def encode_labels(
    df: DataFrame, keys: Sequence[str], column: str, fit_condition: str = IS_TRAIN
) -> DataFrame:
    """Add ``label``, the 0-based index of a class among its key's sorted training classes. Unseen classes get null."""
    classes_df = df.filter(fit_condition).select(*keys, column).dropna().distinct()
    ranked_df = Timeline.of(classes_df, keys, column).number(classes_df)
    return join_summary(
        df, ranked_df.selectExpr(*keys, column, "int(pos) as label"), [*keys, column]
    )
