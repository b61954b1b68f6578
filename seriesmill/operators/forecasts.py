"""Apply a sample-based forecaster to each series and summarise the sample paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.arrays import sorted_quantile
from seriesmill.functions.draws import draw
from seriesmill.functions.times import HOUR, from_seconds, to_seconds
from seriesmill.kernels import to_lists, to_vector
from seriesmill.operators.metrics import BAND_QUANTILES
from seriesmill.operators.timeline import Timeline
from seriesmill.runtime import materialize, repartition_by_size


class Forecaster(Protocol):
    """A callable that samples forecast paths from the history of one series.

    It receives the full history unless it defines ``history_needed(horizon, n_samples)`` to limit the lookback.
    """

    def __call__(
        self,
        history: np.ndarray,
        horizon: int,
        n_samples: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return an ``(n_samples, horizon)`` array. ``history`` is oldest first; NaN marks missing values in both."""


@dataclass(frozen=True)
class SeasonalNaiveForecaster:
    """Seasonal naive baseline: sample path s repeats the s-th most recent season, e.g. the same hour s days ago."""

    season: int = 24

    def history_needed(self, horizon: int, n_samples: int) -> int:
        """Return the lookback in steps: one season per sample path."""
        return self.season * n_samples

    def __call__(
        self,
        history: np.ndarray,
        horizon: int,
        n_samples: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        indices = (
            len(history)
            + np.arange(horizon) % self.season
            - self.season * np.arange(1, n_samples + 1)[:, None]
        )
        return np.where(indices >= 0, history.take(indices, mode="clip"), np.nan)


@dataclass(frozen=True)
class HistoricalSimulationForecaster:
    """Historical simulation: step h of path s is the last value plus the h-step change that ended s steps ago."""

    def history_needed(self, horizon: int, n_samples: int) -> int:
        """Return the lookback in steps needed to cover the full-horizon change of the last sample path."""
        return horizon + n_samples

    def __call__(
        self,
        history: np.ndarray,
        horizon: int,
        n_samples: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        end_indices = len(history) - 1 - np.arange(n_samples)[:, None]
        start_indices = end_indices - np.arange(1, horizon + 1)
        paths = (
            history[-1]
            + history.take(end_indices, mode="clip")
            - history.take(start_indices, mode="clip")
        )
        return np.where(start_indices >= 0, paths, np.nan)


def history_needed(forecaster: Forecaster, horizon: int, n_samples: int) -> int | None:
    """Return the forecaster's lookback in steps, or None if it uses the full history."""
    return (
        forecaster.history_needed(horizon, n_samples)
        if hasattr(forecaster, "history_needed")
        else None
    )


def collect_recent_histories(
    df: DataFrame,
    timeline: Timeline,
    value: str,
    lookback: int | None,
    min_history: int = 1,
) -> DataFrame:
    """Collect the last ``lookback`` values (all if None) of each series into ``history``.

    ``origin_ts`` is the latest timestamp of the series. Series with fewer than ``min_history`` rows are dropped.
    """
    recent_df = timeline.number(df, "_length").filter(f"_length >= {min_history}")
    if lookback is not None:
        recent_df = recent_df.filter(f"pos >= _length - {lookback}")
    history = F.sort_array(F.collect_list(F.struct("pos", value)))[value]
    return recent_df.groupBy(*timeline.keys).agg(
        F.max("ts").alias("origin_ts"), history.alias("history")
    )


def sample_paths(
    histories_df: DataFrame,
    keys: Sequence[str],
    forecaster: Forecaster,
    horizon: int,
    n_samples: int,
    seed: int = 0,
) -> DataFrame:
    """Forecast from each series' ``history``, returning one row of ``samples`` per 1-based forecast ``step``."""

    @F.arrow_udf("array<array<double>>")
    def forecast(histories: pa.Array, seeds: pa.Array) -> pa.Array:
        paths = np.empty((len(histories), horizon, n_samples))
        for i, (history, series_seed) in enumerate(
            zip(histories, seeds.to_numpy().astype(np.uint64))
        ):
            samples = forecaster(
                to_vector(history.values),
                horizon,
                n_samples,
                np.random.default_rng(series_seed),
            )
            if np.shape(samples) != (n_samples, horizon):
                raise ValueError(
                    f"The forecaster returned shape {np.shape(samples)}, not {(n_samples, horizon)}."
                )
            paths[i] = np.transpose(samples)
        return to_lists(paths)

    paths_df = repartition_by_size(histories_df, *keys).withColumn(
        "history", forecast("history", draw(seed, "forecast", *keys))
    )
    steps_df = paths_df.select(
        "*", F.posexplode_outer("history").alias("step", "samples")
    ).drop("history")
    return steps_df.withColumn("step", F.expr("step + 1"))


def with_quantile_bands(
    paths_df: DataFrame, quantiles: Mapping[str, float] = BAND_QUANTILES
) -> DataFrame:
    """Add linearly interpolated quantiles of each row's non-null ``samples``."""
    sorted_df = paths_df.withColumn("_sorted", F.sort_array(F.array_compact("samples")))
    return sorted_df.withColumns(
        {name: sorted_quantile("_sorted", q) for name, q in quantiles.items()}
    ).drop("_sorted")


def backtest(
    df: DataFrame,
    key: str,
    value: str,
    forecaster: Forecaster,
    horizon: int,
    n_samples: int,
    min_history: int = 32,
    step_seconds: int = HOUR,
) -> tuple[DataFrame, DataFrame]:
    """Hold out the ``horizon`` steps ending at the latest timestamp in ``df`` and forecast them from earlier data.

    The forecaster receives a regularly spaced history with NaN for missing values. Returns two DataFrames: the
    ``samples`` and ``truth`` per series and holdout timestamp, and the series skipped for having fewer than
    ``min_history`` steps of history.
    """
    time_ranges_df = materialize(
        df.groupBy(key).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    cutoff = (time_ranges_df.agg(to_seconds(F.max("last_ts"))).first()[0] or 0) - (
        horizon - 1
    ) * step_seconds
    series_df = time_ranges_df.selectExpr(
        key,
        f"greatest(({cutoff} - unix_timestamp(first_ts)) div {step_seconds}, 0) as n_history",
    )
    lookback = history_needed(forecaster, horizon, n_samples)
    recent_df = (
        df
        if lookback is None
        else df.filter(
            F.col("ts") >= from_seconds(F.lit(cutoff - lookback * step_seconds))
        )
    )
    points_df = recent_df.selectExpr(
        key, f"({cutoff} - unix_timestamp(ts)) div {step_seconds} as age", value
    ).distinct()
    ages = F.explode(F.sequence(F.lit(1), F.least("n_history", F.lit(lookback)))).alias(
        "age"
    )
    grid_df = (
        series_df.filter(f"n_history >= {max(min_history, 1)}")
        .select(key, ages)
        .join(points_df, [key, "age"], "left")
    )
    history = F.sort_array(F.collect_list(F.struct("age", value)), asc=False)[value]
    paths_df = sample_paths(
        grid_df.groupBy(key).agg(history.alias("history")),
        [key],
        forecaster,
        horizon,
        n_samples,
    )
    actuals_df = points_df.filter("age <= 0").selectExpr(
        key, "int(1 - age) as step", f"`{value}` as truth"
    )
    ts = from_seconds(F.expr(f"{cutoff}L + (step - 1) * {step_seconds}L"))
    forecasts_df = paths_df.join(actuals_df, [key, "step"], "left").select(
        key, ts.alias("ts"), "truth", "samples"
    )
    return forecasts_df, series_df.filter(f"n_history < {max(min_history, 1)}")
