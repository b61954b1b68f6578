"""Probabilistic forecasting jobs that draw sample paths, compute quantile bands and evaluate them against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.learning.pretrained import MIN_VALUES, RecurrentForecaster
from seriesmill.operators import forecasts
from seriesmill.operators.forecasts import (
    Forecaster,
    SeasonalNaiveForecaster,
    HistoricalSimulationForecaster,
)
from seriesmill.operators.metrics import (
    approximate_quantiles,
    exact_quantiles,
    regression_metrics,
)
from seriesmill.operators.timeline import Timeline
from seriesmill.plans.bars import CLOSE, session_bars, ticker_bars, ticker_timeline
from seriesmill.runtime import save, scratch_path
from seriesmill.sources.tables import read_table

MIN_HISTORY = 32

_STATION_HOUR = ["station_id", "ts"]


def _load_actuals(spark: SparkSession, tables: str, forecast: DataFrame) -> DataFrame:
    """Load the actual readings for the forecast hours, which are a small subset of all readings."""
    readings = read_table(spark, tables, "station_readings").selectExpr(
        *_STATION_HOUR, "oil_temp as truth"
    )
    return (
        readings.filter("truth is not null")
        .join(forecast.select("ts").distinct(), "ts", "left_semi")
        .distinct()
    )


def _close_histories(
    spark: SparkSession, tables: str, max_steps: int | None, min_history: int
) -> DataFrame:
    bars = session_bars(spark, tables).filter("close_px is not null")
    return forecasts.collect_recent_histories(
        ticker_bars(bars, CLOSE),
        ticker_timeline(bars),
        "close_px",
        max_steps,
        min_history,
    )


def forecast_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and 80% band of an external forecaster's sample paths, per station and hour."""
    samples = read_table(spark, tables, "forecast_samples")
    timeline = Timeline.of(samples, _STATION_HOUR, "predicted", "sample_no")
    return exact_quantiles(timeline.distinct(samples), timeline)


def median_forecast_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute error metrics for the median forecasts across all stations, per forecast hour."""
    actuals = _load_actuals(
        spark, tables, read_table(spark, tables, "forecast_samples")
    )
    return regression_metrics(
        forecast_bands(spark, tables).join(actuals, _STATION_HOUR),
        "truth",
        "q50",
        by=["ts"],
    )


def approx_error_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the approximate median and 80% band of forecast errors across all stations and paths, per hour."""
    samples = read_table(spark, tables, "forecast_samples").filter(
        "predicted is not null"
    )
    joined = samples.distinct().join(
        _load_actuals(spark, tables, samples), _STATION_HOUR
    )
    errors = joined.selectExpr("ts", "predicted - truth as error")
    return approximate_quantiles(errors, ["ts"], "error").withColumnRenamed(
        "n_values", "n_errors"
    )


def backtest_sample_forecasts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    forecaster: Forecaster = SeasonalNaiveForecaster(),
    horizon: int = 24,
    n_samples: int = 100,
) -> DataFrame:
    """Backtest on a holdout period, by default the stations' last day, and return quantile bands with the actuals.

    Stations with insufficient history are written to ``output/too_short``.
    """
    readings = read_table(spark, tables, "station_readings")
    paths, skipped_stations = forecasts.backtest(
        readings, "station_id", "oil_temp", forecaster, horizon, n_samples, MIN_HISTORY
    )
    save(skipped_stations, f"{output or scratch_path(spark, 'backtest')}/too_short")
    return forecasts.with_quantile_bands(paths)


def forecast_future_bands(
    spark: SparkSession,
    tables: str,
    forecaster: Forecaster = HistoricalSimulationForecaster(),
    horizon: int = 12,
    n_samples: int = 20,
) -> DataFrame:
    """Forecast the median and 80% band for each ticker's next trading hours. Hours without a close are skipped."""
    histories = _close_histories(
        spark,
        tables,
        forecasts.history_needed(forecaster, horizon, n_samples),
        MIN_HISTORY,
    )
    paths = forecasts.sample_paths(
        histories, ["ticker"], forecaster, horizon, n_samples
    )
    return forecasts.with_quantile_bands(paths).drop("samples")


def pretrained_forecasts(
    spark: SparkSession, tables: str, horizon: int = 12, n_samples: int = 100
) -> DataFrame:
    """Generate zero-shot sample paths and bands for each ticker's next trading hours, plus its embedding ``emb``.

    The pretrained forecaster uses all of a ticker's hourly closes and requires at least two. No fitting is performed.
    """
    forecaster = RecurrentForecaster.load(
        read_table(spark, tables, "forecaster_weights")
    )
    histories = forecaster.embed(_close_histories(spark, tables, None, MIN_VALUES))
    return forecasts.with_quantile_bands(
        forecasts.sample_paths(histories, ["ticker"], forecaster, horizon, n_samples)
    )
