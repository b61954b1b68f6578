"""Tests for custom forecasters and the pretrained forecaster."""

import math

import numpy as np
import pytest

from seriesmill.learning.pretrained import RecurrentForecaster
from seriesmill.plans import bands, bars_sql
from seriesmill.sources.tables import read_table
from tests.brute_force import matrix

JOBS = [bands.backtest_sample_forecasts, bands.pretrained_forecasts]


def test_custom_forecaster_receives_hourly_history_before_holdout(odd):
    def echo_forecaster(history, horizon, n_samples, rng):
        return np.tile(history[-n_samples:, None], horizon)

    result = bands.backtest_sample_forecasts(
        odd.spark, odd.tables, forecaster=echo_forecaster, horizon=3, n_samples=40
    ).toPandas()
    readings = odd.sql(
        "select distinct ts, oil_temp from station_readings where station_id = 2"
    ).to_pandas()
    hourly = readings.set_index("ts").oil_temp.sort_index().asfreq("h")
    station_forecasts = result[result.station_id == 2].sort_values("ts")
    np.testing.assert_array_equal(station_forecasts.truth, hourly[-3:])
    np.testing.assert_array_equal(
        matrix(station_forecasts.samples), [hourly[-43:-3]] * 3
    )


def test_reports_stations_with_insufficient_history(odd):
    assert sorted(
        odd.written(bands.backtest_sample_forecasts, "too_short")[
            "station_id"
        ].to_pylist()
    ) == [3, 5, 6]


def test_lookback_grows_with_sample_count(sample):
    result = bands.backtest_sample_forecasts(
        sample.spark, sample.tables, n_samples=120
    ).toPandas()
    readings = sample.sql(
        "select distinct station_id, ts, oil_temp from station_readings"
    ).to_pandas()
    for lag_days in (101, 120):
        lagged = result.assign(ts=result.ts - np.timedelta64(24 * lag_days, "h")).merge(
            readings, how="left"
        )
        assert lagged.oil_temp.notna().any()
        np.testing.assert_array_equal(
            matrix(result.samples)[:, lag_days - 1], lagged.oil_temp
        )


def test_lookback_grows_with_horizon(data):
    lengths = data.sql(
        f"select ticker, count(close_px) as n from ({bars_sql.HOURLY_BARS}) group by 1"
    ).to_pandas()
    result = (
        bands.forecast_future_bands(data.spark, data.tables, horizon=40)
        .toPandas()
        .merge(lengths)
    )
    assert (result.q50.notna() == (result.step < result.n)).all() and result.q50[
        result.step == 40
    ].notna().any()

    def history_length_forecaster(history, horizon, n_samples, rng):
        return np.full((n_samples, horizon), len(history))

    length_forecasts = (
        bands.forecast_future_bands(data.spark, data.tables, history_length_forecaster)
        .toPandas()
        .merge(lengths)
    )
    assert (length_forecasts.q50 == length_forecasts.n).all()


def reference_layer(weights, name, inputs):
    rows = weights[name]
    return [
        bias + sum(weight * value for weight, value in zip(kernel, inputs))
        for bias, kernel in rows
    ]


def reference_state(weights, diffs):
    state = [0.0] * 32
    for diff in diffs:
        gate_logits, updates = (
            reference_layer(weights, name, [diff, abs(diff), *state])
            for name in ("gate", "update")
        )
        gates = [1 / (1 + math.exp(-logit)) for logit in gate_logits]
        state = [
            (1 - gate) * old + gate * math.tanh(new)
            for gate, old, new in zip(gates, state, updates)
        ]
    return state


def load_reference_weights(data):
    rows = data.sql("from forecaster_weights order by out_ch").to_pylist()
    layers = {row["layer"] for row in rows}
    return {
        name: [(row["bias"], row["kernel"]) for row in rows if row["layer"] == name]
        for name in layers
    }


def test_pretrained_state_and_samples_match_reference_per_ticker(data):
    closes = data.sql(
        f"from ({bars_sql.HOURLY_BARS}) where close_px is not null order by ts"
    ).to_pandas()
    histories = {
        ticker: prices.to_numpy()
        for ticker, prices in closes.groupby("ticker").close_px
        if len(prices) >= 2
    }
    result = data.frame(bands.pretrained_forecasts, "ticker", "step")
    weights = load_reference_weights(data)
    assert (
        matrix(result.samples).shape == (12 * len(histories), 100)
        and np.isfinite(matrix(result.samples)).all()
    )
    for row in result[result.step == 1].itertuples():
        diffs = np.diff(histories[row.ticker])
        scale = np.abs(diffs).mean()
        state = reference_state(
            weights, (diffs / scale if scale else 0 * diffs).tolist()
        )
        np.testing.assert_allclose(row.emb, state, atol=1e-9)
        drift, spread = reference_layer(weights, "head", state)
        expected = histories[row.ticker][-1] + scale * drift
        assert (
            abs(row.samples.mean() - expected)
            <= 0.45 * scale * math.log1p(math.exp(spread)) + 1e-9
        )


def test_sample_paths_are_autoregressive(odd):
    weights = load_reference_weights(odd)
    values = [10.0, 13.0, 12.0]
    for noise in np.random.default_rng(0).standard_normal(3):
        drift, spread = reference_layer(
            weights, "head", reference_state(weights, np.diff(values) / 2)
        )
        values.append(values[-1] + 2 * (drift + math.log1p(math.exp(spread)) * noise))
    weights_df = read_table(odd.spark, odd.tables, "forecaster_weights")
    model = RecurrentForecaster.load(weights_df)
    np.testing.assert_allclose(
        model(np.array([10, np.nan, 13, 12]), 3, 1, np.random.default_rng(0)),
        [values[3:]],
    )
    assert (model(np.array([4.0, 4.0]), 2, 3, np.random.default_rng(0)) == 4).all()
    with pytest.raises(ValueError, match="do not make a forecaster"):
        RecurrentForecaster.load(weights_df.where("out_ch != 7"))
