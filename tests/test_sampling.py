"""Tests for random sampling, masking, cropping and sketch error bounds."""

import math

import numpy as np
import pytest
from seriesmill.plans import bands, bars_sql, coverage, metric_series
from seriesmill.sources.tables import read_table


def case_steps(data):
    return data.sql("""
        select case_id, generate_subscripts(readings, 1) - 1 as pos, unnest(readings) as step, len(readings) as length
        from labeled_series order by case_id, pos""").to_pandas()


def test_stratified_sample_preserves_proportions(data):
    points = data.sql("select distinct * from kpi_points").to_pandas()
    sampled = data.frame(metric_series.stratified_sample, "kpi_id")
    assert (
        len(sampled)
        == len(sampled.drop_duplicates().merge(points))
        == min(len(points), 10_000)
    )
    fraction = len(sampled) / len(points)
    assert (
        (
            sampled.is_anomaly.value_counts()
            - fraction * points.is_anomaly.value_counts()
        ).abs()
        < 1
    ).all()
    expected = fraction * points.kpi_id.value_counts()
    counts = sampled.kpi_id.value_counts().reindex(expected.index, fill_value=0)
    assert ((counts - expected).abs() <= 5 + 5 * np.sqrt(expected)).all()


def test_approx_coverage_is_within_tolerance(data):
    exact = data.sql(
        f"""
        select ticker, count(*) as n_closes, count(distinct date_trunc('minute', ts)) as minutes,
            count(distinct ts::date) as days
        from ({bars_sql.SESSION_BARS}) where close_px is not null group by ticker order by ticker"""
    ).to_pandas()
    result = data.frame(coverage.approx_ticker_coverage, "ticker")
    assert result[["ticker", "n_closes"]].equals(exact[["ticker", "n_closes"]])
    np.testing.assert_allclose(
        result[["approx_minutes", "approx_days"]], exact[["minutes", "days"]], rtol=0.1
    )


def test_approx_error_bands_are_within_rank_tolerance(data):
    exact = data.sql("""
        select ts, list(predicted - oil_temp order by predicted - oil_temp) as errors
        from (select distinct * from forecast_samples) join (select distinct * from station_readings)
            using (station_id, ts)
        where predicted - oil_temp is not null group by ts order by ts""").to_pandas()
    result = data.frame(bands.approx_error_bands, "ts")
    assert list(result.ts) == list(exact.ts) and list(result.n_errors) == list(
        exact.errors.map(len)
    )
    for name, q in {"q10": 0.1, "q50": 0.5, "q90": 0.9}.items():
        for estimate, errors in zip(result[name], exact.errors):
            min_rank = max(math.floor((q - 0.01) * len(errors)), 1)
            max_rank = math.ceil((q + 0.01) * len(errors))
            assert errors[min_rank - 1] <= estimate <= errors[max_rank - 1]
