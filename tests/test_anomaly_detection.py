"""Tests for stationarity preprocessing, encoder-based anomaly detection and its evaluation metrics."""

import pandas as pd
import pytest

from seriesmill.plans import alerts, metric_series, metric_series_sql
from seriesmill.plans.metric_series import AnomalyData
from tests.brute_force import (
    ReferenceEncoder,
    adjusted_f1,
    dickey_fuller,
    stationary_series,
    suppress_repeats,
    trailing_scores,
)
from tests.support import assert_same_rows

JOBS = [
    metric_series.stationarity_test,
    metric_series.prepare_kpi_dataset,
    metric_series.prepare_metric_dataset,
    alerts.detect_with_stored_encoder,
    alerts.train_and_detect_anomalies,
    alerts.train_and_detect_metric_files,
    alerts.train_and_detect_coldstart,
]
POINTS = "select distinct *, kpi_id || '_t' || batch_no as series_id from kpi_points where reading is not null"


def test_dickey_fuller_results_match_reference(data):
    rows = []
    for (kpi, batch), series in (
        data.sql(POINTS)
        .to_pandas()
        .sort_values("epoch_s")
        .groupby(["kpi_id", "batch_no"])
    ):
        first_half = series.reading.to_numpy()[: len(series) // 2]
        for variant, max_lag in (("one", 1), ("auto", None)):
            lag, statistic = dickey_fuller(first_half, max_lag)
            rows.append(
                (
                    kpi,
                    batch,
                    variant,
                    len(first_half),
                    lag,
                    statistic,
                    statistic and statistic < -2.86,
                )
            )
    result = data.result(metric_series.stationarity_test)
    assert_same_rows(result, pd.DataFrame(rows, columns=result.column_names), 1e-6)


@pytest.mark.parametrize(
    ("job", "points", "delay"),
    [
        (metric_series.prepare_kpi_dataset, POINTS, 7),
        (metric_series.prepare_metric_dataset, metric_series_sql.FAMILY_POINTS, 3),
    ],
    ids=["kpis", "families"],
)
def test_prepared_series_are_stored_with_their_delay(data, job, points, delay):
    expected = stationary_series(data.sql(points).to_pandas())
    assert_same_rows(data.result(job), expected)
    stored = AnomalyData.load(data.spark, str(data.output(job)))
    assert stored.delay == delay
    assert_same_rows(stored.series.toArrow(), expected)


def test_reports_series_still_non_stationary_after_differencing(odd):
    assert set(
        odd.result(metric_series.prepare_kpi_dataset)["diff_order"].to_pylist()
    ) == {0, 1, 2, 3}
    non_stationary_ids = odd.written(
        metric_series.prepare_kpi_dataset, "not_stationary"
    )["series_id"].to_pylist()
    # One series grows exponentially and the other is integrated of order five.
    assert sorted(non_stationary_ids) == ["bursts_t2", "runaway_t2"]


@pytest.mark.parametrize(
    "job", [alerts.detect_with_stored_encoder, alerts.train_and_detect_anomalies]
)
def test_detector_matches_sequential_reference(odd, job):
    trains_encoder = job is alerts.train_and_detect_anomalies
    weights = (
        odd.written(job, "weights")
        if trains_encoder
        else odd.sql("from encoder_weights where n_inputs = 1")
    )
    encoder = ReferenceEncoder(weights.to_pandas())
    expected_dfs = []
    for _, series in stationary_series(odd.sql(POINTS).to_pandas()).groupby(
        "series_id"
    ):
        distances = encoder.distances(series.z.to_numpy(), series.pos)
        scores = trailing_scores(distances)
        is_test = (series.split == "test").to_numpy()
        baseline_scores = pd.Series(scores[~is_test][22:])
        flags = scores[is_test] > baseline_scores.mean() + 4 * baseline_scores.std(
            ddof=0
        )
        expected_dfs.append(
            series[is_test].assign(
                distance=distances[is_test], alert=suppress_repeats(flags, 7)
            )
        )
    assert pd.concat(expected_dfs).alert.sum() > 5
    assert_same_rows(odd.result(job), pd.concat(expected_dfs), 1e-7)


def test_cold_start_thresholds_use_expanding_window(odd):
    job = alerts.train_and_detect_coldstart
    expected_dfs = []
    encoder = ReferenceEncoder(odd.written(job, "weights").to_pandas())
    for _, series in stationary_series(
        odd.sql(metric_series_sql.FAMILY_POINTS).to_pandas()
    ).groupby("series_id"):
        scores = pd.Series(
            trailing_scores(encoder.distances(series.z.to_numpy(), series.pos))
        )
        expanding_window = scores.expanding(max(len(series) // 10, 1))
        flags = scores > expanding_window.mean() + 4 * expanding_window.std(ddof=0)
        expected_dfs.append(
            series.assign(alert=suppress_repeats(flags, 3))[len(series) // 10 :]
        )
    assert pd.concat(expected_dfs).alert.sum() > 0
    assert_same_rows(odd.result(job), pd.concat(expected_dfs))


@pytest.mark.parametrize(
    ("job", "delay", "least_f1"),
    [
        (alerts.detect_with_stored_encoder, 7, 0.3),
        (alerts.train_and_detect_anomalies, 7, 0.3),
        (alerts.train_and_detect_metric_files, 3, 0.3),
        (alerts.train_and_detect_coldstart, 3, 0.2),
    ],
)
def test_detects_labeled_anomalies_and_reports_f1(sample, job, delay, least_f1):
    f1 = adjusted_f1(sample.frame(job, "epoch_s"), delay)
    assert sample.written(job, "metrics")["f1"].to_pylist() == pytest.approx([f1])
    assert f1 >= least_f1
