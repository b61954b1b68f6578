"""Operator tests with hand-computed expected values, covering whole-series and blockwise processing."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmill.functions import arrays
from seriesmill.functions.times import Frequency, week_features
from seriesmill.operators import (
    align,
    anomaly,
    filters,
    metrics,
    profiling,
    scaling,
    windows,
)
from seriesmill.operators.resample import resample, resample_sum_right_closed
from seriesmill.operators.splits import DateBounds, split_by_dates
from seriesmill.operators.timeline import Timeline
from tests.brute_force import suppress_repeats
from tests.support import column_values

START = datetime(2024, 1, 1)


def series(spark, **columns):
    """Return a single-series DataFrame with the given columns and irregular timestamps, along with its timeline."""
    rows = [
        ("a", START + timedelta(minutes=pos**2), pos, *values)
        for pos, values in enumerate(zip(*columns.values()))
    ]
    dtypes = {
        name: "double" if float in map(type, values) else "int"
        for name, values in columns.items()
    }
    schema = "id string, ts timestamp_ntz, pos long, " + ", ".join(
        map(" ".join, dtypes.items())
    )
    df = spark.createDataFrame(rows[::-1], schema)
    return df, Timeline.of(df, ["id"], "ts")


def make_timestamped_df(spark, values_by_ts):
    rows = [
        ("a", datetime.fromisoformat(ts), float(value))
        for ts, value in values_by_ts.items()
    ]
    return spark.createDataFrame(rows, "id string, ts timestamp_ntz, x double")


def test_sessions_are_half_open_and_skip_saturdays(spark):
    times = ("05 17:29", "05 17:30", "05 22:58", "05 22:59", "06 18:00", "07 18:00")
    df = make_timestamped_df(
        spark, {f"2024-01-{day_time}": i for i, day_time in enumerate(times)}
    )
    assert column_values(filters.filter_session(df), "x", "ts") == [1, 2, 5]
    assert column_values(
        filters.filter_session(df, time(22, 59), time(17, 30), ()), "x", "ts"
    ) == [0, 3]


def test_resample_orders_by_timestamp_and_supports_custom_aggregates(spark):
    df = make_timestamped_df(
        spark,
        {
            "2024-01-01 21:10": 4,
            "2024-01-01 18:50": 9,
            "2024-01-01 18:20": 2,
            "2024-01-01 18:00": 1,
        },
    )
    df = df.selectExpr("*", "x as y", "x as z")
    bars_df = resample(df, ["id"], "h", {"x": "first", "y": F.median, "z": "last"})
    assert [(row.ts.hour, *row[2:]) for row in sorted(bars_df.collect())] == [
        (18, 1, 2, 9),
        (21, 4, 4, 4),
    ]
    with pytest.raises(ValueError, match="Unsupported aggregates"):
        resample(df, ["id"], "h", {"x": "mode"})


@pytest.mark.parametrize("name", ["fortnight", "7min", "2day", "0h", "2week", ""])
def test_rejects_unsupported_frequencies(name):
    with pytest.raises(ValueError, match="Unsupported frequency"):
        Frequency.parse(name)


def test_hourly_sums_use_right_closed_intervals(spark):
    df = make_timestamped_df(
        spark,
        {
            "2024-01-01 00:15": 1,
            "2024-01-01 01:00": 2,
            "2024-01-01 01:15": 4,
            "1969-12-31 03:30": 8,
        },
    )
    hourly_df = resample_sum_right_closed(df, ["id"], "x", 3600)
    assert [(row.ts.hour, row.x) for row in sorted(hourly_df.collect())] == [
        (3, 8),
        (0, 3),
        (1, 4),
    ]


def test_date_bounds_default_to_fraction_of_date_range(spark):
    df = make_timestamped_df(spark, {"2024-01-01 18:00": 0, "2024-01-07 17:00": 1})
    assert DateBounds().resolve(df) == DateBounds(
        *(date(2024, 1, day) for day in (1, 5, 5, 8))
    )
    assert DateBounds(test_start=date(2024, 1, 3)).resolve(df).train_end == date(
        2024, 1, 3
    )
    assert column_values(split_by_dates(df, DateBounds()), "split", "ts") == [
        "train",
        "test",
    ]
    assert split_by_dates(df.limit(0), DateBounds()).count() == 0
    with pytest.raises(ValueError, match="must not start before"):
        split_by_dates(
            df, DateBounds(train_end=date(2024, 1, 4), test_start=date(2024, 1, 3))
        )


def test_pct_change_skips_nulls_and_avoids_division_by_zero(session):
    df, timeline = series(session, x=[10.0, None, 15.0, 0.0, 0.0, 5.0])
    assert column_values(windows.pct_change(df, timeline, {"r": "x"}), "r") == [
        None,
        0,
        0.5,
        -1,
        None,
        None,
    ]
    assert column_values(
        windows.shift_series(df, timeline, {"ahead": "x"}, -4, fill=-1.0), "ahead"
    ) == [0, 5, -1, -1, -1, -1]


def test_interpolates_by_position_across_blocks(session):
    df, timeline = series(session, x=[None, 10.0, *[None] * 49, 60.0, None])
    assert column_values(
        align.interpolate_linear(df, timeline, ["x"]), "x"
    ) == pytest.approx([10, *range(10, 61), 60])


def test_compound_returns_inverts_pct_change(session):
    prices = (50 + np.random.default_rng(0).normal(size=40).cumsum()).tolist()
    df, timeline = series(session, x=prices, anchor=prices[:1] * 40)
    levels_df = windows.compound_returns(
        windows.pct_change(df, timeline, {"r": "x"}), timeline, {"level": "r"}
    )
    assert column_values(levels_df, "level") == pytest.approx([None, *prices[1:]])
    df, timeline = series(session, r=[0.1, None, -3.0, -1.0, 1.0], anchor=[100.0] * 5)
    assert column_values(
        windows.compound_returns(df, timeline, {"level": "r"}), "level"
    ) == pytest.approx([110, None, -220, 0, 0])


def test_two_sided_contexts_with_a_stride(session):
    df, _ = series(session, x=[1, 2, 3, 4, 5])
    contexts_df = windows.sliding_contexts(
        df, ["id"], ["x"], stride=2, padding=1, causal=False
    )
    assert column_values(contexts_df, "context") == [
        [None, 1, 2, 3],
        [2, 3, 4, 5],
        [4, 5, None, None],
    ]


def test_array_and_calendar_expressions(spark):
    array_col = F.lit([1.0, 2.0])
    null_col = F.lit(None).cast("double")
    cases = [
        (
            arrays.pad_series(array_col, 5, null_col, both_sides=True),
            [None, 1, 2, None, None],
        ),
        (arrays.pad_series(array_col, 1, null_col), [1, 2]),
        (arrays.dot(array_col, F.lit([0.5, 4.0])), 8.5),
        (arrays.sorted_quantile("samples", 0.9), 4.6),
        *zip(week_features("ts").values(), ("Tuesday", True, 5)),
    ]
    df = make_timestamped_df(spark, {"2024-01-30": 0}).withColumn(
        "samples", F.expr("array(1D, 2D, 3D, 4D, 5D)")
    )
    assert list(df.select(*(expression for expression, _ in cases)).first()) == [
        expected for _, expected in cases
    ]


def test_channel_selection():
    assert filters.select_channels(("a", "b")) == ["a", "b"]
    assert filters.select_channels(("a", "b"), univariate=True) == ["b"]
    assert filters.select_channels(("a", "b"), target="a") == ["a"]
    with pytest.raises(ValueError, match="no channel"):
        filters.select_channels(("a", "b"), target="c")


def test_scaling_fits_on_training_rows_and_is_invertible(spark):
    df, timeline = series(spark, x=[1.0, 3.0, 5.0], y=[0.1, 0.1, 0.6])
    assert column_values(
        scaling.zscore_per_series(df, timeline, "x", "z", "pos < 2"), "z"
    ) == [-1, 1, 3]
    sample_zscore_df = scaling.zscore_per_series(
        df, timeline, "x", "z", "pos < 2", sample=True
    )
    assert column_values(sample_zscore_df, "z") == pytest.approx(
        [-0.7071, 0.7071, 2.1213], abs=1e-4
    )
    scaled_df = scaling.zscore_vectors(
        df.withColumn("v", F.array("x", "y")), ["id"], "v", "z", "pos < 2"
    )
    assert column_values(scaled_df, "z") == [[-1, 0], [1, 0], [3, 0.5]]
    assert column_values(
        scaling.inverse_scale(scaled_df, "z", "raw"), "raw"
    ) == column_values(scaled_df, "v")


@pytest.mark.parametrize("delay", [0, 2, 7, 40])
def test_alert_suppression_matches_sequential_reference(session, delay):
    rng = np.random.default_rng(delay)
    flags = {
        density: (rng.random(150) < density).astype(int).tolist()
        for density in (0.02, 0.2, 0.6, 1.0)
    }
    rows = [
        (density, pos, flag)
        for density, values in flags.items()
        for pos, flag in enumerate(values)
    ]
    df = session.createDataFrame(rows, "id double, pos long, flagged int")
    result = anomaly.suppress_repeat_alerts(df, Timeline.of(df, ["id"], "pos"), delay)
    expected = [
        alert for values in flags.values() for alert in suppress_repeats(values, delay)
    ]
    assert [row.alert for row in sorted(result.collect())] == expected


def test_point_adjustment_applies_to_entire_anomaly_segment(session):
    df, _ = series(
        session,
        is_anomaly=[0, 1, 1, 1, 0, 1, 1, 1],
        alert=[1, 0, 1, 0, 0, 0, 0, 1],
        second=list(range(8)),
    )
    adjusted_df = anomaly.adjust_by_segment(
        df, Timeline.of(df, ["id"], "second"), delay=1
    )
    assert column_values(adjusted_df, "adjusted") == [1, 1, 1, 1, 0, 0, 0, 0]
    assert metrics.alert_metrics(adjusted_df).first() == (3, 1, 3, 0.75, 0.5, 0.6)
    assert metrics.alert_metrics(adjusted_df.limit(0)).first() == (0,) * 6


def test_average_precision_treats_tied_scores_as_one_threshold(session):
    rows = [
        ("d", "yes", *case)
        for case in zip(
            ("yes", "no", "yes", "no", "no", "no"), (0.9, 0.8, 0.7, 0.7, 0.1, 0.0)
        )
    ]
    scores_df = session.createDataFrame(
        rows, "dataset string, candidate string, class_name string, score double"
    )
    assert (
        metrics.average_precision(scores_df, ["dataset"]).first().average_precision
        == 0.75
    )


def test_histogram_bin_edges(spark):
    rows = [("flat", 7), ("flat", 7), ("wide", 0), ("wide", 3), ("wide", 10)]
    counts_df = spark.createDataFrame(rows, "g string, n long")
    non_empty_bins_df = profiling.histogram(counts_df, "g", "n", 10, "size").filter(
        "size > 0"
    )
    expected = [
        ("flat", 5, 7, 7.1, 2),
        ("wide", 0, 0, 1, 1),
        ("wide", 3, 3, 4, 1),
        ("wide", 9, 9, 10, 1),
    ]
    assert sorted(non_empty_bins_df.collect()) == expected
