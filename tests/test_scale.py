"""Scalability tests covering physical plans, bounded group sizes and shared scratch storage."""

import os
import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seriesmill import runtime
from seriesmill.kernels import FAN_IN, sum_in_slices, tree_reduce
from seriesmill.operators.timeline import SUM, Timeline
from seriesmill.plans import alerts, bars, coverage
from seriesmill.sources.filesystem import Folder
from seriesmill.streaming.replay import watch_folder


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        bars.calendar_bars,
        bars.lag_features,
        coverage.dense_tickers,
        coverage.coverage_histogram,
        coverage.sector_shares,
        alerts.dense_label_grid,
    ],
)
def test_relational_jobs_avoid_python_udfs_and_cross_joins(sample, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        get_physical_plan(job(sample.spark, sample.tables)),
    )


def test_bars_are_hash_aggregated_before_first_shuffle(sample):
    before_shuffle = get_physical_plan(
        bars.lag_features(sample.spark, sample.tables)
    ).rpartition("Exchange")[2]
    assert "HashAggregate" in before_shuffle and "Sort" not in before_shuffle
    assert "volume" not in before_shuffle


def test_calendar_bars_use_single_scan_for_all_periods(sample):
    calendar_df = bars.calendar_bars(
        sample.spark, sample.tables, ("day", "week", "month")
    )
    calendar_df.collect()
    assert (
        get_physical_plan(calendar_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_short_series_use_single_shuffle_for_all_windows(sample):
    assert (
        get_physical_plan(
            alerts.trailing_mean_scores(sample.spark, sample.tables)
        ).count("Exchange")
        == 1
    )


def test_hot_key_window_partitions_are_bounded_by_block_size(blocked_spark):
    df = blocked_spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id div 5) as key", "id"
    )
    timeline = Timeline.of(df, ["key"], "id")

    def add_window_columns(block_df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return block_df.withColumns(
            {
                "held": F.count("*").over(unbounded_window),
                "earlier": F.lag("id", 2).over(window),
            }
        )

    hot_key_rows = (
        timeline.sliding(timeline.number(df, "length"), add_window_columns, before=2)
        .filter("key = -1")
        .collect()
    )
    assert (
        max(row.held for row in hot_key_rows) == runtime.block_rows(blocked_spark) + 2
    )
    expected = [
        (3 * pos, pos, 1000, 3 * pos - 6 if pos >= 2 else None) for pos in range(1000)
    ]
    assert (
        sorted((row.id, row.pos, row.length, row.earlier) for row in hot_key_rows)
        == expected
    )


def test_tree_reduce_merges_more_partitions_than_fan_in(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", FAN_IN + 3)
    df = session.range(1000, numPartitions=2 * FAN_IN)
    totals = tree_reduce(
        df, lambda batch: [("all", (batch.num_rows, sum(batch["id"].to_pylist())))]
    )
    assert totals == {"all": (1000, 499_500)}


@pytest.mark.parametrize(("n_rows", "tasks"), [(0, 3), (1000, 1), (1000, FAN_IN + 3)])
def test_sum_in_slices_aggregates_large_arrays(spark, n_rows, tasks):
    def compute_histogram(ids):
        return np.bincount(ids % 101 * 500, minlength=50_001).reshape(3, -1)

    df = spark.range(n_rows, numPartitions=2 * FAN_IN)
    total = sum_in_slices(
        df,
        lambda batch: compute_histogram(batch["id"].to_numpy()),
        (3, 16_667),
        np.int64,
        tasks,
    )
    np.testing.assert_array_equal(total, compute_histogram(np.arange(n_rows)))


def test_ensure_min_parallelism_shuffles_only_underpartitioned_input(spark):
    assert "Exchange" in get_physical_plan(
        runtime.ensure_min_parallelism(spark.range(100, numPartitions=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        runtime.ensure_min_parallelism(spark.range(100, numPartitions=50), "id")
    )


def test_streams_inherit_session_config_except_default_shuffle_partitions(
    spark, tmp_path
):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.shuffle.partitions", 200)
    parent_session.conf.set(runtime.BLOCK_ROWS_SETTING, 99)
    stream_session = watch_folder(parent_session, str(tmp_path), "id long").sparkSession
    assert (
        int(stream_session.conf.get("spark.sql.shuffle.partitions"))
        == spark.sparkContext.defaultParallelism
    )
    assert (
        runtime.block_rows(stream_session) == 99
        and parent_session.conf.get("spark.sql.shuffle.partitions") == "200"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_cleanup_preserves_other_data(spark):
    materialized_df = runtime.materialize(spark.range(3))
    with runtime.scratch_folder(spark, "test") as scratch_dir:
        assert runtime.save(materialized_df, f"{scratch_dir}/copy").count() == 3
    assert not Folder(spark, scratch_dir).exists(".") and materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)


def test_each_key_belongs_to_exactly_one_batch(spark):
    batches = runtime.split_into_key_batches(
        spark.range(300).selectExpr("id % 100 as key"), "key", 30
    )
    keys_by_batch = [{row.key for row in batch_df.collect()} for batch_df in batches]
    assert len(keys_by_batch) == 4 and sorted(
        key for keys in keys_by_batch for key in keys
    ) == list(range(100))


def test_partition_count_scales_with_input_size(spark, tmp_path):
    session = spark.newSession()
    df = runtime.save(session.range(20_000), str(tmp_path))
    assert runtime.estimate_partition_count(df) == runtime.task_count(session)
    session.conf.set(runtime.TASK_BYTES_SETTING, 1000)
    assert 500 < runtime.input_bytes(df) / runtime.estimate_partition_count(df) <= 1000


def test_study_end_filter_is_pushed_down_to_scan(odd):
    session = odd.spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    assert "LessThan(ts,2023-11-07" in get_physical_plan(
        bars.lag_features(session, odd.tables)
    )


def test_short_series_use_single_shuffle_despite_hot_key(blocked_spark):
    df = blocked_spark.range(300).selectExpr(
        "if(id % 3 = 0, -1, id div 5) as key", "id"
    )
    timeline = Timeline.of(df, ["key"], "id")
    running_sum_df = timeline.running(
        timeline.number(timeline.distinct(df)), {"so_far": (SUM, F.col("pos"))}
    )
    result = timeline.totals(running_sum_df, {"highest": F.max("so_far")})
    short_series_plan = get_physical_plan(result).partition("Range (")[0]
    assert (
        short_series_plan.count("Exchange") == 1 and "FileScan" not in short_series_plan
    )
    assert {(row.key, row.highest) for row in result.filter("key < 1").collect()} == {
        (-1, 4950),
        (0, 3),
    }


def test_ridge_forecasts_complete_in_fresh_process(tmp_path):
    submit_args = f"--master local[2] --conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path}/shared"
    env = {
        name: value
        for name, value in os.environ.items()
        if not name.endswith("_NUM_THREADS")
    }
    env["PYSPARK_SUBMIT_ARGS"] = (
        f"{submit_args} --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    command = [
        "-m",
        "seriesmill",
        "run",
        "forecasting.ridge_forecast_scores",
        tables_dir,
        tmp_path,
    ]
    subprocess.run(
        [sys.executable, *command],
        cwd=Path(__file__).parents[1],
        env=env,
        timeout=600,
        check=True,
    )
    assert max(pq.read_table(tmp_path / "result")["horizon"].to_pylist()) >= 168


@pytest.mark.parametrize(
    ("n_rows", "partitions"),
    [(100, 1), (100_000, 4), (3_000_000, 12), (18_000_000, 36)],
)
def test_training_partitions_grow_in_size_before_count(spark, n_rows, partitions):
    assert (
        runtime.repartition_deterministically(
            spark.range(100), n_rows, ["id"]
        ).rdd.getNumPartitions()
        == partitions
    )
