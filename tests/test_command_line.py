"""End-to-end tests that run CLI commands against files on disk."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from seriesmill.cli import main
from seriesmill.plans import (
    archives_sql,
    downloads_sql,
    meters_sql,
    metric_series,
)
from seriesmill.sources.bars import BAR_SCHEMA
from seriesmill.sources.delimited import read_bar_table
from seriesmill.sources.store import VersionedTable
from seriesmill.streaming.bars import read_ingested_bars
from tests.support import assert_same_rows

JOBS = [metric_series.prepare_kpi_dataset, metric_series.prepare_metric_dataset]
TINY_MODEL_ARGS = (
    "--hidden",
    4,
    "--depth",
    1,
    "--outputs",
    4,
    "--updates",
    2,
    "--max-length",
    40,
)


def run(*args):
    main([str(arg) for arg in args])


def test_audits_and_loads_bars_without_modifying_source_files(odd, tmp_path):
    input_dir = tmp_path / "down load é"
    odd.unpack("bar_files", input_dir)
    original_contents = {file.name: file.read_bytes() for file in input_dir.iterdir()}
    run("audit-bars", input_dir, tmp_path / "report")
    assert_same_rows(
        pq.read_table(tmp_path / "report/audit"), odd.sql(downloads_sql.FILE_AUDIT)
    )
    for file_format in ("parquet", "csv"):
        run("consolidate-bars", input_dir, tmp_path / "out", "--format", file_format)
        bars_df = read_bar_table(odd.spark, f"{tmp_path}/out/bars", file_format).drop(
            "bar_id"
        )
        assert_same_rows(bars_df.toArrow(), odd.sql(downloads_sql.CONSOLIDATED_BARS))
    run("merge-bars", input_dir, tmp_path / "out")
    n_keys = odd.sql(
        f"select distinct ticker, ts from ({downloads_sql.CONSOLIDATED_BARS})"
    ).num_rows
    assert (
        VersionedTable(odd.spark, f"{tmp_path}/out/store", BAR_SCHEMA).read().count()
        == n_keys
    )
    assert {
        file.name: file.read_bytes() for file in input_dir.iterdir()
    } == original_contents


def test_stream_ingests_each_file_exactly_once(odd, tmp_path):
    for condition in (
        "file_name < 'I' and body != ''",
        "file_name >= 'I'",
        "body = ''",
        "false",
    ):
        input_dir = odd.unpack(f"bar_files where {condition}", tmp_path / "in")
        run("stream", input_dir, tmp_path / "out", "--job", "bar-files", "--once")
    assert_same_rows(
        read_ingested_bars(odd.spark, f"{tmp_path}/out").toArrow(),
        odd.sql(downloads_sql.CONSOLIDATED_BARS),
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out/audit").drop_columns("batch"),
        odd.sql(downloads_sql.FILE_AUDIT),
    )


def test_stream_scores_kpi_points_with_stored_weights(odd, tmp_path):
    odd.deliver("from kpi_points where batch_no = 2", tmp_path / "in/0.parquet")
    command = (
        "stream",
        tmp_path / "in",
        tmp_path / "out",
        "--job",
        "kpi-distances",
        "--once",
    )
    with pytest.raises(ValueError, match="needs --weights"):
        run(*command)
    run(
        *command,
        "--weights",
        f"{odd.tables}/encoder_weights.parquet",
        "--history",
        f"{odd.tables}/kpi_points.parquet",
    )
    expected = odd.sql(
        "select distinct kpi_id, epoch_s from kpi_points where batch_no = 2"
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out/rows").drop_columns("distance"), expected
    )


def test_loads_and_trains_on_meter_exports(odd, tmp_path):
    run("meter-series", odd.unpack("meter_files", tmp_path / "in"), tmp_path / "out")
    assert_same_rows(
        pq.read_table(tmp_path / "out/usage"), odd.sql(meters_sql.HOURLY_METER_USAGE)
    )
    run(
        "train",
        tmp_path / "out",
        tmp_path / "run",
        "--loader",
        "meters",
        *TINY_MODEL_ARGS,
    )
    assert set(pq.read_table(tmp_path / "run/weights")["n_inputs"].to_pylist()) == {8}


def test_builds_ticker_universe_from_candidate_lookup(odd, tmp_path):
    (tmp_path / "candidates.yaml").write_text(
        "'NULL': Banks\nTHIN: Banks\nhot: Chips\n"
    )
    run(
        "universe",
        f"{odd.tables}/minute_bars.parquet",
        tmp_path / "candidates.yaml",
        tmp_path,
    )
    (part_file,) = (tmp_path / "universe").glob("part-*")
    assert [line.partition(": ")[0] for line in part_file.read_text().splitlines()] == [
        "'NULL'",
        "'hot'",
    ]


@pytest.mark.parametrize(
    ("kind", "folder", "statement"),
    [
        ("arff", "multivariate", archives_sql.MULTIVARIATE_CASES),
        ("compact-wide", "wide", archives_sql.COMPACT_WIDE_SERIES),
        ("stacked", "stacked", archives_sql.REGULAR_STACKED_SERIES),
    ],
    ids=["arff", "compact-wide", "stacked"],
)
def test_loads_archive_file_formats(odd, tmp_path, kind, folder, statement):
    run(
        "load",
        f"{odd.unpack('archive_files', tmp_path)}/{folder}",
        tmp_path,
        "--kind",
        kind,
    )
    expected = odd.sql(statement)
    assert_same_rows(
        pq.read_table(tmp_path / "table", columns=expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("loader", "path", "options"),
    [
        (
            "tsv",
            "univariate",
            ("--dataset", "a_TEST", "--protocol", "knn", "--missing-share", 0.2),
        ),
        ("npy", "matrix", ("--univariate", "--horizons", 1)),
        ("channel-csv", "channels.csv", ("--horizons", 3, "--row-cuts", 230, 260, 290)),
        ("series-csv", "channels.csv", ("--horizons", 3)),
    ],
)
def test_training_from_files(odd, tmp_path, loader, path, options):
    odd.unpack("archive_files", tmp_path)
    columns = 'ts as date, load_a as "load.a", oil_temp'
    readings = odd.sql(
        f"select distinct {columns} from station_readings where station_id = 0"
    )
    readings.to_pandas().to_csv(tmp_path / "channels.csv", index=False)
    np.save(tmp_path / "matrix/long.npy", np.sin(np.arange(800.0)).reshape(400, 2))
    run(
        "train",
        tmp_path / path,
        tmp_path / "run",
        "--loader",
        loader,
        "--evaluate",
        *options,
        *TINY_MODEL_ARGS,
    )
    assert pq.read_table(tmp_path / "run/metrics").num_rows == 1
    assert pq.read_table(tmp_path / "run/loss_log").num_rows >= 1


def test_training_on_arff_files_without_evaluation(sample, tmp_path):
    input_dir = f"{sample.unpack('archive_files', tmp_path)}/multivariate"
    run(
        "train",
        input_dir,
        tmp_path / "run",
        "--loader",
        "arff",
        "--save-every",
        1,
        *TINY_MODEL_ARGS,
    )
    assert sorted(path.name for path in (tmp_path / "run").iterdir()) == [
        "checkpoints",
        "loss_log",
        "weights",
    ]


def test_benchmarks_archive_and_encodes_with_trained_weights(odd, tmp_path):
    input_dir = odd.unpack("archive_files", tmp_path)
    run(
        "benchmark",
        tmp_path / "run",
        "--univariate",
        f"{input_dir}/univariate",
        *TINY_MODEL_ARGS,
    )
    assert (
        "a_TEST" in pq.read_table(tmp_path / "run/score_table")["dataset"].to_pylist()
    )
    weights_dir = tmp_path / "run/weights"
    model_args = ("--trained-on", "univariate/a_TEST")
    window_args = ("--padding", 3, "--stride", 2, "--two-sided")
    run(
        "encode",
        weights_dir,
        f"{input_dir}/univariate",
        tmp_path / "out",
        *model_args,
        "--pooling",
        "series",
        *window_args,
    )
    assert (
        pq.read_table(tmp_path / "out/embeddings").num_rows
        == odd.sql(archives_sql.UNIVARIATE_CASES).num_rows
    )
    with pytest.raises(ValueError, match="channels"):
        run(
            "encode",
            weights_dir,
            f"{input_dir}/multivariate",
            tmp_path / "out",
            *model_args,
            "--archive",
            "multivariate",
        )


def test_missing_share_option_requires_classification_loader(spark, tmp_path):
    with pytest.raises(ValueError, match="classification only"):
        run("train", tmp_path, tmp_path, "--loader", "anomaly", "--missing-share", 0.3)


def test_runs_job_by_name(odd, tmp_path):
    run("run", "downloads.audit_bar_files", odd.tables, tmp_path)
    assert_same_rows(
        pq.read_table(tmp_path / "result"), pq.read_table(tmp_path / "files/audit")
    )
