"""The command line. Every command takes its inputs and its output as paths on any file system that Spark can reach."""

from __future__ import annotations

import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesmill.learning.pooled_encoding import POOLINGS, Sliding
from seriesmill.learning.progress import TrainingOptions
from seriesmill.operators.filters import filter_session
from seriesmill.operators.resample import OHLCV
from seriesmill.operators.scaling import SCALE_COLUMN
from seriesmill.operators.splits import DateBounds
from seriesmill.plans import (
    archive_models,
    archives,
    classification,
    coverage,
    downloads,
    forecasting,
    live,
    meters,
    metric_series,
    panels,
    training,
)
from seriesmill.runtime import save
from seriesmill.sources.bars import BAR_SCHEMA
from seriesmill.sources.datasets import write_dataset
from seriesmill.sources.delimited import read_bar_table, read_kpi_deliveries
from seriesmill.sources.families import read_family_files
from seriesmill.sources.files import FolderFiles
from seriesmill.sources.lookups import read_lookups
from seriesmill.sources.store import VersionedTable
from seriesmill.sources.tables import SCHEMAS
from seriesmill.sources.weights import load_encoder
from seriesmill.sources.wide import read_wide_files
from seriesmill.streaming import bars as live_bars
from seriesmill.streaming import monitoring
from seriesmill.streaming.replay import run_available_now, watch_folder

FORMATS = ("parquet", "csv")
FILE_FORMATS = (
    "tsv",
    "arff",
    "npy",
    "wide",
    "compact-wide",
    "stacked",
    "lookup",
    "families",
)
STREAM_JOBS = ("bar-files", "hourly-bars", "latest-bars", "kpi-alerts", "kpi-distances")

_UNSCALED_ARG_KWARGS = {
    "nargs": "+",
    "default": (),
    "metavar": "DATASET",
    "help": "tsv data sets not to standardise",
}


def _config_from_args(kind: type, args: Namespace) -> object:
    return kind(
        **{
            field.name: getattr(args, field.name)
            for field in fields(kind)
            if field.name in args
        }
    )


def audit_bars(spark: SparkSession, args: Namespace) -> None:
    """Report the empty and malformed files in a folder of ticker files."""
    downloads.audit_download(FolderFiles(spark, args.folder), args.output).groupBy(
        "status"
    ).count().show()


def consolidate_bars(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of ticker files into one table, skipping and reporting the unreadable ones."""
    downloads.consolidate_download(
        FolderFiles(spark, args.folder), args.output, args.format
    )


def merge_bars(spark: SparkSession, args: Namespace) -> None:
    """Upsert a folder of ticker files into the bar store in OUTPUT/store."""
    download = downloads.downloaded_bars(FolderFiles(spark, args.folder), args.output)
    downloads.merge_bars(
        VersionedTable(spark, f"{args.output}/store", BAR_SCHEMA), download
    )


def universe(spark: SparkSession, args: Namespace) -> None:
    """Store those tickers of a lookup of candidates that a bar table covers well, as the lookup OUTPUT/universe."""
    bars = filter_session(read_bar_table(spark, args.bars, args.format))
    candidates = read_lookups(FolderFiles(spark, args.candidates), "ticker", "value")
    coverage.store_universe(bars, candidates, args.output, args.min_coverage)


def panel(spark: SparkSession, args: Namespace) -> None:
    """Turn a consolidated bar table into gap-free training and test panels."""
    bars = read_bar_table(spark, args.bars, args.format)
    aggregates = dict(pair.split("=", 1) for pair in args.aggregates)
    bounds = _config_from_args(DateBounds, args)
    config = panels.PanelConfig(
        args.universe or args.tickers, aggregates, args.frequency, args.returns, bounds
    )
    panels.prepare_panel(
        bars if args.all_hours else filter_session(bars),
        config,
        args.output,
        args.wide_closes,
    )


def meter_series(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of quarter-hourly meter exports into an hourly table."""
    meters.prepare_meters(
        FolderFiles(spark, args.folder),
        args.output,
        args.active_by,
        args.since,
        args.format,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of files in one exchange format into the Parquet table OUTPUT/table."""
    readers = {
        "tsv": partial(archives.univariate_cases, unscaled=args.unscaled),
        "arff": archives.multivariate_cases,
        "npy": partial(archives.matrix_series, output=args.output),
        "wide": read_wide_files,
        "compact-wide": archives.compact_wide_panels,
        "stacked": archives.regular_stacked_series,
        "lookup": partial(read_lookups, key="key", value="value"),
        "families": read_family_files,
    }
    save(
        readers[args.kind](FolderFiles(spark, args.folder)).drop(SCALE_COLUMN),
        f"{args.output}/table",
    )


def forecast_dataset(spark: SparkSession, args: Namespace) -> None:
    """Split and standardise series for forecasting, and store them with their scales."""
    source = _config_from_args(training.Source, args)
    write_dataset(
        source.forecast_data(spark, args.output).steps, args.output, asdict(source)
    )


def kpi_dataset(spark: SparkSession, args: Namespace) -> None:
    """Prepare the training and test CSV deliveries of labelled KPIs for anomaly detection."""
    metric_series.kpi_data(read_kpi_deliveries(spark, args.train, args.test)).save(
        args.output
    )


def metric_dataset(spark: SparkSession, args: Namespace) -> None:
    """Prepare the four family folders of labelled metric files for anomaly detection."""
    metric_series.prepare_family_data(
        FolderFiles(spark, args.folder), args.expected_files
    ).save(args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train an encoder, continuing from the checkpoints in OUTPUT, and optionally evaluate it."""
    source = _config_from_args(training.Source, args)
    options = _config_from_args(TrainingOptions, args)
    elsewhere = args.cold_start_from and training.Source(*args.cold_start_from)
    task = {
        name: getattr(args, name)
        for name in ("evaluate", "protocol", "missing_share", "horizons")
    }
    training.train(
        spark, source, options, args.output, cold_start_from=elsewhere, **task
    )
    if args.evaluate:
        spark.read.parquet(f"{args.output}/metrics").show(truncate=False)


def benchmark(spark: SparkSession, args: Namespace) -> None:
    """Train and score an encoder on every data set in folders of labelled TSV and ARFF files."""
    folders = {
        name: FolderFiles(spark, path)
        for name in archive_models.ARCHIVES
        if (path := getattr(args, name))
    }
    if not folders:
        raise ValueError("A benchmark needs --univariate or --multivariate.")
    archive_models.run_benchmark(
        folders, _config_from_args(TrainingOptions, args), args.output
    ).drop("predicted").show()


def encode(spark: SparkSession, args: Namespace) -> None:
    """Apply stored encoder weights to a folder of TSV or ARFF files, and write the pooled OUTPUT/embeddings."""
    weights = spark.read.parquet(args.weights)
    files = FolderFiles(spark, args.folder)
    if args.trained_on:
        weights = weights.filter(weights["dataset"] == args.trained_on)
    modes = {"whole": None}
    if args.padding is not None:
        modes = {
            "two-sided" if args.two_sided else "causal": Sliding(
                args.padding, args.stride, not args.two_sided
            )
        }
    archive_models.encode_files(
        files, args.archive, weights, args.output, modes, args.pooling, args.window
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and keep a table in OUTPUT current, continuing from the progress saved there."""

    def feed(table: str) -> DataFrame:
        return watch_folder(spark, args.folder, SCHEMAS[table], args.max_files)

    if args.job == "bar-files":
        files = live_bars.watch_downloads(spark, args.folder, args.max_files)
        job = live_bars.ingest_bar_files(files, args.output, watched=args.folder)
    elif args.job == "hourly-bars":
        job = live_bars.maintain_hourly_bars(feed("minute_bars"), args.output)
    elif args.job == "latest-bars":
        job = live_bars.maintain_latest_bars(feed("minute_bars"), args.output)
    elif args.job == "kpi-alerts":
        job = monitoring.raise_alerts(
            feed("kpi_points"), args.output, metric_series.KPI_DELAY
        )
    elif args.weights and args.history:
        encoder = load_encoder(spark.read.parquet(args.weights), n_inputs=1)
        scales = live.first_batch_scales(spark.read.parquet(args.history))
        job = monitoring.score_distances(
            feed("kpi_points"), scales, encoder, args.output
        )
    else:
        raise ValueError("Scoring distances needs --weights and --history.")
    if args.once:
        run_available_now(job)
    else:
        job.start().awaitTermination()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job, such as bars.hourly_bars, over a folder of the standard tables and write OUTPUT/result."""
    module, _, name = args.job.partition(".")
    job = getattr(importlib.import_module(f"seriesmill.plans.{module}"), name)
    extra = (
        {"output": f"{args.output}/files"}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    save(job(spark, args.tables, **extra), f"{args.output}/result").show()


def _add_panel_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the bar table"
    )
    tickers = command.add_mutually_exclusive_group()
    tickers.add_argument(
        "--universe", help="a lookup file or folder whose keys are the tickers to keep"
    )
    tickers.add_argument(
        "--tickers", nargs="+", help="the tickers to keep; the default is all"
    )
    command.add_argument(
        "--aggregates",
        nargs="+",
        metavar="COLUMN=HOW",
        default=list(map("=".join, OHLCV.items())),
    )
    command.add_argument(
        "--frequency", default="hour", help="such as 15min, hour, day, week or month"
    )
    command.add_argument(
        "--returns", action="store_true", help="hold relative changes instead of values"
    )
    command.add_argument(
        "--all-hours", action="store_true", help="keep bars outside the trading session"
    )
    command.add_argument(
        "--wide-closes",
        action="store_true",
        help="also write the closes with a column per ticker",
    )
    for bound in ("train-start", "train-end", "test-start", "test-end"):
        command.add_argument(f"--{bound}", type=date.fromisoformat, metavar="DATE")
    command.add_argument(
        "--train-share",
        type=float,
        default=DateBounds.train_share,
        help="without an inner bound",
    )


def _add_source_options(command: ArgumentParser, loaders: Sequence[str]) -> None:
    command.add_argument("--loader", choices=loaders, required=True)
    command.add_argument(
        "--dataset", help="the one data set to use; the default is all"
    )
    command.add_argument(
        "--univariate", action="store_true", help="forecast the last channel only"
    )
    command.add_argument("--target", help="forecast this column of a CSV only")
    command.add_argument(
        "--row-cuts",
        nargs=3,
        type=int,
        help="where the forecasting splits end; else 60/20/20",
    )


def _add_encoder_options(command: ArgumentParser) -> None:
    for field in fields(TrainingOptions):
        kind = float if isinstance(field.default, float) else int
        command.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=kind,
            default=field.default,
            help="%(default)s",
        )


def _add_encoding_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--archive",
        choices=archive_models.ARCHIVES,
        default="univariate",
        help="TSV or ARFF files",
    )
    command.add_argument(
        "--trained-on",
        metavar="DATASET",
        help="which encoder to use if the weights hold several",
    )
    command.add_argument("--pooling", nargs="+", choices=POOLINGS, default=["step"])
    command.add_argument(
        "--window", type=int, default=6, help="the steps of window pooling"
    )
    command.add_argument(
        "--padding",
        type=int,
        help="slide, with this many steps of context; else encode whole cases",
    )
    command.add_argument(
        "--stride", type=int, default=1, help="the steps that share a sliding context"
    )
    command.add_argument(
        "--two-sided", action="store_true", help="give sliding contexts later steps too"
    )


def _add_training_options(command: ArgumentParser) -> None:
    _add_source_options(command, list(training.LOADERS))
    _add_encoder_options(command)
    command.add_argument(
        "--evaluate",
        action="store_true",
        help="also run the loader's task and score it",
    )
    command.add_argument(
        "--protocol",
        choices=classification.PROTOCOLS,
        default="svm",
        help="the classifier",
    )
    command.add_argument(
        "--missing-share",
        type=float,
        default=0.0,
        help="the share of the cases' steps to blank",
    )
    command.add_argument("--unscaled", **_UNSCALED_ARG_KWARGS)
    command.add_argument(
        "--horizons", nargs="+", type=int, default=forecasting.HORIZONS, help="in steps"
    )
    command.add_argument(
        "--cold-start-from",
        nargs=2,
        metavar=("LOADER", "PATH"),
        help="train on these cases instead",
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="seriesmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        handler: Callable[[SparkSession, Namespace], None], *inputs: str
    ) -> ArgumentParser:
        about = handler.__doc__
        command = commands.add_parser(
            handler.__name__.replace("_", "-"), help=about, description=about
        )
        for name in (*inputs, "output"):
            command.add_argument(name, metavar=name.upper())
        command.set_defaults(handler=handler)
        return command

    add(audit_bars, "folder")
    add(consolidate_bars, "folder").add_argument(
        "--format", choices=FORMATS, default="parquet"
    )
    add(merge_bars, "folder")
    command = add(universe, "bars", "candidates")
    command.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the bar table"
    )
    command.add_argument("--min-coverage", type=float, default=coverage.MIN_COVERAGE)
    _add_panel_options(add(panel, "bars"))
    command = add(meter_series, "folder")
    command.add_argument("--format", choices=FORMATS, default="parquet")
    command.add_argument(
        "--active-by", type=datetime.fromisoformat, default=meters.ACTIVE_BY
    )
    command.add_argument("--since", type=datetime.fromisoformat, default=meters.SINCE)
    command = add(load, "folder")
    command.add_argument("--kind", choices=FILE_FORMATS, required=True)
    command.add_argument("--unscaled", **_UNSCALED_ARG_KWARGS)
    loaders = [
        loader for loader, task in training.LOADERS.items() if task == "forecasting"
    ]
    _add_source_options(add(forecast_dataset, "path"), loaders)
    add(kpi_dataset, "train", "test")
    add(metric_dataset, "folder").add_argument(
        "--expected-files", type=int, help="refuse any other number of files"
    )
    _add_training_options(add(train, "path"))
    command = add(benchmark)
    for archive in archive_models.ARCHIVES:
        command.add_argument(f"--{archive}", metavar="FOLDER")
    _add_encoder_options(command)
    _add_encoding_options(add(encode, "weights", "folder"))
    command = add(stream, "folder")
    command.add_argument("--job", choices=STREAM_JOBS, required=True)
    command.add_argument(
        "--once",
        action="store_true",
        help="stop when everything that has arrived is processed",
    )
    command.add_argument(
        "--max-files", type=int, default=1000, help="the most files in one batch"
    )
    command.add_argument(
        "--weights", help="for kpi-distances: a table of encoder weights"
    )
    command.add_argument(
        "--history",
        help="for kpi-distances: a table of points whose batch 1 sets each KPI's scale",
    )
    add(run, "job", "tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.handler(SparkSession.builder.getOrCreate(), args)
