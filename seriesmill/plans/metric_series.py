"""Prepare labelled service metrics for anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.learning.encoding import encode_series
from seriesmill.operators.reshape import chunk_series
from seriesmill.operators.sampling import sample_exactly
from seriesmill.operators.scaling import zscore_per_series
from seriesmill.operators.splits import part_series_key, split_half
from seriesmill.operators.stationarity import adf_test, differencing_orders
from seriesmill.operators.timeline import Timeline
from seriesmill.operators.windows import difference
from seriesmill.runtime import materialize, run_concurrently, save, scratch_path
from seriesmill.sources.datasets import read_dataset, write_dataset
from seriesmill.sources.delimited import read_kpi_deliveries, write_kpi_deliveries
from seriesmill.sources.families import read_family_files
from seriesmill.sources.files import Files, TableFiles
from seriesmill.sources.tables import read_table
from seriesmill.sources.weights import load_encoder

# Maximum detection delay, in steps, for minute-level KPIs and hourly metric files respectively.
KPI_DELAY, FAMILY_DELAY = 7, 3
MAX_DIFFERENCES = 3
IS_FIRST_BATCH = "batch_no = 1"


@dataclass(frozen=True)
class AnomalyData:
    """Preprocessed ``series`` with their timeline, allowed alert ``delay`` and per-series differencing orders."""

    series: DataFrame
    line: Timeline
    delay: int
    orders: DataFrame

    def save(self, path: str) -> DataFrame:
        """Write the dataset and read it back. ``not_stationary`` lists series that are non-stationary at every order."""
        series, _ = run_concurrently(
            self.series.sparkSession,
            lambda: write_dataset(self.series, path, {"delay": self.delay}),
            lambda: save(
                self.orders.filter("not stationary"), f"{path}/not_stationary"
            ),
        )
        return series

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyData:
        """Load a saved dataset. Its ``orders`` cover only the series that remained non-stationary."""
        series, settings = read_dataset(spark, path)
        timeline = Timeline.of(series, ["series_id"], "epoch_s")
        return cls(
            series,
            timeline,
            settings["delay"],
            spark.read.parquet(f"{path}/not_stationary"),
        )


def add_point_positions(
    points: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Timeline]:
    """Deduplicate points, add ``pos`` and the series ``length``, and return them with their timeline."""
    timeline = Timeline.of(points, keys, "epoch_s")
    return timeline.number(timeline.distinct(points), "length"), timeline


def prepare_anomaly_data(points: DataFrame, delay: int) -> AnomalyData:
    """Split each series in half, difference until the training half is stationary, and standardise on that half.

    Null readings and single-point series are dropped.
    """
    readings = points.filter("reading is not null").select(
        "series_id", "epoch_s", "reading", "is_anomaly"
    )
    indexed_df, timeline = add_point_positions(readings, ["series_id"])
    indexed_df = materialize(split_half(indexed_df.filter("length >= 2"), "length"))
    with_train_size = indexed_df.withColumn("n_train", F.expr("length div 2"))
    diff_orders = materialize(
        differencing_orders(
            with_train_size, timeline, "reading", "n_train", MAX_DIFFERENCES
        )
    )
    with_diff_order = indexed_df.join(diff_orders, "series_id", "left")
    differenced_df = difference(
        with_diff_order, timeline, "reading", F.col("diff_order"), MAX_DIFFERENCES
    )
    scaled_df = zscore_per_series(differenced_df, timeline, "reading", "z")
    series = scaled_df.selectExpr(
        "series_id",
        "epoch_s",
        "int(pos) as pos",
        "split",
        "diff_order",
        "z",
        "is_anomaly",
    )
    return AnomalyData(series, timeline, delay, diff_orders)


def kpi_data(points: DataFrame) -> AnomalyData:
    """Prepare KPI points, treating each batch of a KPI as a separate series."""
    return prepare_anomaly_data(
        points.withColumn("series_id", part_series_key("kpi_id", "batch_no")), KPI_DELAY
    )


def prepare_family_data(files: Files, expected_files: int | None = None) -> AnomalyData:
    """Prepare the four families of metric files, one series per file."""
    return prepare_anomaly_data(
        materialize(read_family_files(files, expected_files)), FAMILY_DELAY
    )


def scaled_batches(points: DataFrame) -> DataFrame:
    """Standardise each KPI using its first batch's sample statistics, then split it into one series per batch."""
    timeline = Timeline.of(points, ["kpi_id"], "batch_no", "epoch_s")
    indexed_df = timeline.totals(
        timeline.number(timeline.distinct(points)),
        {"n_first": F.expr(f"count_if({IS_FIRST_BATCH})")},
    )
    scaled_df = zscore_per_series(
        indexed_df, timeline, "reading", "z", IS_FIRST_BATCH, sample=True
    )
    pos = F.expr(f"int(if({IS_FIRST_BATCH}, pos, pos - n_first)) as pos")
    return scaled_df.select(
        part_series_key("kpi_id", "batch_no").alias("series_id"),
        "epoch_s",
        pos,
        "z",
        "is_anomaly",
    )


def read_metric_families(spark: SparkSession, tables: str) -> DataFrame:
    """Read the four families of labelled metric files into one table."""
    return read_family_files(TableFiles.of(spark, tables, "metric_files"))


def load_kpi_deliveries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export KPI points to training and test CSVs, then reload them as ordered series."""
    output = output or scratch_path(spark, "deliveries")
    paths = f"{output}/train", f"{output}/test"
    write_kpi_deliveries(read_table(spark, tables, "kpi_points"), *paths)
    indexed_df, _ = add_point_positions(
        read_kpi_deliveries(spark, *paths, line_breaks=True), ["kpi_id", "batch_no"]
    )
    return indexed_df.selectExpr(
        "kpi_id", "batch_no", "epoch_s", "int(pos) as pos", "reading", "is_anomaly"
    )


def prepare_kpi_dataset(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the KPIs as stationary, standardised series with a 50/50 train/test split."""
    return kpi_data(read_table(spark, tables, "kpi_points")).save(
        output or scratch_path(spark, "kpi-data")
    )


def prepare_metric_dataset(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the metric files as stationary, standardised series with a 50/50 train/test split."""
    return prepare_family_data(TableFiles.of(spark, tables, "metric_files")).save(
        output or scratch_path(spark, "metric-data")
    )


def scale_kpi_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Return both batches of each KPI as separate series, standardised using training-batch statistics."""
    return scaled_batches(read_table(spark, tables, "kpi_points"))


def stationarity_test(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ADF unit root test on the first half of each KPI batch, with at most one lag and with many lags."""
    points = (
        read_table(spark, tables, "kpi_points")
        .filter("reading is not null")
        .drop("is_anomaly")
    )
    indexed_df, timeline = add_point_positions(points, ["kpi_id", "batch_no"])
    return adf_test(
        indexed_df.withColumn("n_train", F.expr("length div 2")),
        timeline,
        "reading",
        "n_train",
    )


def training_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Split variable-length KPI series into equal-length, centred chunks for training."""
    points = read_table(spark, tables, "kpi_points").select(
        "kpi_id", "epoch_s", "reading"
    )
    indexed_df, _ = add_point_positions(points, ["kpi_id"])
    return chunk_series(
        materialize(indexed_df.select("kpi_id", "pos", "reading")),
        ["kpi_id"],
        "reading",
    )


def stratified_sample(
    spark: SparkSession, tables: str, n: int = 10_000, seed: int = 0
) -> DataFrame:
    """Randomly sample exactly ``n`` distinct KPI points, stratified by anomaly label."""
    points = materialize(read_table(spark, tables, "kpi_points").distinct())
    return sample_exactly(points, ["kpi_id", "epoch_s"], n, "is_anomaly", seed)


def encode_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each KPI point with a saved encoder, using bidirectional context."""
    encoder = load_encoder(read_table(spark, tables, "encoder_weights"), n_inputs=1)
    scaled_df = scale_kpi_batches(spark, tables).drop("is_anomaly")
    return encode_series(scaled_df, encoder, ["series_id"], "z").drop("pos")
