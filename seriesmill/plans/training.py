"""File-based training runs. The loader reads the data and determines which task is trained and evaluated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.learning.progress import TrainingOptions
from seriesmill.operators.filters import select_channels
from seriesmill.operators.reshape import to_long
from seriesmill.operators.scaling import SCALE_COLUMN
from seriesmill.plans import alerts, archives, classification, forecasting
from seriesmill.plans.forecasting import HORIZONS, ForecastData
from seriesmill.plans.metric_series import AnomalyData
from seriesmill.runtime import save
from seriesmill.sources.delimited import read_channel_files
from seriesmill.sources.files import FolderFiles

# Maps each loader to its task type.
LOADERS = {
    "cases": "classification",
    "tsv": "classification",
    "arff": "classification",
    "channel-csv": "forecasting",
    "series-csv": "forecasting",
    "meters": "forecasting",
    "npy": "forecasting",
    "anomaly": "detection",
}


@dataclass(frozen=True)
class Source:
    """The location and loader options of an input dataset.

    ``cases`` reads a Parquet table of labelled cases. ``tsv``, ``arff`` and ``npy`` read a directory of files in that
    format, and ``dataset`` selects a single dataset. ``channel-csv`` treats columns as channels of one series, and
    ``series-csv`` as separate series. ``meters`` and ``anomaly`` read the outputs of the meter and metric jobs.
    """

    loader: str
    path: str
    dataset: str | None = None
    unscaled: Sequence[str] = ()
    univariate: bool = False
    target: str | None = None
    row_cuts: tuple[int, int, int] | None = None

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("dataset") == self.dataset) if self.dataset else df

    def cases(self, spark: SparkSession) -> DataFrame:
        """Load the data as labelled classification cases."""
        files = FolderFiles(spark, self.path)
        if self.loader == "cases":
            return self._chosen(spark.read.parquet(self.path))
        if self.loader == "tsv":
            cases = archives.univariate_cases(files, self.unscaled)
            cases = cases.withColumn(
                "scaled", F.expr("transform(scaled, value -> array(value))")
            )
        elif self.loader == "arff":
            cases = archives.multivariate_cases(files)
        else:
            raise ValueError(f"The loader {self.loader!r} gives no labelled cases.")
        case_id_expr = "xxhash64(dataset, split, case_no) as case_id"
        columns = (case_id_expr, "dataset", "split as split_name", "scaled as readings")
        class_name_expr = (
            "string(class_value) as class_name"
            if self.loader == "tsv"
            else "class_name"
        )
        return self._chosen(cases).selectExpr(*columns, class_name_expr)

    def forecast_data(self, spark: SparkSession, output: str) -> ForecastData:
        """Load the data as time series for forecasting."""
        if self.loader == "npy":
            return self._matrix_data(spark, output)
        if self.loader == "meters":
            readings, key, channels = (
                spark.read.parquet(f"{self.path}/usage"),
                "meter",
                ["usage"],
            )
        else:
            key = "series"
            readings, channels = read_channel_files(spark, self.path, key)
            channels = select_channels(channels, self.univariate, self.target)
        if self.loader == "series-csv":
            wide_df = readings.select("ts", *(f"`{channel}`" for channel in channels))
            readings, channels = to_long(wide_df, key, "value"), ["value"]
        return forecasting.forecast_data(readings, key, channels, output, self.row_cuts)

    def _matrix_data(self, spark: SparkSession, output: str) -> ForecastData:
        steps = self._chosen(
            archives.matrix_series(FolderFiles(spark, self.path), output)
        )
        min_channels, max_channels = steps.agg(
            F.min(F.size("scaled")), F.max(F.size("scaled"))
        ).first()
        if not min_channels or (min_channels != max_channels and not self.univariate):
            raise ValueError(
                "The matrices must exist and have equally many channels; choose one data set."
            )
        width = 1 if self.univariate else max_channels
        scales = steps.filter("pos = 0").select(
            "dataset", F.slice(SCALE_COLUMN, -width, width).alias(SCALE_COLUMN)
        )
        features = steps.select(
            "dataset",
            "pos",
            "split",
            F.slice("scaled", -width, width).alias("features"),
        )
        return ForecastData(
            features, save(scales, f"{output}/scales"), "dataset", width, width
        )


def train(
    spark: SparkSession,
    source: Source,
    options: TrainingOptions,
    output: str,
    evaluate: bool = False,
    protocol: str = "svm",
    missing_share: float = 0.0,
    horizons: Sequence[int] = HORIZONS,
    cold_start_from: Source | None = None,
) -> None:
    """Train an encoder and save it to ``output``. If ``evaluate`` is set, also write predictions and ``metrics``.

    ``missing_share`` is the fraction of time steps to mask in classification cases. ``cold_start_from`` is a source
    of cases to train on instead of the anomaly series.
    """
    task = LOADERS[source.loader]
    if missing_share and task != "classification":
        raise ValueError(
            f"Missing observations can be mimicked for classification only, not for {task}."
        )
    if cold_start_from and task != "detection":
        raise ValueError(f"A cold start is for anomaly detection only, not for {task}.")

    if task == "classification":
        cases = classification.usable_cases(
            source.cases(spark), missing_share, options.seed
        )
        if evaluate:
            classification.run_classification(cases, options, output, protocol)
        else:
            classification.train_on_cases(cases, options, output)
    elif task == "forecasting":
        data = source.forecast_data(spark, output)
        if evaluate:
            forecasting.run_forecasting(data, options, output, horizons)
        else:
            forecasting.train_on_features(data, options, output)
    else:
        series = AnomalyData.load(spark, source.path)
        if cold_start_from:
            encoder = alerts.train_cold_start_encoder(
                cold_start_from.cases(spark), options, output
            )
        else:
            encoder = alerts.train_on_train_split(series, options, output)
        if evaluate:
            alerts.detect_anomalies(
                series, encoder, output, cold_start=bool(cold_start_from)
            )
