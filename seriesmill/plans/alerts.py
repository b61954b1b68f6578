"""Jobs that generate and evaluate anomaly alerts on service metrics, using raw readings or masked encoder distances."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.learning.encoding import masked_distances
from seriesmill.learning.network import Encoder
from seriesmill.learning.progress import TrainingOptions
from seriesmill.learning.training import series_as_cases, train_one_encoder
from seriesmill.operators import anomaly
from seriesmill.operators.metrics import alert_metrics
from seriesmill.operators.scaling import IS_TRAIN
from seriesmill.operators.timeline import Timeline
from seriesmill.plans import metric_series
from seriesmill.plans.metric_series import IS_FIRST_BATCH, KPI_DELAY, AnomalyData
from seriesmill.runtime import materialize, run_concurrently, save, scratch_path
from seriesmill.sources.files import TableFiles
from seriesmill.sources.tables import read_table
from seriesmill.sources.weights import load_encoder

ANOMALY_ENCODER = TrainingOptions(
    hidden=16, depth=3, outputs=16, max_length=96, epochs=2, shard_size=128
)


def expanding_threshold_alerts(
    scored: DataFrame, timeline: Timeline, delay: int
) -> DataFrame:
    """Generate alerts from an expanding threshold, without a training period.

    The first 10% of each series' ``length`` is used only to warm up the threshold.
    """
    flagged = anomaly.threshold_expanding(
        scored.withColumn("warm_up", F.expr("length div 10")), timeline, "warm_up"
    )
    return anomaly.suppress_repeat_alerts(flagged, timeline, delay).filter(
        "pos >= warm_up"
    )


def detect_anomalies(
    data: AnomalyData, encoder: Encoder, output: str, cold_start: bool = False
) -> DataFrame:
    """Detect anomalies from masked encoder distances, and write the ``alerts`` and their delay-adjusted ``metrics``.

    The threshold is fitted on each series' training split or, with ``cold_start``, over an expanding window.
    """
    series = data.series.drop("diff_order")
    timeline = data.line
    distances = masked_distances(series, encoder, timeline.keys, "z")
    scored = anomaly.relative_to_trailing_mean(distances, timeline, "distance").drop(
        "trailing_mean"
    )
    if cold_start:
        alerts = expanding_threshold_alerts(
            timeline.totals(scored, {"length": F.count("*")}), timeline, data.delay
        )
    else:
        alerts = anomaly.suppress_repeat_alerts(
            anomaly.threshold_from_train(scored, timeline, IS_TRAIN),
            timeline,
            data.delay,
        )
    saved_alerts = save(
        alerts.select("series_id", "epoch_s", "is_anomaly", "distance", "alert"),
        f"{output}/alerts",
    )
    save(
        alert_metrics(anomaly.adjust_by_segment(saved_alerts, timeline, data.delay)),
        f"{output}/metrics",
    )
    return saved_alerts


def train_on_train_split(
    data: AnomalyData, options: TrainingOptions, output: str
) -> Encoder:
    """Train one encoder on the training splits of all series and save it to ``output``."""
    train_df = data.series.filter(IS_TRAIN).withColumn("z", F.array("z"))
    return train_one_encoder(
        series_as_cases(train_df, data.line.keys, "z", options.max_length),
        1,
        options,
        output,
    )


def train_cold_start_encoder(
    cases: DataFrame, options: TrainingOptions, output: str
) -> Encoder:
    """Train a cold-start encoder on unrelated univariate training cases and save it to ``output``."""
    return train_one_encoder(
        cases.filter("split_name = 'train' and size(get(readings, 0)) = 1"),
        1,
        options,
        output,
    )


def run_detection(
    data: AnomalyData, options: TrainingOptions, output: str
) -> DataFrame:
    """Train an encoder on the training split and detect anomalies in the test split."""
    data = replace(data, series=materialize(data.series))
    return detect_anomalies(data, train_on_train_split(data, options, output), output)


def _scored_readings(spark: SparkSession, tables: str) -> tuple[DataFrame, Timeline]:
    points = read_table(spark, tables, "kpi_points").filter("reading is not null")
    indexed, timeline = metric_series.add_point_positions(points, ["kpi_id"])
    return anomaly.relative_to_trailing_mean(indexed, timeline, "reading"), timeline


def _reading_alerts(spark: SparkSession, tables: str) -> tuple[DataFrame, Timeline]:
    scored, timeline = _scored_readings(spark, tables)
    flagged = anomaly.threshold_from_train(scored, timeline, IS_FIRST_BATCH)
    projected = flagged.select(
        "kpi_id", "epoch_s", "pos", "is_anomaly", "threshold", "flagged"
    )
    return anomaly.suppress_repeat_alerts(projected, timeline, KPI_DELAY), timeline


def trailing_mean_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each KPI reading relative to the mean of the previous 21 readings."""
    scored, _ = _scored_readings(spark, tables)
    return scored.selectExpr(
        "kpi_id", "epoch_s", "int(pos) as pos", "trailing_mean", "score"
    )


def threshold_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on test readings whose score exceeds their KPI's training threshold, suppressing repeat alerts."""
    return _reading_alerts(spark, tables)[0].drop("pos")


def expanding_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on KPI readings using an expanding-window threshold."""
    scored, timeline = _scored_readings(spark, tables)
    alerts = expanding_threshold_alerts(
        scored.select("kpi_id", "epoch_s", "pos", "length", "score"),
        timeline,
        KPI_DELAY,
    )
    return alerts.select("kpi_id", "epoch_s", "threshold", "flagged", "alert")


def dense_label_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Reindex each KPI's labels to a regular time grid, so anomaly segments are measured in time rather than rows."""
    points = read_table(spark, tables, "kpi_points").select(
        "kpi_id", "epoch_s", "is_anomaly"
    )
    timeline = Timeline.of(points, ["kpi_id"], "epoch_s")
    grid = anomaly.densify_slots(
        anomaly.assign_slots(timeline.distinct(points), timeline),
        timeline.keys,
        ["is_anomaly"],
    )
    return grid.withColumnRenamed("slot_time", "slot_epoch_s")


def segment_adjusted_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return segment-adjusted threshold alerts on a regular time grid.

    An entire anomaly segment counts as detected if an alert fires within the allowed delay.
    """
    alerts, timeline = _reading_alerts(spark, tables)
    flag_cols = ["is_anomaly", "alert", "adjusted"]
    grid = anomaly.densify_slots(
        anomaly.adjust_by_segment(alerts, timeline, KPI_DELAY), timeline.keys, flag_cols
    )
    return grid.select("kpi_id", "slot", *flag_cols)


def adjusted_alert_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute delay-adjusted precision, recall and F1 of the threshold alerts, pooled over all KPIs."""
    return alert_metrics(
        anomaly.adjust_by_segment(*_reading_alerts(spark, tables), KPI_DELAY)
    )


def masked_distance_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each KPI point's masked distance with a stored encoder, using the preceding points as context."""
    encoder = load_encoder(read_table(spark, tables, "encoder_weights"), n_inputs=1)
    scaled = metric_series.scale_kpi_batches(spark, tables).drop("is_anomaly")
    return masked_distances(scaled, encoder, ["series_id"], "z").drop("pos")


def detect_with_stored_encoder(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run anomaly detection on the preprocessed KPIs with a stored encoder."""
    encoder = load_encoder(read_table(spark, tables, "encoder_weights"), n_inputs=1)
    data = metric_series.kpi_data(read_table(spark, tables, "kpi_points"))
    return detect_anomalies(data, encoder, output or scratch_path(spark, "detection"))


def train_and_detect_anomalies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train an encoder on the KPIs, then generate and evaluate alerts on the test split."""
    data = metric_series.kpi_data(read_table(spark, tables, "kpi_points"))
    return run_detection(
        data, ANOMALY_ENCODER, output or scratch_path(spark, "detection")
    ).drop("distance")


def train_and_detect_metric_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train an encoder and detect anomalies on the hourly metric files, as a baseline for cold-start detection."""
    data = metric_series.prepare_family_data(
        TableFiles.of(spark, tables, "metric_files")
    )
    return run_detection(
        data, ANOMALY_ENCODER, output or scratch_path(spark, "detection")
    ).drop("distance")


def train_and_detect_coldstart(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect anomalies in the metric files with an encoder trained only on the classification cases."""
    output = output or scratch_path(spark, "cold-start")
    data, encoder = run_concurrently(
        spark,
        lambda: metric_series.prepare_family_data(
            TableFiles.of(spark, tables, "metric_files")
        ),
        lambda: train_cold_start_encoder(
            read_table(spark, tables, "labeled_series"), ANOMALY_ENCODER, output
        ),
    )
    return detect_anomalies(data, encoder, output, cold_start=True).drop("distance")
