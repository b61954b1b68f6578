"""Run the streaming jobs by replaying stored tables in several deliveries, restarting the query after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.times import DAY
from seriesmill.operators.scaling import fit_scales
from seriesmill.plans.metric_series import IS_FIRST_BATCH, KPI_DELAY
from seriesmill.runtime import materialize, scratch_path
from seriesmill.sources.tables import read_table
from seriesmill.sources.weights import load_encoder
from seriesmill.streaming import bars, monitoring
from seriesmill.streaming.replay import DELIVERIES, assign_deliveries_by_range, replay

# A KPI has at most one point per minute, so this limits the rows its state function receives per micro-batch.
_MAX_DELIVERY_SPAN = 90 * DAY


def first_batch_scales(points: DataFrame) -> DataFrame:
    """Compute each KPI's training mean and sample standard deviation, materialised for reuse across micro-batches."""
    return materialize(
        fit_scales(
            points.distinct(), ["kpi_id"], ["reading"], IS_FIRST_BATCH, sample=True
        )
    )


def stream_bar_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest ticker files as they arrive, loading each valid file exactly once."""
    output = scratch_path(spark, "live-files")
    delivery_id = F.pmod(F.xxhash64("file_name"), DELIVERIES)
    replay(
        read_table(spark, tables, "bar_files"),
        delivery_id,
        lambda stream: bars.ingest_bar_files(stream, output),
    )
    return bars.read_ingested_bars(spark, output)


def stream_hourly_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Update hourly bars incrementally in arrival order, including bars that arrive days late."""
    output = scratch_path(spark, "live-hours")
    df = read_table(spark, tables, "minute_bars")
    replay(
        df,
        assign_deliveries_by_range(df, "bar_id"),
        lambda stream: bars.maintain_hourly_bars(stream, output),
    )
    return bars.read_hourly_bars(spark, output)


def stream_latest_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the latest bar per ticker and timestamp as duplicates and corrections arrive."""
    output = scratch_path(spark, "live-bars")
    df = read_table(spark, tables, "minute_bars")
    replay(
        df,
        assign_deliveries_by_range(df, "bar_id"),
        lambda stream: bars.maintain_latest_bars(stream, output),
    )
    return bars.read_latest_bars(spark, output)


def stream_kpi_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Raise alerts on KPI readings as they arrive, suppressing repeated alerts."""
    output = scratch_path(spark, "live-alerts")
    points = read_table(spark, tables, "kpi_points")
    delivery_id = assign_deliveries_by_range(
        points, "epoch_s", max_span=_MAX_DELIVERY_SPAN
    )
    replay(
        points,
        delivery_id,
        lambda stream: monitoring.raise_alerts(stream, output, KPI_DELAY),
    )
    return monitoring.read_committed_rows(spark, output, monitoring.ALERT_SCHEMA)


def stream_masked_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Score test-batch points with a saved encoder as they arrive, scaled by training-batch statistics."""
    output = scratch_path(spark, "live-distances")
    points = read_table(spark, tables, "kpi_points")
    encoder = load_encoder(read_table(spark, tables, "encoder_weights"), n_inputs=1)
    scales = first_batch_scales(points)
    test_points = points.filter("batch_no = 2")
    delivery_id = assign_deliveries_by_range(
        test_points, "epoch_s", max_span=_MAX_DELIVERY_SPAN
    )
    replay(
        test_points,
        delivery_id,
        lambda stream: monitoring.score_distances(stream, scales, encoder, output),
    )
    return monitoring.read_committed_rows(spark, output, monitoring.DISTANCE_SCHEMA)
