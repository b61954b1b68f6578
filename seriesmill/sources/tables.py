"""Schemas of the input Parquet tables, each stored as ``NAME.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_VALUES = (
    "open_px double, high_px double, low_px double, close_px double, volume bigint"
)

SCHEMAS = {
    # Raw market bars. bar_id is unique and increases in arrival order; (ticker, ts) is not unique.
    "minute_bars": f"bar_id bigint, ticker string, ts timestamp_ntz, {BAR_VALUES}",
    # Downloaded headerless CSV files, one per ticker.
    "bar_files": "file_name string, body string",
    # The tickers that were requested.
    "listings": "ticker string, sector string, large_cap boolean",
    # One precomputed embedding of length EMBEDDING_WIDTH per ticker and hour.
    "step_embeddings": "ticker string, ts timestamp_ntz, emb array<float>",
    # Wide-format exports of 15-minute meter readings.
    "meter_files": "file_name string, body string",
    # Hourly power station readings. Rows with the same (station_id, ts) are duplicates.
    "station_readings": "station_id bigint, ts timestamp_ntz, load_a double, load_b double, load_c double, "
    "oil_temp double",
    # oil_temp sample paths from an external forecaster. Rows with the same (station_id, sample_no, ts) are duplicates.
    "forecast_samples": "station_id bigint, sample_no int, ts timestamp_ntz, predicted double",
    # Labelled service metrics in a training (1) and a test (2) batch. Rows with the same (kpi_id, epoch_s) are duplicates.
    "kpi_points": "kpi_id string, batch_no int, epoch_s bigint, reading double, is_anomaly int",
    # Labelled hourly metrics, one CSV file with a header row per series.
    "metric_files": "file_path string, body string",
    # Classification cases, each an array of shape (steps, channels).
    "labeled_series": "case_id bigint, dataset string, split_name string, class_name string, "
    "readings array<array<double>>",
    # Datasets in their interchange formats, by directory: univariate, multivariate, matrix, wide, stacked and lookup.
    "archive_files": "file_path string, payload binary",
    # Weights of pretrained encoders, keyed by their number of input channels.
    "encoder_weights": "n_inputs int, block_no int, layer string, out_ch int, bias double, kernel array<array<double>>",
    # Weights of a single pretrained probabilistic forecaster.
    "forecaster_weights": "layer string, out_ch int, bias double, kernel array<double>",
}
EMBEDDING_WIDTH = 32
STATION_CHANNELS = ("load_a", "load_b", "load_c", "oil_temp")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
