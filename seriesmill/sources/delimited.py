"""Read and write CSV tables with a header row and an explicit schema, preserving values on a round trip."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.operators.splits import union_parts
from seriesmill.runtime import materialize, run_concurrently, save
from seriesmill.sources.bars import VALUE_COLUMNS
from seriesmill.sources.tables import SCHEMAS

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Strings may contain line breaks. Spark reads empty strings as null unless nullValue is a sentinel that never occurs.
_ROUND_TRIP_OPTIONS = {"lineSep": "\n", "multiLine": True, "nullValue": "\ufffenull"}

# Map the headers used by external tools to column names, for bar tables and KPI deliveries.
BAR_HEADERS = {
    "Stock": "ticker",
    "Datetime": "ts",
    "Open": "open_px",
    "High": "high_px",
    "Low": "low_px",
    "Close": "close_px",
    "Volume": "volume",
}
KPI_HEADERS = {
    "timestamp": "epoch_s",
    "value": "reading",
    "label": "is_anomaly",
    "KPI ID": "kpi_id",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that have a header row. Timestamps are written with second precision."""
    df.write.mode("overwrite").options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`. An empty field is null, and a quoted empty field is an empty string."""
    return spark.read.options(**_DIALECT, **_ROUND_TRIP_OPTIONS, mode="FAILFAST").csv(
        path, schema
    )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` as ``parquet`` or ``csv`` with a header row, and read it back."""
    if file_format == "parquet":
        return save(df, path)
    if file_format != "csv":
        raise ValueError(f"Unsupported format {file_format!r}: use 'parquet' or 'csv'.")
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header row of a CSV table."""
    return spark.read.options(**_DIALECT).csv(path).columns


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str],
    line_breaks: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns that appear in the header by name or alias, ignoring all others.

    Null strings become empty strings. ``line_breaks`` enables multiline parsing, which makes files non-splittable.
    """
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    names = [aliases.get(name, name) for name in csv_header(spark, path)]
    read_schema = StructType()
    for i, name in enumerate(names):
        read_schema.add(
            name if name in types else f"_ignored_{i}", types.get(name, "string")
        )
    df = spark.read.options(
        **_DIALECT, **(_ROUND_TRIP_OPTIONS if line_breaks else {}), mode="FAILFAST"
    ).csv(path, read_schema)
    return df.select(*(name for name in types if name in names)).fillna("")


def read_bar_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a consolidated bar table, dropping any leading index column from a CSV export.

    A missing ``bar_id`` is hashed from the values, as a deterministic tiebreaker for bars in the same second.
    """
    if file_format == "csv":
        bars = read_csv_by_name(spark, path, SCHEMAS["minute_bars"], BAR_HEADERS)
    else:
        bars = spark.read.parquet(path)
    if "bar_id" not in bars.columns:
        bars = bars.withColumn("bar_id", F.abs(F.hash(*VALUE_COLUMNS).cast("long")))
    return bars.select("bar_id", "ticker", "ts", *VALUE_COLUMNS)


def write_kpi_deliveries(points: DataFrame, train_path: str, test_path: str) -> None:
    """Write the points with ``batch_no`` 1 and 2 as the train and test CSV deliveries, with header rows."""
    columns = [F.col(name).alias(header) for header, name in KPI_HEADERS.items()]
    train, test = (
        points.filter(f"batch_no = {batch_no}").select(columns) for batch_no in (1, 2)
    )
    run_concurrently(
        points.sparkSession,
        lambda: write_csv(train, train_path),
        lambda: write_csv(test, test_path),
    )


def read_kpi_deliveries(
    spark: SparkSession, train_path: str, test_path: str, line_breaks: bool = False
) -> DataFrame:
    """Read and union the labelled train and test KPI deliveries, tagged with ``batch_no`` 1 and 2."""
    read = partial(
        read_csv_by_name,
        spark,
        schema=SCHEMAS["kpi_points"],
        aliases=KPI_HEADERS,
        line_breaks=line_breaks,
    )
    batches = {1: read(train_path), 2: read(test_path)}
    points = union_parts(batches, "batch_no")
    return points.selectExpr(
        "kpi_id", "batch_no", "epoch_s", "nanvl(reading, null) as reading", "is_anomaly"
    )


def read_channel_files(
    spark: SparkSession, path: str, key: str
) -> tuple[DataFrame, list[str]]:
    """Read CSV files that share a header: a timestamp column followed by one column per channel.

    Each file is one series, with its file name in the ``key`` column. Returns the DataFrame and the channel names.
    """
    channels = csv_header(spark, path)[1:]
    schema = StructType().add("ts", "timestamp_ntz")
    for channel in channels:
        schema.add(channel, "double")
    df = spark.read.options(**_DIALECT, mode="FAILFAST").csv(path, schema)
    value_exprs = (f"nanvl(`{channel}`, null) as `{channel}`" for channel in channels)
    return (
        materialize(
            df.selectExpr(f"_metadata.file_name as `{key}`", "ts", *value_exprs)
        ),
        channels,
    )
