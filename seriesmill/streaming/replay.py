"""Replay a stored table as a stream, to backfill a streaming job or validate it against its batch equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from seriesmill.runtime import scratch_path, task_count
from seriesmill.sources.filesystem import Folder

DELIVERIES = 3


def _streaming_session(spark: SparkSession) -> SparkSession:
    """Return a session with ``task_count`` shuffle partitions, cloning ``spark`` if its setting differs.

    Stateful streaming queries never coalesce small shuffle partitions.
    """
    conf_overrides = {"spark.sql.shuffle.partitions": str(task_count(spark))}
    if all(spark.conf.get(key) == value for key, value in conf_overrides.items()):
        return spark
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | conf_overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, at most ``max_files`` per micro-batch."""
    reader = (
        _streaming_session(spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(input_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def assign_deliveries_by_range(
    df: DataFrame,
    column: str,
    n_deliveries: int = DELIVERIES,
    max_span: int | None = None,
) -> Column:
    """Assign delivery numbers by splitting an integer column into equal-width buckets no wider than ``max_span``."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    span = (max_value - min_value) // n_deliveries + 1
    return F.expr(
        f"(cast(`{column}` as decimal(20)) - {min_value}) div {min(span, max_span or span)}"
    )


def replay(
    df: DataFrame,
    delivery_col: Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Land the rows of ``df`` in a watched directory one delivery at a time, restarting the query after each."""
    spark = df.sparkSession
    path = scratch_path(spark, "replay")
    df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
        f"{path}/staged"
    )
    folder = Folder(spark, path)
    folder.make("inbox")
    delivery_ids = sorted(map(int, folder.partitions("staged", "delivery")))
    writer = build_writer(watch_folder(spark, f"{path}/inbox", df.schema))
    for delivery_id in delivery_ids:
        folder.rename(f"staged/delivery={delivery_id}", f"inbox/{delivery_id}")
        run_available_now(writer)
    if not delivery_ids:
        run_available_now(writer)
