"""Spark runtime helpers used by all jobs: shared scratch storage, partition counts and size limits."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

SERIES_ROWS_SETTING = "spark.seriesmill.maxSeriesRows"
BLOCK_ROWS_SETTING = "spark.seriesmill.blockRows"
TASK_BYTES_SETTING = "spark.seriesmill.taskBytes"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_DEFAULT_SHUFFLE_PARTITIONS = 200
_MAX_SHUFFLE_PARTITIONS = 1 << 17
_UNKNOWN_SIZE = (1 << 63) - 1
_FEWEST_FITTING_ROWS = 1 << 15
_MOST_FITTING_ROWS = 1 << 19
_FITTING_TASKS = 12
_MAX_CONCURRENT_ACTIONS = 16


def max_series_rows(spark: SparkSession) -> int:
    """Return the maximum series length for one window partition. Longer series are processed in blocks."""
    return int(spark.conf.get(SERIES_ROWS_SETTING, "65536"))


def block_rows(spark: SparkSession) -> int:
    """Return the number of consecutive series rows or file lines per processing block."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "4096"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batch bytes to keep batches of large rows small, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: one per core, or a larger custom shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        cores if partitions == _DEFAULT_SHUFFLE_PARTITIONS else max(cores, partitions)
    )


def input_bytes(df: DataFrame) -> int:
    """Return the stored size of the sources of ``df`` without running a job. Sources of unknown size count as 0."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def estimate_partition_count(df: DataFrame) -> int:
    """Double ``task_count`` until partitions fit the target size, so similar-sized inputs get the same count."""
    target_bytes = int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(128 << 20)))
    n_partitions = task_count(df.sparkSession)
    total_bytes = input_bytes(df)
    while (
        n_partitions * target_bytes < total_bytes
        and n_partitions < _MAX_SHUFFLE_PARTITIONS
    ):
        n_partitions *= 2
    return n_partitions


def repartition_by_size(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Repartition to ``estimate_partition_count`` so Spark does not coalesce partitions before compute-heavy work."""
    return df.repartition(estimate_partition_count(df), *cols)


def ensure_min_parallelism(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a scan that has too few partitions to keep all cores busy. Otherwise skip the shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > 2 * cores else repartition_by_size(df, *cols)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmill-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/seriesmill-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory in shared storage for a large intermediate table, and delete it on exit."""
    path = scratch_path(spark, label)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire table, regardless of the session's partition overwrite mode."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(df).partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(df.columns) if partition_by else saved_df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back to avoid recomputation on reuse or executor loss."""
    return save(df, scratch_path(df.sparkSession, "stage"))


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``summary``, which must have one row per join key, or a single row if ``keys`` is empty.

    A keyed summary is materialized first, so Spark knows its actual size and broadcasts it only if it is small.
    Otherwise both sides are plain shuffles, which lets adaptive query execution split skewed partitions.
    """
    if keys:
        return df.join(materialize(summary), list(keys), "left")
    scalar_subquery = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", scalar_subquery).select(*df.columns, "_summary.*")


def split_into_key_batches(df: DataFrame, key: str, batch_size: int) -> list[DataFrame]:
    """Split ``df`` into batches of about ``batch_size`` keys, for jobs that hold one model per key on the driver."""
    n_batches = -(-df.select(key).distinct().count() // batch_size)
    return (
        [df.filter(F.pmod(F.xxhash64(key), n_batches) == i) for i in range(n_batches)]
        if n_batches > 1
        else [df]
    )


def find_small_keys(
    df: DataFrame, key: str, size: Column, max_size: int, count_threshold: int
) -> DataFrame | None:
    """Return keys with a total ``size`` up to ``max_size`` if there are more than ``count_threshold``, else None."""
    keys = (
        df.groupBy(key)
        .agg(F.sum(size).alias("_size"))
        .filter(F.col("_size") <= max_size)
        .select(key)
    )
    return materialize(keys) if keys.count() > count_threshold else None


def split_by_keys(df: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not."""
    return [
        df.join(keys, keys.columns, how).select(df.columns)
        for how in ("left_semi", "left_anti")
    ]


def repartition_deterministically(
    df: DataFrame, n_rows: int, id_cols: Sequence[str]
) -> DataFrame:
    """Hash and sort rows into deterministic partitions of bounded size, because Spark ML samples per partition.

    Each partition sends fixed-size statistics in every iteration regardless of its row count, so once there are
    ``_FITTING_TASKS`` partitions, they grow in size before more are added.
    """
    row_hash = F.xxhash64(*id_cols)
    n_waves = n_rows // (_FITTING_TASKS * _MOST_FITTING_ROWS) + 1
    n_partitions = min(n_rows // _FEWEST_FITTING_ROWS + 1, n_waves * _FITTING_TASKS)
    return df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
