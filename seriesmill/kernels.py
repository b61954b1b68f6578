"""Spark and NumPy interop: Arrow conversions and tree reductions over a DataFrame.

Missing values are null in Spark and NaN in NumPy. The conversions map between the two in both directions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.runtime import task_count

ArrowColumn = pa.Array | pa.ChunkedArray
FAN_IN = 32
MAX_CELLS_PER_PASS = 1 << 20
_SLICE_BYTES = 128 << 10


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Flatten a column of numbers or nested lists into a 1-D float64 array."""
    column = to_contiguous_array(column)
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix of shape ``(rows, width)``."""
    return to_vector(column).reshape(len(column), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert an N-dimensional array to a column of nested lists, using the first axis as rows."""
    column = pa.array(values.reshape(-1), from_pandas=True)
    for axis in range(values.ndim - 1, 0, -1):
        offsets = (
            np.arange(int(np.prod(values.shape[:axis])) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def iter_group_indices(column: ArrowColumn) -> Iterator[tuple[Any, np.ndarray]]:
    """Iterate over the distinct values of a column, each paired with its row indices."""
    encoded = to_contiguous_array(column).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), row_indices)


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over batches of packed blocks as zero-copy, single-row slices."""
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def with_columns(table: pa.Table, **columns: Any) -> pa.Table:
    """Return the table with the given columns appended."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def repeat_key(table: pa.Table, keys: Iterable[str], num_rows: int = 1) -> pa.Table:
    """Repeat a group's key columns for each of its ``num_rows`` output rows."""
    return table.select(list(keys)).take(np.zeros(num_rows, dtype=np.int64))


def extend_schema(
    df: DataFrame, base_cols: Iterable[str], extra_ddl: str
) -> StructType:
    """Build a schema from ``base_cols`` followed by the fields in the DDL string ``extra_ddl``."""
    schema = df.schema
    return StructType(
        [schema[name] for name in base_cols] + StructType.fromDDL(extra_ddl).fields
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


def select_models_for_pass(sizes: Mapping[str, int]) -> list[str]:
    """Select the models for the next pass by how many elements each adds to a task's result, deferring the rest."""
    return [
        name
        for name, offset in zip(sizes, accumulate(sizes.values(), initial=0))
        if offset < MAX_CELLS_PER_PASS
    ]


def add_up(left: tuple, right: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(left, right))


def tree_reduce(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Iterable[tuple[Hashable, tuple]]],
    merge: Callable[[tuple, tuple], tuple] = add_up,
    num_tasks: int | None = None,
    fan_in: int = FAN_IN,
    merge_all: bool = False,
) -> dict[Hashable, tuple]:
    """Reduce a DataFrame to one fixed-size aggregate per key, such as the gradient of each model being fitted.

    Up to ``num_tasks`` tasks aggregate their batches locally. Later stages merge ``fan_in`` partial results at a time,
    so the amount of data any process receives is independent of table and cluster size. With ``merge_all``, merging
    continues on the executors until only one result is left for the driver to collect.
    """

    def reduce_by_key(pairs: Iterable[tuple[Hashable, tuple]]) -> dict[Hashable, tuple]:
        totals: dict[Hashable, tuple] = {}
        for key, partial in pairs:
            totals[key] = merge(totals[key], partial) if key in totals else partial
        return totals

    def deserialize(table: pa.Table) -> Iterator[tuple[Hashable, tuple]]:
        for payload in table.sort_by("task")["payload"]:
            yield from pickle.loads(payload.as_buffer()).items()

    def serialize(task_id: int, totals: dict[Hashable, tuple]) -> pa.RecordBatch:
        return pa.record_batch({"task": [task_id], "payload": [pickle.dumps(totals)]})

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = reduce_by_key(
            pair
            for batch in batches
            if batch.num_rows
            for pair in aggregate_batch(batch)
        )
        yield serialize(TaskContext.get().partitionId(), totals)

    def reduce_branch(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(serialize(key[0].as_py(), reduce_by_key(deserialize(table))))

    schema = "task long, payload binary"
    num_tasks = num_tasks or task_count(df.sparkSession)
    partials = df.coalesce(num_tasks).mapInArrow(reduce_partition, schema)
    while num_tasks > (1 if merge_all else fan_in):
        num_tasks = -(-num_tasks // fan_in)
        branches = partials.withColumn("branch", F.col("task") % num_tasks).groupBy(
            "branch"
        )
        partials = branches.applyInArrow(reduce_branch, schema)
    return reduce_by_key(deserialize(partials.toArrow()))


def sum_in_slices(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
    num_tasks: int | None = None,
) -> np.ndarray:
    """Sum per-batch arrays of the given shape and dtype that are too large for ``tree_reduce``.

    Up to ``num_tasks`` tasks sum their batches locally and split the result into slices. Later stages merge ``FAN_IN``
    partial sums of each slice at a time until one remains. The driver therefore receives each element once, in small
    chunks, regardless of the number of tasks. Empty input returns zeros.
    """
    slice_size = _SLICE_BYTES // np.dtype(dtype).itemsize

    def serialize(task_id: int, start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"task": [task_id], "start": [start], "cells": [values.tobytes()]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape, dtype).reshape(-1)
        for batch in batches:
            if batch.num_rows:
                partial += aggregate_batch(batch).reshape(-1)
        for start in range(0, len(partial), slice_size):
            if (values := partial[start : start + slice_size]).any():
                yield serialize(TaskContext.get().partitionId(), start, values)

    def sum_branch(key: tuple, table: pa.Table) -> pa.Table:
        partials = (
            np.frombuffer(payload.as_buffer(), dtype)
            for payload in table.sort_by("task")["cells"]
        )
        return pa.table(serialize(key[0].as_py(), key[1].as_py(), sum(partials)))

    schema = "task long, start long, cells binary"
    num_partitions = task_count(df.sparkSession)
    num_tasks = num_tasks or num_partitions
    slices = df.coalesce(num_tasks).mapInArrow(sum_partition, schema)
    while num_tasks > 1:
        num_tasks = -(-num_tasks // FAN_IN)
        branches = slices.withColumn("branch", F.col("task") % num_tasks).repartition(
            num_partitions, "branch", "start"
        )
        slices = branches.groupBy("branch", "start").applyInArrow(sum_branch, schema)
    total = np.zeros(shape, dtype)
    for _, start, payload in slices.collect():
        total.reshape(-1)[start : start + slice_size] = np.frombuffer(payload, dtype)
    return total
