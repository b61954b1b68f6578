"""Helpers for running jobs against a directory of test tables and comparing the results."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seriesmill.sources.tables import SCHEMAS

Job = Callable[..., DataFrame]


class JobRunner:
    """Run Spark jobs concurrently against a directory of tables, caching results so each job runs only once."""

    def __init__(
        self, spark: SparkSession, tables: Path, outputs: Path, pool: ThreadPoolExecutor
    ) -> None:
        self.spark = spark
        self.tables = str(tables)
        self._outputs = outputs
        self._pool = pool
        self._results: dict[Job, Future] = {}
        self._duck = duckdb.connect()
        for name in SCHEMAS:
            self._duck.read_parquet(f"{tables}/{name}.parquet").create_view(name)

    def output(self, job: Job) -> Path:
        """Return the job's output directory."""
        return self._outputs / job.__name__

    def start(self, jobs: Iterable[Job]) -> None:
        """Run jobs in the background, skipping any already submitted."""

        def run_job(job: Job) -> pa.Table:
            kwargs = (
                {"output": str(self.output(job))}
                if "output" in inspect.signature(job).parameters
                else {}
            )
            return job(self.spark, self.tables, **kwargs).toArrow()

        for job in jobs:
            if job not in self._results:
                self._results[job] = self._pool.submit(run_job, job)

    def result(self, job: Job) -> pa.Table:
        """Return the job's result as an Arrow table, running the job if needed."""
        self.start([job])
        return self._results[job].result()

    def frame(self, job: Job, *sort_cols: str) -> pd.DataFrame:
        """Return the job's result as a pandas DataFrame sorted by the given columns."""
        return (
            self.result(job).to_pandas().sort_values(list(sort_cols), ignore_index=True)
        )

    def written(self, job: Job, table_name: str) -> pa.Table:
        """Read a Parquet table written by the job, running the job if needed."""
        self.result(job)
        return pq.read_table(self.output(job) / table_name)

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query against the input tables and return an Arrow table."""
        return self._duck.sql(query).to_arrow_table()

    def deliver(self, query: str, path: Path) -> None:
        """Write a query result as a Parquet file in a streaming source directory."""
        path.parent.mkdir(exist_ok=True)
        pq.write_table(self.sql(query), path)

    def unpack(self, table: str, output_dir: Path) -> str:
        """Extract a table of (file name, content) rows into a directory and return its path."""
        for name, content in zip(*self.sql(f"from {table}").to_pydict().values()):
            (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return str(output_dir)


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within the tolerance."""
    if isinstance(expected, pd.DataFrame):
        assert set(expected.columns) >= set(actual.column_names)
        expected = pa.Table.from_pandas(
            expected[actual.column_names], actual.schema, preserve_index=False
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names, _sorted(actual).columns, _sorted(expected).columns
    ):
        left, right = left.combine_chunks(), right.combine_chunks()
        while pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        left, right = (
            column.drop_null().to_numpy(zero_copy_only=False)
            for column in (left, right)
        )
        if left.dtype.kind == "f":
            rtol = max(tolerance, float(np.finfo(left.dtype).eps))
            np.testing.assert_allclose(
                left, right, rtol=rtol, atol=tolerance, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def column_values(df: DataFrame, column: str, sort_col: str = "pos") -> list:
    """Collect a column's values into a list, ordered by `sort_col`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[sort_col])]
