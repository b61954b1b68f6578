"""Crash-safe Parquet upserts whose cost is proportional to the size of the change."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.operators.filters import keep_latest
from seriesmill.runtime import overwrite_writer
from seriesmill.sources.filesystem import Folder

BAR_KEY = ["ticker", "ts"]
MAX_DELTAS = 16

_MARKER = "_current.json"


def newest_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate by ticker and timestamp, keeping the row from the latest upsert."""
    return keep_latest(rows, BAR_KEY, "version")


class VersionedTable:
    """A single-writer, merge-on-read table keyed by ticker and timestamp, stored in ``version=N`` directories.

    An upsert writes only its own rows, as a delta. Readers combine rows with the same key using ``merge``, which
    receives their ``version`` column. Every ``MAX_DELTAS`` upserts, the deltas are compacted into the affected cells
    (partitions by date and ticker bucket). A version is committed once its marker file exists, listing the current
    deltas and cells, and its files are immutable. ``buckets`` applies only when creating a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = newest_rows,
        buckets: int = 64,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._folder = Folder(spark, path)
        committed = (
            version
            for version in self._versions()
            if self._folder.exists(f"version={version}/{_MARKER}")
        )
        self.version = next(committed, -1)
        self._state = {"buckets": buckets, "cells": {}, "deltas": [], "batch_no": -1}
        if self.version >= 0:
            self._state = json.loads(
                self._folder.read_text(f"version={self.version}/{_MARKER}")
            )
        self._cell = F.concat_ws(
            "_", F.to_date("ts"), F.pmod(F.xxhash64("ticker"), self._state["buckets"])
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Only the deltas and the partitions they affect are shuffled."""
        affected_cells = self._touched_cells()
        unchanged_df = self._scan(self._state["cells"].keys() - affected_cells).drop(
            "version"
        )
        return unchanged_df.union(self._merged(affected_cells))

    def upsert(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Commit ``rows`` as the next version, unless ``batch_no`` is already committed. Keys must be unique."""
        if batch_no is not None and batch_no <= self._state["batch_no"]:
            return
        version = self.version + 1
        batch_no = self._state["batch_no"] if batch_no is None else batch_no
        overwrite_writer(rows.select(self._schema.names)).parquet(
            f"{self._path}/version={version}/delta"
        )
        self._commit(
            version, deltas=[*self._state["deltas"], version], batch_no=batch_no
        )
        if len(self._state["deltas"]) >= MAX_DELTAS:
            self.compact()

    def compact(self) -> None:
        """Merge the deltas into the affected partitions and commit the result as the next version."""
        version = self.version + 1
        merged_df = (
            self._merged(self._touched_cells())
            .withColumn("cell", self._cell)
            .hint("rebalance", "cell")
        )
        overwrite_writer(merged_df).partitionBy("cell").parquet(
            f"{self._path}/version={version}/cells"
        )
        written_cells = self._folder.partitions(f"version={version}/cells", "cell")
        self._commit(
            version,
            deltas=[],
            cells=self._state["cells"] | dict.fromkeys(written_cells, version),
        )

    def superseded(self) -> list[str]:
        """List unreferenced directories that a retention job can delete once their readers have finished."""
        data_dirs = []
        for version in (
            version for version in self._versions() if version < self.version
        ):
            data_dirs += [f"version={version}/delta"] * self._folder.exists(
                f"version={version}/delta"
            )
            cells = self._folder.partitions(f"version={version}/cells", "cell")
            data_dirs += [f"version={version}/cells/cell={cell}" for cell in cells]
        active_paths = self._folders(self._state["cells"], self._state["deltas"])
        return sorted(
            {f"{self._path}/{name}" for name in data_dirs} - set(active_paths)
        )

    def _versions(self) -> list[int]:
        return sorted(map(int, self._folder.partitions(".", "version")), reverse=True)

    def _commit(self, version: int, **changes: object) -> None:
        self._folder.publish(
            f"version={version}/{_MARKER}", json.dumps(self._state | changes)
        )
        self.version, self._state = version, self._state | changes

    def _folders(self, cells: Iterable[str], deltas: Sequence[int]) -> list[str]:
        cell_paths = (
            f"{self._path}/version={self._state['cells'][cell]}/cells/cell={cell}"
            for cell in cells
        )
        return [
            *cell_paths,
            *(f"{self._path}/version={version}/delta" for version in deltas),
        ]

    def _scan(self, cells: Iterable[str], deltas: Sequence[int] = ()) -> DataFrame:
        version = F.substring_index(
            F.substring_index("_metadata.file_path", "version=", -1), "/", 1
        )
        df = self._spark.read.schema(self._schema).parquet(
            *self._folders(cells, deltas)
        )
        return df.withColumn("version", version.cast("long"))

    def _touched_cells(self) -> set[str]:
        """Return the existing partitions affected by deltas. The collect is bounded by dates times buckets."""
        if not (self._state["cells"] and self._state["deltas"]):
            return set()
        delta_cells = (
            self._scan([], self._state["deltas"])
            .select(self._cell)
            .distinct()
            .collect()
        )
        return self._state["cells"].keys() & {cell for (cell,) in delta_cells}

    def _merged(self, affected_cells: set[str]) -> DataFrame:
        df = self._scan(affected_cells, self._state["deltas"])
        return (
            self._merge(df) if affected_cells or len(self._state["deltas"]) > 1 else df
        ).select(self._schema.names)
