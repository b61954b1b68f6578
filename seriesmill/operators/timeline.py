"""Skew-aware window operations on series of any length.

A window partitioned by series processes each series in a single task, which fails when one series is a large share of
the table. :class:`Timeline` therefore measures the longest series first. Series that fit in a task use plain windows
that share a single shuffle. Longer series are split into blocks that exchange only partial aggregates or a few
overlapping rows. Both paths return the same rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.functions.times import to_seconds
from seriesmill.runtime import (
    join_summary,
    block_rows,
    materialize,
    max_series_rows,
    repartition_by_size,
    estimate_partition_count,
)

BLOCK = "_block"
_ROW_ID_BITS = 33
# Maximum number of long series to handle separately. Above this, long series are common, so all are split into blocks.
_MAX_ISOLATED_SERIES = 256


class RunningAggregate(NamedTuple):
    """A running aggregate and the function that combines its partial results from adjacent row ranges.

    ``ordered`` is true if the aggregate selects the latest value.
    """

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    ordered: bool = False


SUM = RunningAggregate(F.sum, operator.add)
PRODUCT = RunningAggregate(F.product, operator.mul)
LAST = RunningAggregate(
    partial(F.last, ignorenulls=True), lambda earlier, later: later, ordered=True
)


def _route_by_series_length(
    method: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Route only long series through an operator's blockwise path.

    The filters let Spark connect each path directly to the same path of the next operator.
    """

    @wraps(method)
    def wrapper(
        timeline: Timeline, df: DataFrame, *args: object, **kwargs: object
    ) -> DataFrame:
        if timeline.is_long is None:
            return method(timeline, df, *args, **kwargs)
        blockwise = replace(timeline, is_long=None)
        short = method(
            replace(blockwise, in_blocks=False),
            df.filter(f"not {timeline.is_long}"),
            *args,
            **kwargs,
        )
        return short.unionByName(
            method(blockwise, df.filter(timeline.is_long), *args, **kwargs).filter(
                timeline.is_long
            )
        )

    return wrapper


@dataclass(frozen=True)
class Timeline:
    """The key columns, ordering columns and maximum length of the series in a table.

    Keys must not be null and ``order`` must be unique within a series. A ``pos`` column, if present, must number
    each series' rows without gaps. ``is_long``, if set, is an SQL predicate matching the series to split into blocks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int
    in_blocks: bool
    is_long: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *order: str, step: int | None = None
    ) -> Timeline:
        """Build a timeline from the series lengths in ``df``. It is also valid for tables with fewer rows per series.

        If ``step`` is set, lengths are estimated for the data after resampling to that interval in seconds.
        """
        row_count = F.count("*")
        if step:
            span = to_seconds(F.max(order[0])) - to_seconds(F.min(order[0]))
            row_count = F.least(row_count, F.floor(span / step) + 2)
        hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        sizes = (
            df.groupBy(*keys)
            .agg(row_count.alias("_rows"))
            .selectExpr("_rows", hash_expr)
        )
        top = sizes.orderBy(F.desc("_rows")).take(_MAX_ISOLATED_SERIES + 1)
        timeline = cls.at_most(df.sparkSession, top[0][0] if top else 0, keys, *order)
        max_rows = max_series_rows(df.sparkSession)
        long_hashes = [f"{key_hash}L" for length, key_hash in top if length > max_rows]
        return (
            replace(timeline, is_long=f"({hash_expr} in ({', '.join(long_hashes)}))")
            if 0 < len(long_hashes) < len(top)
            else timeline
        )

    @classmethod
    def at_most(
        cls, spark: SparkSession, max_length: int, keys: Sequence[str], *order: str
    ) -> Timeline:
        """Build a timeline for series known to have at most ``max_length`` rows."""
        return cls(tuple(keys), order, max_length, max_length > max_series_rows(spark))

    def by(self, *keys: str) -> Timeline:
        """Return a copy with different keys, which must rename or subdivide the existing series."""
        return replace(
            self,
            keys=keys,
            is_long=self.is_long if set(self.keys) <= set(keys) else None,
        )

    @_route_by_series_length
    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicate rows. Short series reuse the shuffle that their windows already require."""
        return (df if self.in_blocks else self._gathered(df)).distinct()

    @_route_by_series_length
    def number(self, df: DataFrame, length: str | None = None) -> DataFrame:
        """Add ``pos``, the 0-based row index within each series, and optionally the series' row count."""
        if not self.in_blocks:
            window = self._window()
            columns = {"pos": F.row_number().over(window).cast("long") - 1}
            if length:
                columns[length] = F.count("*").over(_unbounded_frame(window))
            return self._gathered(df).withColumns(columns)

        rows = self._in_order(df).withColumn(BLOCK, F.shiftright("pos", _ROW_ID_BITS))
        block_stats = rows.groupBy(*self._unit).agg(
            F.count("*").alias("_rows"), F.max("pos").alias("_last")
        )
        block_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        columns = {
            "_shift": F.sum("_rows").over(_cumulative_frame(block_window))
            - 1
            - F.col("_last")
        }
        if length:
            columns[length] = F.sum("_rows").over(_unbounded_frame(block_window))
        offsets = block_stats.withColumns(columns).drop("_rows", "_last")
        return (
            join_summary(rows, offsets, self._unit)
            .withColumn("pos", F.expr("pos + _shift"))
            .drop(BLOCK, "_shift")
        )

    @_route_by_series_length
    def sliding(
        self,
        df: DataFrame,
        add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns with ``add_columns``, which may read up to ``before`` rows back and ``after`` ahead."""
        if not self.in_blocks:
            return add_columns(self._gathered(df), self._window())
        block_size = block_rows(df.sparkSession)
        blocks = assign_overlapping_blocks(
            df if "pos" in df.columns else self.number(df), block_size, before, after
        )
        return (
            add_columns(self._gathered(blocks), self._window())
            .filter(f"{BLOCK} = pos div {block_size}")
            .drop(*_helper_columns(df))
        )

    @_route_by_series_length
    def running(
        self,
        df: DataFrame,
        columns: Mapping[str, tuple[RunningAggregate, Column]],
        backwards: bool = False,
    ) -> DataFrame:
        """Add cumulative aggregates per series, including the current row and ignoring nulls.

        If ``backwards`` is set, accumulate from the end of the series.
        """
        frame = _cumulative_frame(self._window(backwards))
        local_aggs = {
            name: agg.aggregate(value).over(frame)
            for name, (agg, value) in columns.items()
        }
        if not self.in_blocks:
            return self._gathered(df).withColumns(local_aggs)

        def aggregate_block(agg: RunningAggregate, value: Column) -> Column:
            sort_key = F.when(value.isNotNull(), F.expr("-pos" if backwards else "pos"))
            return F.max_by(value, sort_key) if agg.ordered else agg.aggregate(value)

        def combine_with_prefix(name: str, agg: RunningAggregate) -> Column:
            prefix = F.col("_carried")[name]
            return F.coalesce(
                agg.combine(prefix, local_aggs[name]), prefix, local_aggs[name]
            )

        rows = self._stored_blocks(df)
        blocks = rows.groupBy(*self._unit).agg(
            *(aggregate_block(*spec).alias(name) for name, spec in columns.items())
        )
        block_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(BLOCK) if backwards else BLOCK
        )
        preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
        prefixes = F.struct(
            *(
                agg.aggregate(name).over(preceding).alias(name)
                for name, (agg, _) in columns.items()
            )
        )
        joined = self._gathered(rows).join(
            blocks.select(*self._unit, prefixes.alias("_carried")), self._unit, "left"
        )
        results = {
            name: combine_with_prefix(name, agg) for name, (agg, _) in columns.items()
        }
        return joined.withColumns(results).drop("_carried", *_helper_columns(df))

    @_route_by_series_length
    def totals(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add whole-series aggregates to every row. Each expression must be a single aggregate function."""
        if not self.in_blocks:
            frame = _unbounded_frame(self._window())
            return self._gathered(df).withColumns(
                {name: agg.over(frame) for name, agg in columns.items()}
            )

        rows = self._stored_blocks(df)
        agg_exprs = (agg.alias(name) for name, agg in columns.items())
        summary = rows.groupBy(*self.keys).agg(
            F.collect_set(BLOCK).alias(BLOCK), *agg_exprs
        )
        return join_summary(
            rows, summary.withColumn(BLOCK, F.explode(BLOCK)), self._unit
        ).drop(*_helper_columns(df))

    @property
    def _unit(self) -> list[str]:
        return [*self.keys, BLOCK] if self.in_blocks else list(self.keys)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by the window keys. Spark skips the shuffle if the data is already partitioned that way."""
        return repartition_by_size(df, *self._unit)

    def _window(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._unit).orderBy(
            *map(F.desc if backwards else F.asc, self.order)
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Sort and materialize the rows with a provisional ``pos`` that increases but has gaps between partitions."""
        sort_cols = [*self.keys, *self.order]
        sorted_df = df.repartitionByRange(
            estimate_partition_count(df), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        return materialize(sorted_df.withColumn("pos", F.monotonically_increasing_id()))

    def _stored_blocks(self, df: DataFrame) -> DataFrame:
        materialized = materialize(df) if "pos" in df.columns else self._in_order(df)
        return materialized.withColumn(
            BLOCK, F.expr(f"pos div {block_rows(df.sparkSession)}")
        )


def _helper_columns(df: DataFrame) -> list[str]:
    return [BLOCK] if "pos" in df.columns else [BLOCK, "pos"]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def assign_overlapping_blocks(
    df: DataFrame, block_size: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to blocks of ``block_size`` positions, replicating rows that neighbouring blocks need as context."""
    block_ids_expr = f"sequence(greatest(pos - {after}, 0) div {block_size}, (pos + {before}) div {block_size})"
    return df.withColumn(BLOCK, F.explode(F.expr(block_ids_expr)))


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, slice], pa.Table],
    schema: StructType,
    before: int = 0,
    after: int = 0,
    block_size: int | None = None,
) -> DataFrame:
    """Apply an Arrow function to every block of every series.

    ``func`` receives the block and its overlap rows sorted by ``pos``, and a slice that excludes the overlap.
    """
    block_size = block_size or block_rows(df.sparkSession)

    def process_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        block_start = key[-1].as_py() * block_size
        start, stop = np.searchsorted(
            table["pos"].to_numpy(), [block_start, block_start + block_size]
        ).tolist()
        return func(table, slice(start, stop)) if start < stop else pa.table({})

    blocks = repartition_by_size(
        assign_overlapping_blocks(df, block_size, before, after), *keys, BLOCK
    )
    return blocks.groupBy(*keys, BLOCK).applyInArrow(process_block, schema)
