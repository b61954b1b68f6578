"""Max pooling of per-step embeddings over time. Positions outside a series are ignored rather than zero-padded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from seriesmill.functions.arrays import vector_max
from seriesmill.kernels import extend_schema, to_lists, to_matrix, with_columns
from seriesmill.operators.timeline import Timeline, map_blocks
from seriesmill.runtime import block_rows, materialize


def pool_window(
    df: DataFrame, timeline: Timeline, column: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Max-pool over centred windows, returning one row with ``pooled`` per step and window size ``k``.

    Even-sized windows include one more preceding step than following steps.
    """
    preceding = max(window_sizes) // 2
    following = (max(window_sizes) - 1) // 2
    offset_cols = {
        offset: f"_at_{offset + preceding}"
        for offset in range(-preceding, following + 1)
    }

    def add_offset_columns(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {
                name: F.lead(column, offset).over(window)
                for offset, name in offset_cols.items()
            }
        )

    def build_pool_sql(k: int) -> str:
        neighbours = ", ".join(
            f"{offset_cols[offset]}[i]" for offset in range(-(k // 2), (k - 1) // 2 + 1)
        )
        return f"{k}, transform(`{column}`, (own, i) -> greatest(own, {neighbours}))"

    stack_expr = F.expr(
        f"stack({len(window_sizes)}, {', '.join(map(build_pool_sql, window_sizes))})"
    ).alias("k", "pooled")
    return timeline.sliding(df, add_offset_columns, preceding, following).select(
        *df.columns, stack_expr
    )


def pool_series(
    df: DataFrame, keys: Sequence[str], column: str, embedding_dim: int
) -> DataFrame:
    """Apply global max pooling, returning one row per series with ``n_steps`` and ``pooled``."""
    return df.groupBy(*keys).agg(
        F.expr("int(count(*)) as n_steps"),
        vector_max(column, embedding_dim).alias("pooled"),
    )


def pool_pyramid(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    embedding_dim: int,
    length_col: str,
) -> DataFrame:
    """Build a max-pooling pyramid for each series, from full resolution at ``level`` 0 down to a single step.

    Each level pools non-overlapping pairs of steps and drops a trailing unpaired step. All levels are computed in
    one aggregation.
    """
    levels_df = df.withColumn(
        "level", F.expr(f"explode(sequence(0, length(bin(`{length_col}`)) - 1))")
    )
    bucketed_df = levels_df.withColumn("pos", F.expr("shiftright(pos, level)")).filter(
        f"pos < shiftright(`{length_col}`, level)"
    )
    return bucketed_df.groupBy(*keys, "level", "pos").agg(
        *(vector_max(name, embedding_dim).alias(name) for name in columns)
    )


def pool_multiscale(
    df: DataFrame, timeline: Timeline, column: str, embedding_dim: int
) -> DataFrame:
    """Replace ``column`` with ``pooled``, the concatenation of ``n_scales`` centred max pools of radius 1, 2, 4, ...

    Radii are included while ``radius + 1`` is less than the series length. Radii up to a quarter of the block size
    are computed within overlapping blocks. Each larger radius is derived from the previous one with a single shuffle.
    """
    numbered_df = timeline.number(df, "_length")
    n_local_scales = max(block_rows(df.sparkSession) // 4, 1).bit_length()
    overlap = 1 << (n_local_scales - 1)
    passthrough_cols = [name for name in numbered_df.columns if name != column]

    def pool_block(block: pa.Table, output_slice: slice) -> pa.Table:
        current = to_matrix(block[column]).astype(np.float32)
        indices = np.arange(len(current))
        scales = [current[output_slice, :0]]
        for scale in range(
            min(max(block["_length"][0].as_py() - 2, 0).bit_length(), n_local_scales)
        ):
            shift = max((1 << scale) // 2, 1)
            preceding, following = (
                current.take(indices + offset, axis=0, mode="clip")
                for offset in (-shift, shift)
            )
            current = np.maximum(current, np.maximum(preceding, following))
            scales.append(current[output_slice])
        return with_columns(
            block.select(passthrough_cols)[output_slice],
            pooled=to_lists(np.hstack(scales)),
        )

    pooled_df = map_blocks(
        numbered_df,
        timeline.keys,
        pool_block,
        extend_schema(numbered_df, passthrough_cols, "pooled array<float>"),
        overlap,
        overlap,
    )
    if 2 * overlap + 1 < timeline.longest:
        pooled_df = _append_wide_scales(
            materialize(pooled_df), timeline, overlap, embedding_dim
        )
    return pooled_df.withColumn(
        "n_scales", F.expr(f"int(size(pooled) div {embedding_dim})")
    ).drop("_length")


def _append_wide_scales(
    pooled_df: DataFrame, timeline: Timeline, radius: int, embedding_dim: int
) -> DataFrame:
    """Append the remaining scales to ``pooled`` by repeatedly doubling ``radius``.

    The radius-2r pool at ``pos`` is the maximum of the radius-r pools at ``pos - r``, ``pos`` and ``pos + r``.
    """
    step_keys = [*timeline.keys, "pos"]
    current_df = pooled_df.select(
        *step_keys,
        "_length",
        F.expr(f"slice(pooled, -{embedding_dim}, {embedding_dim}) as vector"),
    )
    scale_dfs = []
    while 2 * radius + 1 < timeline.longest:
        target_positions = F.expr(
            f"explode(array(pos - {radius}, pos, pos + {radius}))"
        )
        radius *= 2
        exploded_df = (
            current_df.filter(f"{radius + 1} < _length")
            .withColumn("pos", target_positions)
            .filter("pos >= 0 and pos < _length")
        )
        current_df = materialize(
            exploded_df.groupBy(*step_keys, "_length").agg(
                vector_max("vector", embedding_dim).alias("vector")
            )
        )
        scale_dfs.append(current_df.withColumn("radius", F.lit(radius)))
    concatenated_scales = F.expr(
        "flatten(sort_array(collect_list(struct(radius, vector))).vector) as wide"
    )
    wide_scales_df = (
        reduce(DataFrame.unionByName, scale_dfs)
        .groupBy(*step_keys)
        .agg(concatenated_scales)
    )
    all_scales = F.expr("coalesce(concat(pooled, wide), pooled)")
    return (
        pooled_df.join(wide_scales_df, step_keys, "left")
        .withColumn("pooled", all_scales)
        .drop("wide")
    )
