"""Contrastive losses over a table with two embeddings, ``view_a`` and ``view_b``, per series and ``pos``.

A vector's loss is the log-sum-exp of its dot products with every other vector in its contrast set, minus its dot
product with its positive (the other view). A low loss means the two views agree and differ from all other vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.kernels import iter_group_indices, to_vector
from seriesmill.operators.pooling import pool_pyramid
from seriesmill.operators.timeline import Timeline
from seriesmill.runtime import block_rows, materialize, repartition_by_size

_VIEW_PAIR_EXPR = "array(view_a, view_b)"


def _contrastive_losses(
    pairs: np.ndarray, others: np.ndarray | None = None
) -> np.ndarray:
    """Compute the loss of each vector in ``pairs`` (..., items, 2, width) against its own set, or only ``others``."""

    def flatten_pairs(array: np.ndarray) -> np.ndarray:
        return array.reshape(*array.shape[:-3], -1, array.shape[-1])

    logits = flatten_pairs(pairs) @ flatten_pairs(
        pairs if others is None else others
    ).swapaxes(-1, -2)
    if others is None:
        index = np.arange(logits.shape[-1])
        positive_logits = logits[..., index, index ^ 1]
        logits[..., index, index] = -np.inf
    else:
        positive_logits = np.repeat(
            (pairs[..., 0, :] * pairs[..., 1, :]).sum(-1), 2, axis=-1
        )
    max_logits = logits.max(-1)
    logits -= max_logits[..., None]
    return np.log(np.exp(logits, out=logits).sum(-1)) + (max_logits - positive_logits)


def _as_pairs(cell: pa.ListScalar) -> np.ndarray:
    return to_vector(cell.values).reshape(len(cell), 2, -1)


def instance_contrastive_loss(views: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Return ``n_series`` and the mean ``loss`` per training batch, contrasting its vectors at each position."""

    @F.arrow_udf("double")
    def compute_mean_loss(pair_sets: pa.Array) -> pa.Array:
        means = np.empty(len(pair_sets))
        for size, indices in iter_group_indices(pc.list_value_length(pair_sets)):
            means[indices] = _contrastive_losses(
                to_vector(pair_sets.take(indices)).reshape(len(indices), size, 2, -1)
            ).mean(-1)
        return pa.array(means)

    pair_sets = (
        repartition_by_size(views, *batch_keys, "pos")
        .groupBy(*batch_keys, "pos")
        .agg(F.expr(f"collect_list({_VIEW_PAIR_EXPR}) as pairs"))
    )
    losses = pair_sets.select(
        *batch_keys,
        F.size("pairs").alias("n_series"),
        compute_mean_loss("pairs").alias("loss"),
    )
    return losses.groupBy(*batch_keys).agg(
        F.max("n_series").alias("n_series"), F.avg("loss").alias("loss")
    )


def _join_other_tiles(tiles: DataFrame, series_keys: list[str]) -> DataFrame:
    """Self-join each tile's ``pairs`` to those of every other tile in its series, returned as ``others``."""
    last_tiles = (
        tiles.groupBy(*series_keys)
        .agg(F.max("tile").alias("last_tile"))
        .filter("last_tile > 0")
    )
    tile_pairs = tiles.select(*series_keys, "tile").join(last_tiles, series_keys)
    tile_pairs = tile_pairs.withColumn(
        "other", F.expr("explode(sequence(0, last_tile))")
    ).filter("other != tile")
    left_tiles = repartition_by_size(tile_pairs, *series_keys, "tile", "other").join(
        tiles, [*series_keys, "tile"], "left"
    )
    right_tiles = tiles.withColumnsRenamed({"tile": "other", "pairs": "others"})
    return left_tiles.join(right_tiles, [*series_keys, "other"], "left").select(
        *series_keys, "tile", "pairs", "others"
    )


def temporal_contrastive_loss(views: DataFrame, timeline: Timeline) -> DataFrame:
    """Return ``n_pairs`` and the mean ``loss`` per series, contrasting all vectors within the series.

    The loss needs every pairwise dot product in a series. These are computed as a tiled matrix product: each tile is
    processed as one row and emits only a partial sum per vector, so a long series is distributed across many tasks.
    """

    @F.arrow_udf("array<double>")
    def compute_partial_losses(row_tiles: pa.Array, column_tiles: pa.Array) -> pa.Array:
        others = (_as_pairs(cell) if cell.is_valid else None for cell in column_tiles)
        return pa.array(
            list(map(_contrastive_losses, map(_as_pairs, row_tiles), others)),
            pa.list_(pa.float64()),
        )

    series_keys = list(timeline.keys)
    tile_size = max(block_rows(views.sparkSession) // 4, 1)
    tiled_views = repartition_by_size(
        views.withColumn("tile", F.expr(f"pos div {tile_size}")), *series_keys, "tile"
    )
    tiles = tiled_views.groupBy(*series_keys, "tile").agg(
        F.expr(f"collect_list({_VIEW_PAIR_EXPR}) as pairs")
    )
    null_pairs = F.lit(None).cast(tiles.schema["pairs"].dataType)
    if timeline.longest > tile_size:
        tiles = materialize(tiles)
        tile_pairs = tiles.withColumn("others", null_pairs).unionByName(
            _join_other_tiles(tiles, series_keys)
        )
    else:
        tile_pairs = tiles.withColumn("others", null_pairs)
    partial_losses = tile_pairs.select(
        *series_keys, "tile", compute_partial_losses("pairs", "others").alias("losses")
    )
    partials_by_tile = partial_losses.groupBy(*series_keys, "tile").agg(
        F.collect_list("losses").alias("parts")
    )
    logsumexp_expr = """aggregate(slice(parts, 2, size(parts)), parts[0],
        (total, part) -> zip_with(total, part, (a, b) -> greatest(a, b) + log1p(exp(-abs(a - b)))))"""
    losses = partials_by_tile.select(
        *series_keys, F.explode(F.expr(logsumexp_expr)).alias("loss")
    )
    return losses.groupBy(*series_keys).agg(
        F.expr("int(count(*) div 2) as n_pairs"), F.avg("loss").alias("loss")
    )


def hierarchical_contrastive_loss(
    views: DataFrame,
    timeline: Timeline,
    batch_keys: Sequence[str],
    length: str,
    width: int,
    instance_weight: float = 0.5,
    temporal_unit: int = 0,
) -> DataFrame:
    """Compute the encoder's training objective for each batch of equal-length series.

    The weighted instance and temporal losses are averaged over all pooling levels, each of which halves the time axis.
    The temporal loss applies from level ``temporal_unit`` onwards.
    """
    levels = materialize(
        pool_pyramid(
            views, [*batch_keys, *timeline.keys], ["view_a", "view_b"], width, length
        )
    )
    level_keys = [*batch_keys, "level"]
    series_losses = temporal_contrastive_loss(
        levels, timeline.by(*level_keys, *timeline.keys)
    )
    temporal_losses = series_losses.groupBy(*level_keys).agg(
        F.avg("loss").alias("temporal")
    )
    level_losses = instance_contrastive_loss(levels, level_keys).join(
        temporal_losses, level_keys
    )
    loss = f"{instance_weight} * loss + if(level >= {temporal_unit}, {1 - instance_weight} * temporal, 0)"
    return level_losses.groupBy(*batch_keys).agg(
        F.expr("max(n_series) as n_series"),
        F.expr("int(count(*)) as n_levels"),
        F.expr(f"avg({loss}) as loss"),
    )
