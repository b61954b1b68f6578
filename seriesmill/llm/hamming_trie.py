"""Hamming-distance self-join of 64-bit fingerprints by traversing pairs of binary trie nodes.

Each node pair tracks the bits in which its prefixes differ and is pruned once they exceed the error budget, which
grows with depth. If fingerprints are split into ``max_distance + 1`` blocks, any matching pair has a starting block
from which, in cyclic order, it differs by no bits in the first block, at most one in the first two, and so on (the
pigeonring principle, Qin and Xiao 2018). Using one trie per starting block therefore gives no false negatives.

Spark splits node pairs until each fits in a task, and the tasks finish the traversal locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.ragged import lengths_to_bounds, split_batch
from seriesmill.runtime import materialize, repartition_by_size

FINGERPRINT_BITS = 64
MAX_PAIR_ROWS = 20_000
_BITS_PER_SHUFFLE = 4
_KEYS_PER_WALK = 1 << 17
_MAX_FRONTIER_SIZE = 1 << 14
_NODE_PAIR_KEYS = ["trie", "differing", "path"]


def _block_bits(max_distance: int) -> int:
    return FINGERPRINT_BITS // (max_distance + 1)


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed in the first ``depth`` bits."""
    return min((depth - 1) // _block_bits(max_distance), max_distance)


def _find_close_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of key pairs within ``max_distance`` in the subtrees of the given node pairs.

    A node is a range of the sorted ``keys``. The rows of ``pairs`` are left start, left end, right start, right end
    and prefix distance. Pairs are processed depth-first in chunks to bound memory use.
    """

    @cache
    def cumulative_zero_counts(level: int) -> np.ndarray:
        return lengths_to_bounds(
            (keys >> FINGERPRINT_BITS - 1 - level) & 1 == 0
        ).astype(np.int32)

    stack = [(depth, pairs.astype(np.int32))]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue
        left, left_end, right, right_end, distances = pairs[:, ~is_leaf_pair]
        n_zeros = cumulative_zero_counts(level)
        left_split = left + n_zeros[left_end] - n_zeros[left]
        right_split = right + n_zeros[right_end] - n_zeros[right]
        children = np.hstack(
            [
                np.stack([left, left_split, right, right_split, distances]),
                np.stack([left_split, left_end, right_split, right_end, distances]),
                np.stack([left, left_split, right_split, right_end, distances + 1]),
                np.stack([left_split, left_end, right, right_split, distances + 1])[
                    :, left != right
                ],
            ]
        )
        is_nonempty = (children[0] < children[1]) & (children[2] < children[3])
        children = children[
            :,
            is_nonempty
            & (children[4] <= _max_prefix_distance(level + 1, max_distance)),
        ]
        stack += [
            (level + 1, children[:, i : i + _MAX_FRONTIER_SIZE])
            for i in range(0, children.shape[1], _MAX_FRONTIER_SIZE)
        ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the (left, right) edges in place; ``roots`` maps each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def _build_spanning_edges(
    members: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Traverse small node pairs locally. Each emits fewer edges than it has members, regardless of match count."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in split_batch(
                input_batch,
                pc.list_value_length(input_batch["members"]),
                _KEYS_PER_WALK,
            ):
                keys, nodes = (
                    column.to_numpy() for column in batch["members"].flatten().flatten()
                )
                bounds = lengths_to_bounds(
                    pc.list_value_length(batch["members"]).to_numpy()
                )
                start = bounds[:-1]
                end = bounds[1:]
                distances = batch["errors"].to_numpy()
                left_end = start + batch["n_left"].to_numpy()
                pairs = np.stack(
                    [
                        start,
                        left_end,
                        np.where(distances == 0, start, left_end),
                        end,
                        distances,
                    ]
                )
                roots = np.arange(len(keys))
                for left, right in _find_close_pairs(
                    keys.view(np.uint64), pairs, depth, max_distance
                ):
                    _union_sets(roots, left, right)
                is_non_root = nodes != nodes[roots]
                yield pa.record_batch(
                    {"a": nodes[is_non_root], "b": nodes[roots][is_non_root]}
                )

    pairs = repartition_by_size(members, *_NODE_PAIR_KEYS).groupBy(*_NODE_PAIR_KEYS)
    return pairs.agg(
        F.sort_array(F.collect_list(F.struct("key", "node"))).alias("members"),
        F.count_if(_path(depth) == F.col("path")).alias("n_left"),
        F.bit_count("differing").alias("errors"),
    ).mapInArrow(generate_edges, "a long, b long")


def _path(depth: int) -> Column:
    return F.shiftrightunsigned("key", FINGERPRINT_BITS - depth)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, max_pair_rows: int = MAX_PAIR_ROWS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance``.

    ``nodes`` must contain (node, fingerprint) rows with distinct fingerprints. No task processes a node pair with
    more than ``max_pair_rows`` fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2 or max_pair_rows < 2:
        raise ValueError(
            "The distance must lie between 0 and 31, and a task must hold two fingerprints or more."
        )
    depth = _block_bits(max_distance)
    rotations = (
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -shift % FINGERPRINT_BITS)
        )
        for shift in range(0, depth * (max_distance + 1), depth)
    )
    # One row per fingerprint per node pair. A pair is keyed by its smaller prefix and the XOR of both prefixes.
    zero_mask = F.lit(0).cast("long").alias("differing")
    members = nodes.select(
        "node", zero_mask, F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    xor_mask = F.col("differing")
    size = F.col("size")
    edges = []
    while True:
        members = members.withColumn(
            "path", F.least(_path(depth), _path(depth).bitwiseXOR(xor_mask))
        )
        has_both_nodes = (xor_mask == 0) | (F.min(_path(depth)) != F.max(_path(depth)))
        pairs = members.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("size"), has_both_nodes.alias("both_exist")
        )
        pairs = materialize(
            pairs.filter(F.col("both_exist") & (size > 1)).drop("both_exist")
        )
        edges.append(
            _build_spanning_edges(
                members.join(pairs.filter(size <= max_pair_rows), _NODE_PAIR_KEYS),
                depth,
                max_distance,
            )
        )
        oversized_pairs = pairs.filter(size > max_pair_rows)
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        step = min(_BITS_PER_SHUFFLE, FINGERPRINT_BITS - depth)
        depth += step
        child_masks = F.sequence(
            F.shiftleft(xor_mask, step), F.shiftleft(xor_mask, step) + (1 << step) - 1
        )
        members = materialize(
            members.join(oversized_pairs, _NODE_PAIR_KEYS, "left_semi")
        ).withColumn("differing", F.explode(child_masks))
        members = members.filter(
            F.bit_count(xor_mask) <= _max_prefix_distance(depth, max_distance)
        )
