"""Encode cases and pool their embeddings in a single pass.

Max pooling is applied per dimension within each timestep's context window, so causal embeddings stay causal.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from seriesmill.kernels import (
    repeat_key,
    extend_schema,
    iter_single_rows,
    to_lists,
    to_vector,
    with_columns,
)
from seriesmill.learning.network import Encoder
from seriesmill.runtime import ensure_min_parallelism

POOLINGS = ("step", "window", "multiscale", "series")
WHOLE_SERIES = -1

_STEPS_PER_CALL = 4096


class Sliding(NamedTuple):
    """Context windows of ``stride`` timesteps, with ``padding`` more before and, unless ``causal``, after."""

    padding: int
    stride: int = 1
    causal: bool = True


def _encode_contexts(
    encoder: Encoder, case: np.ndarray, sliding: Sliding | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (contexts, positions, dimensions) outputs with the non-padding positions of a context."""
    padding, stride, causal = sliding or Sliding(0, len(case))
    right_padding = 0 if causal else padding
    padded = np.pad(
        case,
        ((padding, right_padding + -len(case) % stride), (0, 0)),
        constant_values=np.nan,
    )
    contexts = sliding_window_view(padded, padding + stride + right_padding, axis=0)[
        ::stride
    ].swapaxes(1, 2)
    batch_size = max(_STEPS_PER_CALL // contexts.shape[1], 1)
    for start in range(0, len(contexts), batch_size):
        yield encoder.forward(contexts[start : start + batch_size]), np.arange(
            padding, padding + stride
        )


def _pool(
    outputs: np.ndarray, target_positions: np.ndarray, pooling: str, window: int
) -> np.ndarray:
    if pooling == "multiscale":
        scales = [outputs[:, target_positions, :0]]
        radius = 1
        positions = np.arange(outputs.shape[1])
        while radius + 1 < len(positions):
            shift = max(radius // 2, 1)
            outputs = reduce(
                np.maximum,
                (
                    outputs.take(positions + delta, 1, mode="clip")
                    for delta in (-shift, shift)
                ),
                outputs,
            )
            scales.append(outputs[:, target_positions])
            radius *= 2
        return np.concatenate(scales, axis=2)
    offsets = range(-(window // 2), (window + 1) // 2) if pooling == "window" else [0]
    return reduce(
        np.maximum,
        (outputs.take(target_positions + offset, 1, mode="clip") for offset in offsets),
    )


def _iter_pooled_vectors(
    encoder: Encoder,
    case: np.ndarray,
    sliding: Sliding | None,
    poolings: Sequence[str],
    window: int,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (pooling, positions, embeddings) batches for one case."""
    offset = 0
    running_max = np.full(encoder.shape.outputs, -np.inf)
    for outputs, target_positions in _encode_contexts(encoder, case, sliding):
        steps = np.arange(
            offset, min(offset + len(outputs) * len(target_positions), len(case))
        )
        for pooling in poolings:
            vectors = np.concatenate(_pool(outputs, target_positions, pooling, window))[
                : len(steps)
            ]
            if pooling == "series":
                running_max = np.maximum(running_max, vectors.max(0))
            else:
                yield pooling, steps, vectors
        offset += len(steps)
    if "series" in poolings:
        yield "series", np.array([WHOLE_SERIES]), running_max[None]


def encode_and_pool(
    cases: DataFrame,
    encoder: Encoder,
    modes: Mapping[str, Sliding | None],
    poolings: Sequence[str],
    window: int = 6,
) -> DataFrame:
    """Replace each case's ``readings`` with rows of ``mode``, ``pooling``, ``pos`` and ``emb``.

    Each mode maps to a sliding window, or to None to encode the whole case as one context. "step" applies no pooling.
    "window" max-pools over ``window`` timesteps, with the extra one in the past for even sizes. "multiscale" max-pools
    at radii 1, 2, 4, ... while they fit the context. "series" max-pools the outputs of all non-padding timesteps and
    emits the result at position ``WHOLE_SERIES``. All poolings of a mode share one pass through the encoder.
    """
    if not set(poolings) <= set(POOLINGS):
        raise ValueError(
            f"Unknown pooling among {list(poolings)}: choose from {POOLINGS}."
        )
    cases, keys = cases.filter("size(readings) > 0"), [
        name for name in cases.columns if name != "readings"
    ]
    if not cases.filter(f"size(get(readings, 0)) != {encoder.shape.inputs}").isEmpty():
        raise ValueError(
            f"The encoder reads {encoder.shape.inputs} channels but the data has another number."
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(batches):
            case = to_vector(row["readings"]).reshape(-1, encoder.shape.inputs)
            for mode, sliding in modes.items():
                for pooling, steps, vectors in _iter_pooled_vectors(
                    encoder, case, sliding, poolings, window
                ):
                    key_row = with_columns(
                        pa.table(row).select(keys), mode=[mode], pooling=[pooling]
                    )
                    repeated = repeat_key(key_row, key_row.column_names, len(steps))
                    yield from with_columns(
                        repeated, pos=steps.astype(np.int32), emb=to_lists(vectors)
                    ).to_batches()

    schema = extend_schema(
        cases, keys, "mode string, pooling string, pos int, emb array<double>"
    )
    return ensure_min_parallelism(cases, *keys).mapInArrow(encode_partition, schema)
