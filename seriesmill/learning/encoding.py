"""Encoder inference over DataFrames.

Long series are split into blocks that overlap by the encoder's receptive field radius, so no series has to fit in a
single task and block boundaries do not affect the embeddings. Step DataFrames must contain the series keys, ``pos``,
and an input column holding a number or an array of channels.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.kernels import (
    iter_group_indices,
    extend_schema,
    to_lists,
    to_matrix,
    to_vector,
    with_columns,
)
from seriesmill.learning.network import Encoder, EncoderShape
from seriesmill.operators.timeline import map_blocks
from seriesmill.runtime import block_rows, ensure_min_parallelism

CONTEXT_PADDING = 200

_STEPS_PER_CALL = 4096


def _map_steps(
    steps: DataFrame,
    keys: Sequence[str],
    column: str,
    compute: Callable[[np.ndarray, slice], np.ndarray],
    output_ddl: str,
    lookback: int,
    lookahead: int,
    stride: int = 1,
) -> DataFrame:
    """Replace ``column`` with the field in ``output_ddl`` by applying ``compute`` to each block's input matrix."""
    base_cols = [name for name in steps.columns if name != column]
    schema = extend_schema(steps, base_cols, output_ddl)
    output_col = schema.names[-1]

    def process_block(block: pa.Table, target: slice) -> pa.Table:
        return with_columns(
            block.select(base_cols)[target],
            **{output_col: to_lists(compute(to_matrix(block[column]), target))},
        )

    block_size = (
        -(-max(block_rows(steps.sparkSession), lookback + lookahead) // stride) * stride
    )
    return map_blocks(
        steps, keys, process_block, schema, lookback, lookahead, block_size
    )


def _forward_with_context(
    encoder: Encoder, inputs: np.ndarray, target: slice, lookback: int, lookahead: int
) -> list:
    """Trace a forward pass over the ``target`` steps with exactly the given context, NaN-padded beyond the series."""
    start = target.start - lookback
    stop = target.stop + lookahead
    trace = []
    pad_width = ((max(-start, 0), max(stop - len(inputs), 0)), (0, 0))
    encoder.forward(
        np.pad(inputs[max(start, 0) : stop], pad_width, constant_values=np.nan)[None],
        trace,
    )
    return trace


def encode_series(
    steps: DataFrame, encoder: Encoder, keys: Sequence[str], column: str
) -> DataFrame:
    """Replace ``column`` with ``emb``, a per-step embedding computed from bidirectional context."""
    receptive_radius = encoder.shape.reach

    def compute_embeddings(inputs: np.ndarray, target: slice) -> np.ndarray:
        return encoder.forward(inputs[None])[0, target]

    return _map_steps(
        steps,
        keys,
        column,
        compute_embeddings,
        "emb array<double>",
        receptive_radius,
        receptive_radius,
    )


def encode_sliding(
    steps: DataFrame,
    encoder: Encoder,
    keys: Sequence[str],
    column: str,
    stride: int = 1,
    padding: int = CONTEXT_PADDING,
    causal: bool = True,
) -> DataFrame:
    """Replace ``column`` with ``emb``, encoding ``stride`` steps per sliding context window.

    Each window includes ``padding`` preceding steps and, unless causal, as many following steps. Positions outside the
    series are padded, which is not equivalent to a shorter window. By default, embeddings never use future steps.
    """
    lookback = min(padding, encoder.shape.reach)
    lookahead = 0 if causal else lookback

    def compute_embeddings(inputs: np.ndarray, target: slice) -> np.ndarray:
        num_steps = target.stop - target.start
        trace = _forward_with_context(
            encoder, inputs, target, lookback, lookahead + -num_steps % stride
        )
        embeddings = encoder.over_contexts(
            trace,
            lookback + stride + lookahead,
            stride,
            range(lookback, lookback + stride),
        )
        return embeddings.reshape(-1, encoder.shape.outputs)[:num_steps]

    return _map_steps(
        steps,
        keys,
        column,
        compute_embeddings,
        "emb array<double>",
        lookback,
        lookahead,
        stride,
    )


def last_step_distances(
    encoder: Encoder, inputs: np.ndarray, target: slice, padding: int = CONTEXT_PADDING
) -> np.ndarray:
    """Compute the L1 distance between each ``target`` step's causal embeddings with and without that step masked."""
    lookback = min(padding, encoder.shape.reach)
    trace = _forward_with_context(encoder, inputs, target, lookback, 0)
    unmasked, masked = (
        encoder.over_contexts(trace, lookback + 1, 1, [lookback], mask_last)
        for mask_last in (False, True)
    )
    return np.where(
        np.isnan(inputs[target]).any(1), 0, np.abs(unmasked - masked).sum((1, 2))
    )


def masked_distances(
    steps: DataFrame,
    encoder: Encoder,
    keys: Sequence[str],
    column: str,
    padding: int = CONTEXT_PADDING,
) -> DataFrame:
    """Replace ``column`` with the anomaly score ``distance``: how much masking a step changes its causal embedding."""

    def compute_distances(inputs: np.ndarray, target: slice) -> np.ndarray:
        return last_step_distances(encoder, inputs, target, padding)

    return _map_steps(
        steps,
        keys,
        column,
        compute_distances,
        "distance double",
        min(padding, encoder.shape.reach),
        0,
    )


def _compute_case_embeddings(
    encoder_keys: pa.Array, readings: pa.Array, encoders: Mapping[object, Encoder]
) -> pa.Array:
    embeddings = [None] * len(encoder_keys)
    for key, key_idx in iter_group_indices(encoder_keys):
        for length, length_idx in iter_group_indices(
            pc.list_value_length(readings).take(key_idx)
        ):
            batch_size = max(_STEPS_PER_CALL // length, 1)
            for rows in (
                key_idx[length_idx[i : i + batch_size]]
                for i in range(0, len(length_idx), batch_size)
            ):
                batch = to_vector(readings.take(rows)).reshape(len(rows), length, -1)
                for row, embedding in zip(rows, encoders[key].forward(batch).max(1)):
                    embeddings[row] = embedding
    return pa.array(embeddings, pa.list_(pa.float64()))


def embed_cases(
    cases: DataFrame, encoders: Mapping[object, Encoder], encoder_key: Column
) -> DataFrame:
    """Replace ``readings`` with ``emb``, max-pooled over all steps, selecting each case's encoder by ``encoder_key``.

    Only cases of equal length are batched together, so identical readings produce bitwise-identical embeddings.
    """

    @F.arrow_udf("array<double>")
    def embed(encoder_keys: pa.Array, readings: pa.Array) -> pa.Array:
        return _compute_case_embeddings(encoder_keys, readings, encoders)

    return (
        ensure_min_parallelism(cases, "case_id")
        .withColumn("emb", embed(encoder_key, "readings"))
        .drop("readings")
    )


def unpack_encoder(row: pa.RecordBatch | pa.Table) -> Encoder:
    """Deserialise an encoder from a row's ``shape`` and binary ``values`` columns."""
    return Encoder(
        EncoderShape(*row["shape"][0].as_py()), np.frombuffer(row["values"][0].as_py())
    )


def embed_datasets(cases: DataFrame, encoders: DataFrame) -> DataFrame:
    """Embed cases as in ``embed_cases``, using a DataFrame with one serialised encoder per ``dataset``.

    Each dataset must fit in a single task. Datasets without an encoder are dropped.
    """
    base_cols = [name for name in cases.columns if name != "readings"]

    def embed(case_table: pa.Table, encoder_table: pa.Table) -> pa.Table:
        if not len(case_table) or not len(encoder_table):
            return pa.table({})
        encoder_map = {
            encoder_table["dataset"][0].as_py(): unpack_encoder(encoder_table)
        }
        return with_columns(
            case_table.select(base_cols),
            emb=_compute_case_embeddings(
                case_table["dataset"], case_table["readings"], encoder_map
            ),
        )

    cogrouped = cases.groupBy("dataset").cogroup(encoders.groupBy("dataset"))
    return cogrouped.applyInArrow(
        embed, extend_schema(cases, base_cols, "emb array<double>")
    )
