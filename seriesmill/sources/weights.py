"""Convert encoders to and from a weights table with one row per layer and output channel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from seriesmill.learning.network import Encoder, EncoderShape

WEIGHTS = pa.schema(
    {
        "dataset": pa.string(),
        "n_inputs": pa.int32(),
        "block_no": pa.int32(),
        "layer": pa.string(),
        "out_ch": pa.int32(),
        "bias": pa.float64(),
        "kernel": pa.list_(pa.list_(pa.float64())),
    }
)


def _build_encoder(n_inputs: int, rows: Sequence[Row]) -> Encoder:
    def count_out_channels(layer: str) -> int:
        return max((row.out_ch + 1 for row in rows if row.layer == layer), default=0)

    shape = EncoderShape(
        n_inputs,
        hidden=count_out_channels("input"),
        depth=max(row.block_no for row in rows),
        outputs=count_out_channels("skip"),
    )
    encoder = Encoder(shape, np.empty(shape.size))
    expected_keys = [
        (*layer_key, out_ch)
        for layer_key, (_, bias) in encoder.layers.items()
        for out_ch in range(len(bias))
    ]
    if sorted((row.block_no, row.layer, row.out_ch) for row in rows) != sorted(
        expected_keys
    ):
        raise ValueError(
            f"The weights for {n_inputs} inputs are not those of exactly one complete encoder."
        )
    for row in rows:
        kernel, bias = encoder.layers[row.block_no, row.layer]
        if np.shape(row.kernel) != kernel.shape[1::-1]:
            raise ValueError(
                f"Layer {row.layer} of block {row.block_no} does not fit an encoder of {n_inputs} inputs."
            )
        kernel[:, :, row.out_ch], bias[row.out_ch] = np.transpose(row.kernel), row.bias
    return encoder


def load_encoders(weights: DataFrame) -> dict[int, Encoder]:
    """Load all encoders from a weights table, keyed by input channel count, which must be unique per encoder."""
    if "dataset" in weights.columns:
        duplicate_keys = (
            weights.select("dataset", "n_inputs")
            .distinct()
            .groupBy("n_inputs")
            .count()
            .filter("count > 1")
        )
        if not duplicate_keys.isEmpty():
            raise ValueError(
                "The table holds the encoders of several data sets; choose one."
            )
    rows = sorted(weights.collect(), key=lambda row: row.n_inputs)
    return {
        n_inputs: _build_encoder(n_inputs, list(group))
        for n_inputs, group in groupby(rows, lambda row: row.n_inputs)
    }


def load_encoder(weights: DataFrame, n_inputs: int) -> Encoder:
    """Load the encoder with ``n_inputs`` input channels from a weights table."""
    encoders = load_encoders(weights.filter(f"n_inputs = {n_inputs}"))
    if not encoders:
        raise ValueError(f"No stored encoder reads {n_inputs} input channels.")
    return encoders[n_inputs]


def encoders_to_arrow(encoders: Mapping[str, Encoder]) -> pa.Table:
    """Convert encoders keyed by ``dataset`` to an Arrow table with the schema that :func:`load_encoders` expects."""
    rows = (
        (
            dataset,
            encoder.shape.inputs,
            block,
            layer,
            out_ch,
            bias[out_ch],
            kernel[:, :, out_ch].T.tolist(),
        )
        for dataset, encoder in encoders.items()
        for (block, layer), (kernel, bias) in encoder.layers.items()
        for out_ch in range(len(bias))
    )
    return pa.Table.from_pylist(
        [dict(zip(WEIGHTS.names, row)) for row in rows], WEIGHTS
    )


def encoders_to_dataframe(
    spark: SparkSession, encoders: Mapping[str, Encoder]
) -> DataFrame:
    """Return the output of :func:`encoders_to_arrow` as a single-partition DataFrame."""
    return spark.createDataFrame(encoders_to_arrow(encoders)).coalesce(1)
