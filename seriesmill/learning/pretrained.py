"""Pretrained recurrent model for zero-shot forecasting.

The inputs are first differences scaled by their mean absolute value, so the model transfers to series at any level.
A gated hidden state summarises past differences and predicts the mean and standard deviation of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.kernels import to_lists, to_vector

MIN_VALUES = 2


@dataclass(frozen=True)
class RecurrentForecaster:
    """Forecaster over a series' full history. ``layers`` holds the gate, update and head kernels and biases."""

    layers: Mapping[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, weights: DataFrame) -> RecurrentForecaster:
        """Load the model from a table with a ``bias`` and a ``kernel`` for each ``layer`` and ``out_ch``."""
        layers = {}
        rows = sorted(weights.select("layer", "out_ch", "kernel", "bias").collect())
        for name, layer_rows in groupby(rows, lambda row: row.layer):
            *_, kernels, biases = zip(*layer_rows)
            layers[name] = np.transpose(kernels), np.array(biases)
        shapes = {name: kernel.shape for name, (kernel, _) in layers.items()}
        width = shapes.get("head", (0,))[0]
        if shapes != {
            "gate": (width + 2, width),
            "update": (width + 2, width),
            "head": (width, 2),
        }:
            raise ValueError(f"Layers of the shapes {shapes} do not make a forecaster.")
        return cls(layers)

    def _apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        kernel, bias = self.layers[name]
        return inputs @ kernel + bias

    def _advance(self, states: np.ndarray, diffs: np.ndarray) -> np.ndarray:
        inputs = np.column_stack([diffs, np.abs(diffs), states])
        gate = 0.5 + 0.5 * np.tanh(self._apply("gate", inputs) / 2)
        return states + gate * (np.tanh(self._apply("update", inputs)) - states)

    def read(self, history: np.ndarray) -> tuple[float, float, np.ndarray]:
        """Return the last value, mean absolute difference and final hidden state of a history, skipping NaNs."""
        values = history[~np.isnan(history)]
        if len(values) < MIN_VALUES:
            return np.nan, 0.0, np.zeros(len(self.layers["gate"][1]))
        scale = np.abs(np.diff(values)).mean()
        state = np.zeros((1, len(self.layers["gate"][1])))
        for diff in np.diff(values)[:, None] / (scale or 1):
            state = self._advance(state, diff)
        return values[-1], scale, state[0]

    def embed(self, histories: DataFrame) -> DataFrame:
        """Add an ``emb`` column with the final hidden state of each row's ``history``."""

        @F.arrow_udf("array<double>")
        def encode_histories(batch: pa.Array) -> pa.Array:
            return to_lists(
                np.array([self.read(to_vector(history.values))[2] for history in batch])
            )

        return histories.withColumn("emb", encode_histories("history"))

    def __call__(
        self,
        history: np.ndarray,
        horizon: int,
        n_samples: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        last_value, scale, state = self.read(history)
        states = np.tile(state, (n_samples, 1))
        diffs = rng.standard_normal((horizon, n_samples))
        for diff in diffs:
            mean, raw_std = self._apply("head", states).T
            diff[:] = mean + np.logaddexp(0, raw_std) * diff
            states = self._advance(states, diff)
        return last_value + scale * diffs.T.cumsum(1)
