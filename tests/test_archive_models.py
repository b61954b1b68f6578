"""Tests for pooled encoding against a reference that encodes each context separately."""

import numpy as np
import pandas as pd
import pytest

from seriesmill.learning.pooled_encoding import POOLINGS, Sliding, encode_and_pool
from seriesmill.sources.tables import read_table
from seriesmill.sources.weights import load_encoder
from tests.brute_force import ReferenceEncoder
from tests.support import assert_same_rows


def reference_poolings(encoder, values, sliding_window, pool_size):
    """Yield the expected (pooling, pos, emb) rows for one series."""
    padding, stride, causal = sliding_window or (0, len(values), True)
    step_embeddings = []
    for pos in range(len(values)):
        context_start = pos - pos % stride - padding
        positions = range(
            context_start, context_start + padding + stride + padding * (not causal)
        )
        outputs = encoder(
            np.array(
                [[[values[i] if 0 <= i < len(values) else np.nan] for i in positions]]
            )
        )[0]
        offset, radii = pos - context_start, [
            2**power for power in range(20) if 2**power + 1 < len(positions)
        ]
        step_embeddings.append(outputs[offset])
        yield "step", pos, outputs[offset]
        yield "window", pos, outputs[
            max(offset - pool_size // 2, 0) : offset + (pool_size + 1) // 2
        ].max(0)
        yield "multiscale", pos, np.ravel(
            [
                outputs[max(offset - radius, 0) : offset + radius + 1].max(0)
                for radius in radii
            ]
        )
    yield "series", -1, np.max(step_embeddings, axis=0)


def test_pooling_handles_strides_two_sided_contexts_and_short_series(odd):
    encoder = load_encoder(read_table(odd.spark, odd.tables, "encoder_weights"), 1)
    reference_encoder = ReferenceEncoder(
        odd.sql("from encoder_weights where n_inputs = 1").to_pandas()
    )
    series = [[0.5], [None, None], [1.0, -2.0, None, 0.25, 3.0, 1.5, -1.0]]
    modes = {
        "whole": None,
        "strided": Sliding(4, 3),
        "two-sided": Sliding(2, 2, causal=False),
    }
    rows = [
        (case_id, [[value] for value in values])
        for case_id, values in enumerate(series)
    ]
    cases_df = odd.spark.createDataFrame(
        rows, "number long, readings array<array<double>>"
    )
    expected = [
        (case_id, mode, *row)
        for case_id, values in enumerate(series)
        for mode, sliding_window in modes.items()
        for row in reference_poolings(
            reference_encoder, np.array(values, float), sliding_window, 3
        )
    ]
    result = encode_and_pool(cases_df, encoder, modes, POOLINGS, window=3).toArrow()
    assert_same_rows(result, pd.DataFrame(expected, columns=result.column_names))
    with pytest.raises(ValueError, match="reads 1 channels"):
        encode_and_pool(
            cases_df.selectExpr("array(array(1D, 2D)) as readings"),
            encoder,
            modes,
            POOLINGS,
        )
