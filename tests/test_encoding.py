"""Tests for stored encoders and the jobs that use them, against a naive convolution over full sequences."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from seriesmill.learning.encoding import encode_series, encode_sliding
from seriesmill.plans import (
    alerts,
    live,
    metric_series,
    metric_series_sql,
)
from seriesmill.sources.tables import read_table
from seriesmill.sources.weights import load_encoder
from tests.brute_force import ReferenceEncoder
from tests.support import assert_same_rows, column_values


def load_reference_encoder(runner, n_inputs):
    return ReferenceEncoder(
        runner.sql(f"from encoder_weights where n_inputs = {n_inputs}").to_pandas()
    )


def sample_test_positions(length):
    """Return positions at the start and end of a series, across the default block boundary and at regular intervals."""
    positions = {*range(70), *range(4090, 4135), *range(0, length, 53), length - 1}
    return sorted(pos for pos in positions if pos < length)


def test_step_embeddings_match_reference_across_block_boundaries(data):
    encoder = load_reference_encoder(data, 1)
    steps_df = (
        data.sql(metric_series_sql.SCALED_KPI_BATCHES).to_pandas().sort_values("pos")
    )
    series_groups = steps_df.groupby("series_id")
    expected_dfs = [
        group.assign(emb=list(encoder(group.z.to_numpy()[None, :, None])[0]))
        for _, group in series_groups
    ]
    assert_same_rows(data.result(metric_series.encode_steps), pd.concat(expected_dfs))


def test_masked_distances_match_per_context_reference(data):
    encoder = load_reference_encoder(data, 1)
    steps_df = data.sql(metric_series_sql.SCALED_KPI_BATCHES).to_pandas()
    steps_df = steps_df.sort_values(["series_id", "epoch_s"], ignore_index=True)
    result = data.frame(alerts.masked_distance_scores, "series_id", "epoch_s")
    pd.testing.assert_frame_equal(
        result.drop(columns="distance"), steps_df[["series_id", "epoch_s"]]
    )
    assert (result.distance[steps_df.z.isna()] == 0).all()
    for _, group in steps_df.groupby("series_id"):
        positions = sample_test_positions(len(group))
        expected = encoder.distances(group.z.to_numpy(), positions)
        np.testing.assert_allclose(
            result.distance[group.index[positions]], expected, rtol=1e-7, atol=1e-9
        )


def test_streaming_distances_match_batch(data):
    batch_df = data.frame(alerts.masked_distance_scores, "series_id")
    batch_df = batch_df[batch_df.series_id.str.endswith("_t2")]
    assert_same_rows(
        data.result(live.stream_masked_distances),
        batch_df.assign(kpi_id=batch_df.series_id.str[:-3]),
        1e-7,
    )


@pytest.mark.parametrize(
    ("stride", "padding", "causal"),
    [(1, 5, True), (7, 11, False), (4, 0, False), (3, 50, False)],
)
def test_sliding_window_encoding_matches_reference(odd, stride, padding, causal):
    values = np.random.default_rng(0).normal(size=75)
    steps_df = odd.spark.createDataFrame(
        pd.DataFrame({"id": "a", "pos": range(75), "x": values})
    )
    encoder = load_encoder(read_table(odd.spark, odd.tables, "encoder_weights"), 1)
    padded = np.pad(values, (padding, padding + stride), constant_values=np.nan)
    context_length = padding + stride + (0 if causal else padding)
    contexts = np.array(
        [padded[start : start + context_length] for start in range(0, 75, stride)]
    )[..., None]
    expected = load_reference_encoder(odd, 1)(contexts)[
        :, padding : padding + stride
    ].reshape(-1, 16)[:75]
    result = encode_sliding(steps_df, encoder, ["id"], "x", stride, padding, causal)
    np.testing.assert_allclose(column_values(result, "emb"), expected, atol=1e-10)


def test_rejects_incomplete_or_incompatible_weights(odd):
    weights_df = read_table(odd.spark, odd.tables, "encoder_weights")
    with pytest.raises(ValueError, match="No stored encoder reads 2"):
        load_encoder(weights_df, 2)
    with pytest.raises(ValueError, match="complete encoder"):
        load_encoder(weights_df.where("block_no != 1 or out_ch != 5"), 1)
    steps_df = odd.spark.sql("select 'a' as id, 0 as pos, 1D as x")
    with pytest.raises(PythonException, match="reads 3 channels but the data has 1"):
        encode_series(steps_df, load_encoder(weights_df, 3), ["id"], "x").collect()
