"""Tests that Python worker memory usage does not grow with the number of series processed."""

import gc
import weakref

import numpy as np
from seriesmill.learning.network import Encoder, EncoderShape


def test_context_encoding_releases_trace_without_cyclic_gc():
    encoder = Encoder.random(EncoderShape(1, 2, 1, 2), np.random.default_rng(0))
    trace = []
    encoder.forward(np.ones((1, 20, 1)), trace)
    activation_ref = weakref.ref(trace[0][0].values)
    gc.disable()
    try:
        encoder.over_contexts(trace, 5, 1, [4])
        del trace
        assert activation_ref() is None
    finally:
        gc.enable()
