"""Dilated residual convolutional encoder that produces an embedding for each timestep of a sequence.

Inputs are projected to the hidden width, and timesteps that are masked or have a missing channel are then set to zero.
Block i applies GELU, a convolution with kernel size 3 and dilation 2**i, GELU and a second such convolution, followed
by a residual connection. The last block widens to the output size and projects its skip connection.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

Layer = tuple[np.ndarray, np.ndarray]

_GELU_SCALE = 2 * math.sqrt(2 / math.pi)
_GELU_CUBIC = 0.044715
_GELU_SATURATION_LIMIT = 45


@dataclass(frozen=True)
class EncoderShape:
    """Dimensions of an encoder with ``depth + 1`` blocks."""

    inputs: int
    hidden: int
    depth: int
    outputs: int

    def layers(self) -> Iterator[tuple[tuple[int, str], tuple[int, int, int]]]:
        """Yield each layer's (block, name) key and its (kernel size, input channels, output channels) shape."""
        yield (0, "input"), (1, self.inputs, self.hidden)
        for block in range(self.depth + 1):
            width = self.outputs if block == self.depth else self.hidden
            yield (block, "conv1"), (3, self.hidden, width)
            yield (block, "conv2"), (3, width, width)
        yield (self.depth, "skip"), (1, self.hidden, self.outputs)

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(
            math.prod(kernel_shape) + kernel_shape[-1]
            for _, kernel_shape in self.layers()
        )

    @property
    def reach(self) -> int:
        """The receptive field radius, in timesteps."""
        return _receptive_radius_before(self.depth + 1)


def _receptive_radius_before(block: int) -> int:
    return 2 * (2**block - 1)


class _Activation(NamedTuple):
    """A cached GELU activation: the input ``values``, the multiplicative ``gate`` and the output ``result``."""

    values: np.ndarray
    gate: np.ndarray
    result: np.ndarray

    def slope(self) -> np.ndarray:
        logit_grad = (
            self.values * self.values * (3 * _GELU_CUBIC * _GELU_SCALE) + _GELU_SCALE
        )
        return self.gate + (1 - self.gate) * self.result * logit_grad


def _gelu(values: np.ndarray) -> _Activation:
    """Compute the tanh approximation of GELU, using (1 + tanh(u)) / 2 = 1 / (1 + exp(-2u)) for speed."""
    gate = values * values
    gate *= -_GELU_SCALE * _GELU_CUBIC
    gate -= _GELU_SCALE
    gate *= values
    np.exp(
        gate.clip(-_GELU_SATURATION_LIMIT, _GELU_SATURATION_LIMIT, out=gate), out=gate
    )
    gate += 1
    np.divide(1, gate, out=gate)
    return _Activation(values, gate, values * gate)


def _convolve(inputs: np.ndarray, kernel: np.ndarray, dilation: int) -> np.ndarray:
    out = inputs @ kernel[len(kernel) // 2]
    if len(kernel) == 3 and dilation < inputs.shape[1]:
        out[:, dilation:] += inputs[:, :-dilation] @ kernel[0]
        out[:, :-dilation] += inputs[:, dilation:] @ kernel[2]
    return out


class Encoder:
    """Encoder with its parameters in one flat vector, ``values``; ``layers`` holds kernel and bias views into it."""

    def __init__(self, shape: EncoderShape, values: np.ndarray) -> None:
        self.shape, self.values = shape, values
        self.layers: dict[tuple[int, str], Layer] = {}
        start = 0
        for key, kernel_shape in shape.layers():
            bias_start = start + math.prod(kernel_shape)
            self.layers[key] = (
                values[start:bias_start].reshape(kernel_shape),
                values[bias_start : bias_start + kernel_shape[-1]],
            )
            start = bias_start + kernel_shape[-1]

    def __reduce__(self) -> tuple:
        return type(self), (self.shape, self.values)

    @classmethod
    def random(cls, shape: EncoderShape, rng: np.random.Generator) -> Encoder:
        """Initialise an encoder with float32 weights drawn uniformly from +/- 1 / sqrt(fan_in) for each layer."""
        encoder = cls(shape, np.empty(shape.size, np.float32))
        for kernel, bias in encoder.layers.values():
            bound = 1 / math.sqrt(kernel.shape[0] * kernel.shape[1])
            kernel[:], bias[:] = rng.uniform(-bound, bound, kernel.shape), rng.uniform(
                -bound, bound, bias.shape
            )
        return encoder

    def _apply(self, inputs: np.ndarray, block: int, name: str) -> np.ndarray:
        kernel, bias = self.layers[block, name]
        out = _convolve(inputs, kernel, 2**block)
        out += bias
        return out

    def forward(self, sequences: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Encode a (batch, timesteps, channels) array, appending each block's two activations to ``trace`` if given."""
        if sequences.shape[-1] != self.shape.inputs:
            raise ValueError(
                f"The encoder reads {self.shape.inputs} channels but the data has {sequences.shape[-1]}."
            )
        missing_mask = np.isnan(sequences).any(-1)
        state = self._apply(np.where(missing_mask[..., None], 0, sequences), 0, "input")
        state[missing_mask] = 0
        for block in range(self.shape.depth + 1):
            act1 = _gelu(state)
            act2 = _gelu(self._apply(act1.result, block, "conv1"))
            if trace is not None:
                trace.append((act1, act2))
            residual = (
                self._apply(state, block, "skip")
                if block == self.shape.depth
                else state
            )
            state = self._apply(act2.result, block, "conv2")
            state += residual
        return state

    def backward(
        self, sequences: np.ndarray, trace: list, grad: np.ndarray
    ) -> np.ndarray:
        """Return the gradient with respect to ``values``, given a forward pass's ``trace`` and the output gradient."""
        param_grads = type(self)(self.shape, np.zeros_like(self.values))

        def backprop_layer(
            inputs: np.ndarray, block: int, name: str, grad_output: np.ndarray
        ) -> np.ndarray:
            (kernel_grad, bias_grad), dilation = (
                param_grads.layers[block, name],
                2**block,
            )
            bias_grad[:] = np.einsum("bti->i", grad_output)
            inputs_t = inputs.swapaxes(1, 2)
            kernel_grad[len(kernel_grad) // 2] = (inputs_t @ grad_output).sum(0)
            if len(kernel_grad) == 3 and dilation < inputs.shape[1]:
                kernel_grad[0] = (
                    inputs_t[..., :-dilation] @ grad_output[:, dilation:]
                ).sum(0)
                kernel_grad[2] = (
                    inputs_t[..., dilation:] @ grad_output[:, :-dilation]
                ).sum(0)
            return _convolve(
                grad_output,
                self.layers[block, name][0][::-1].swapaxes(1, 2).copy(),
                dilation,
            )

        for block, (act1, act2) in reversed(list(enumerate(trace))):
            residual_grad = (
                backprop_layer(act1.values, block, "skip", grad)
                if block == self.shape.depth
                else grad
            )
            grad = backprop_layer(act2.result, block, "conv2", grad) * act2.slope()
            grad = (
                backprop_layer(act1.result, block, "conv1", grad) * act1.slope()
                + residual_grad
            )
        grad[np.isnan(sequences).any(-1)] = 0
        backprop_layer(np.nan_to_num(sequences), 0, "input", grad)
        return param_grads.values

    def over_contexts(
        self,
        trace: list,
        size: int,
        stride: int,
        positions: Sequence[int],
        mask_last: bool = False,
    ) -> np.ndarray:
        """Encode each context window of ``size`` timesteps independently and return the embeddings at ``positions``.

        Windows start ``stride`` timesteps apart. Activations unaffected by the window boundaries are reused from the
        ``trace`` of one forward pass over the full sequence. Only the few remaining ones are computed per window, so
        the cost is nearly independent of ``size``.
        """
        n_contexts = (trace[0][0].values.shape[1] - size) // stride + 1

        def is_reusable(pos: int, radius: int) -> bool:
            return radius <= pos < size - mask_last - radius

        def slice_trace(values: np.ndarray, pos: int) -> np.ndarray:
            return values[0, pos::stride][:n_contexts]

        def apply_layer(
            get_input: Callable[[int, int], np.ndarray], block: int, name: str, pos: int
        ) -> np.ndarray:
            kernel, bias = self.layers[block, name]
            tap_positions = (
                pos + (tap - len(kernel) // 2) * 2**block for tap in range(len(kernel))
            )
            return sum(
                (
                    get_input(block, i) @ tap
                    for i, tap in zip(tap_positions, kernel)
                    if 0 <= i < size
                ),
                bias,
            )

        @cache
        def get_state(block: int, pos: int) -> np.ndarray:
            if block <= self.shape.depth and is_reusable(
                pos, _receptive_radius_before(block)
            ):
                return slice_trace(trace[block][0].values, pos)
            if block == 0:
                return np.zeros((1, self.shape.hidden))
            prev = block - 1
            residual = (
                apply_layer(get_state, prev, "skip", pos)
                if prev == self.shape.depth
                else get_state(prev, pos)
            )
            return apply_layer(get_act2, prev, "conv2", pos) + residual

        @cache
        def get_act1(block: int, pos: int) -> np.ndarray:
            if is_reusable(pos, _receptive_radius_before(block)):
                return slice_trace(trace[block][0].result, pos)
            return _gelu(get_state(block, pos)).result

        @cache
        def get_act2(block: int, pos: int) -> np.ndarray:
            if is_reusable(pos, _receptive_radius_before(block) + 2**block):
                return slice_trace(trace[block][1].result, pos)
            return _gelu(apply_layer(get_act1, block, "conv1", pos)).result

        embeddings = np.empty((n_contexts, len(positions), self.shape.outputs))
        for index, pos in enumerate(positions):
            embeddings[:, index] = get_state(self.shape.depth + 1, pos)
        # Break the closures' reference cycle, which would keep their caches and the trace alive until the next GC.
        get_state = get_act1 = get_act2 = None
        return embeddings
