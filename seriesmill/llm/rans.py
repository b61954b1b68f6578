"""Static range asymmetric numeral system (rANS) coding of token id blocks (Duda 2013), interleaved as in Giesen 2014.

Consecutive ids go to different lanes. Each lane has a 63-bit state, and all lanes share one stream of 32-bit words.
A checkpoint stores all lane states and the stream offset, so the segments between checkpoints can be decoded
independently or in parallel. Each segment has its own checksum.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

from seriesmill.llm.ragged import lengths_to_bounds, concat_ranges

MAX_LANES = 1024
CHECKPOINT_IDS = 1 << 18
_IDS_PER_LANE = 256
_STATE_LOWER_BOUND = 1 << 31


class Block(NamedTuple):
    """An encoded block of token ids, divided into segments of ``stretch`` ids.

    ``states``, ``positions`` and ``checksums`` have one entry per checkpoint.
    """

    n_tokens: int
    stretch: int
    states: bytes
    positions: list[int]
    checksums: list[int]
    words: bytes


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalise counts to frequencies that sum to a power of two. Every observed id gets a frequency of at least 1."""
    observed = counts > 0
    total = 16 << int(observed.sum()).bit_length()
    frequencies = observed + np.floor(
        counts / max(counts.sum(), 1) * (total - observed.sum())
    ).astype(np.int64)
    frequencies[np.argmax(counts)] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies
        self._first_slot = lengths_to_bounds(frequencies)
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._id_at = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)

    def encode(self, ids: np.ndarray, checkpoint_ids: int = CHECKPOINT_IDS) -> Block:
        """Encode a non-empty array of token ids, with a checkpoint roughly every ``checkpoint_ids`` ids."""
        n_segments = -(-len(ids) // checkpoint_ids)
        n_lanes = int(
            np.clip(min(len(ids), checkpoint_ids) // _IDS_PER_LANE, 1, MAX_LANES)
        )
        n_steps = -(-len(ids) // (n_segments * n_lanes))
        segments = np.full(
            (n_segments, n_steps, n_lanes), np.argmax(self._frequency), "<u4"
        )
        segments.reshape(-1)[: len(ids)] = ids
        state = np.full(n_lanes, _STATE_LOWER_BOUND, "<i8")
        words, states, streams = [], [], []
        for segment in segments[::-1, ::-1]:
            frequencies = self._frequency[segment]
            if not frequencies.all():
                raise ValueError("An id has no frequency in the table.")
            for frequency, cumulative_frequency in zip(
                frequencies, self._first_slot[segment]
            ):
                renorm_lanes = ((state >> 63 - self._bits) >= frequency).nonzero()[0]
                renorm_states = state[renorm_lanes]
                words.append(renorm_states.astype("<u4"))
                state[renorm_lanes] = renorm_states >> 32
                quotient = state // frequency
                state = (
                    state
                    + cumulative_frequency
                    + quotient * ((1 << self._bits) - frequency)
                )
            states.append(state.tobytes())
            streams.append(np.concatenate(words[::-1]))
            words.clear()
        positions = lengths_to_bounds(
            np.array([len(stream) for stream in streams[::-1]])
        )[:-1].tolist()
        checksums = [zlib.crc32(segment) for segment in segments]
        return Block(
            len(ids),
            n_steps * n_lanes,
            b"".join(states[::-1]),
            positions,
            checksums,
            b"".join(streams[::-1]),
        )

    def decode(
        self, block: Block, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the segments needed. Raises ValueError on corrupt data."""
        stop = block.n_tokens if stop is None else min(stop, block.n_tokens)
        segment_slice = slice(start // block.stretch, -(-stop // block.stretch))
        states = np.frombuffer(block.states, "<i8").reshape(len(block.positions), -1)[
            segment_slice
        ]
        (n_segments, n_lanes), state = states.shape, states.reshape(-1)
        words = np.append(np.frombuffer(block.words, "<u4"), np.uint32(0))
        positions = np.array(block.positions[segment_slice])
        lane_bounds = np.arange(n_segments + 1) * n_lanes
        segments = np.empty((n_segments, block.stretch // n_lanes, n_lanes), "<u4")
        for step in range(segments.shape[1]):
            slot = state & (1 << self._bits) - 1
            ids = self._id_at[slot].astype(np.intp)
            segments[:, step] = ids.reshape(states.shape)
            state = (
                self._frequency[ids] * (state >> self._bits)
                + slot
                - self._first_slot[ids]
            )
            renorm_lanes = (state < _STATE_LOWER_BOUND).nonzero()[0]
            read_counts = np.diff(renorm_lanes.searchsorted(lane_bounds))
            state[renorm_lanes] = state[renorm_lanes] << 32 | words.take(
                concat_ranges(positions, read_counts), mode="clip"
            )
            positions += read_counts
        if [zlib.crc32(segment) for segment in segments] != block.checksums[
            segment_slice
        ]:
            raise ValueError("A block of token ids does not match its checksum.")
        base_offset = segment_slice.start * block.stretch
        return segments.reshape(-1)[start - base_offset : stop - base_offset]
