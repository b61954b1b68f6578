"""Ragged array helpers for text batches stored as flat NumPy arrays.

``bounds`` always holds Arrow-style offsets: the start of each row, followed by the end of the last row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(8)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def split_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks whose row sizes sum to about ``target_size``."""
    chunk_ids = lengths_to_bounds(row_sizes.to_numpy())[:-1] // target_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*chunk_starts, batch.num_rows])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to bound each task's working memory."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), target_bytes)


def to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte array and row bounds of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow ``large_binary`` array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def find_runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True, split at ``breaks``, which must include 0 and ``len(mask)``."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[breaks] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    block_counts = (lengths >> 3) + 1
    bounds = lengths_to_bounds(block_counts)
    block_indices = concat_ranges(0, block_counts)
    blocks = uint64_view[np.repeat(starts, block_counts) + 8 * block_indices]
    blocks[bounds[1:] - 1] &= _LOW_BYTES[lengths & 7]
    blocks += (block_indices + 1).view(np.uint64) * _GOLDEN
    return np.diff(np.cumulative_sum(mix64(blocks), include_initial=True)[bounds])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased words, and their row bounds.

    Words are delimited by whitespace and punctuation. Each Chinese or Japanese character counts as a separate word.
    """
    data, bounds = to_bytes(pc.utf8_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_positions = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    lead_byte = data[lead_positions]
    next_byte = data[lead_positions + 1]
    latin_symbol_starts = lead_positions[lead_byte == 0xC2]
    wide_symbol_starts = lead_positions[
        (lead_byte == 0xE2)
        | (lead_byte == 0xE3) & (next_byte == 0x80)
        | (lead_byte == 0xEF) & (next_byte == 0xBC)
    ]
    is_word_byte[latin_symbol_starts[:, None] + np.arange(2)] = False
    is_word_byte[wide_symbol_starts[:, None] + np.arange(3)] = False
    cjk_starts = lead_positions[(lead_byte >= 0xE3) & (lead_byte <= 0xE9)]
    starts, ends = find_runs(
        is_word_byte, np.concatenate([bounds, cjk_starts, cjk_starts + 3])
    )
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)
