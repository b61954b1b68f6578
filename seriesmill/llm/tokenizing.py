"""Encode whole texts as token ids using a ``tokenizers`` file.

Most words in a corpus are repeats. Texts are therefore split into chunks at boundaries the tokenizer would use anyway,
and only chunks missing from the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seriesmill.llm.ragged import (
    lengths_to_bounds,
    hash_spans,
    rebatch_by_text_size,
    to_binary,
    to_bytes,
)

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 64 << 20
_BATCH_BYTES = 2 << 20
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 64
# ASCII punctuation from "!" to ".", excluding the apostrophe.
_PUNCTUATION = '!"#$%&()*+,-.'
# Leading-space markers used by byte-level and SentencePiece-style vocabularies.
_WORD_START_MARKERS = ("Ġ", "▁")
_PROBE_TEXT = " It's one, two.  Three...\n\nfour; (five): 6.7 e.g. été! Straße? of the \t x,'s a.b \n"


def _find_chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return chunk offsets: text bounds, spaces after a visible character, and punctuation after an ASCII letter."""
    is_visible = data > ord(" ")
    # These UTF-8 lead bytes cover all non-ASCII whitespace, along with some other characters.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - 0xE1 > 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & is_visible[:-1]
    is_punctuation = (data - ord("!") <= ord(".") - ord("!")) & (data != ord("'"))
    is_boundary[1:-1] |= is_punctuation[1:] & ((data[:-1] | 0x20) - ord("a") < 26)
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class _AppendableBinaryColumn:
    """A binary column that appends in place, avoiding the copy Arrow would make. Starts with one empty row."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = bytearray(16)

    def __len__(self) -> int:
        return len(self._bounds) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, values: pa.Array) -> None:
        data, bounds = to_bytes(values)
        self._bounds += (bounds[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class CachingEncoder:
    """A tokenizer wrapper that caches ids per chunk. Falls back to whole texts if chunking changes a probe text's ids."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache_bytes = cache_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_ends = bool(suffix)
        self._is_mark = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_mark[token_id] = (
                token.endswith(suffix)
                if suffix
                else token.startswith(_WORD_START_MARKERS)
            )
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(
                    f"a {token} b{token} C{token}{token}d{token}."
                    for token in (*_PUNCTUATION, *added_tokens)
                ),
            ]
        )
        self._may_cut = all(
            map(np.array_equal, self._by_chunks(probes), self._uncut(probes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        return self._by_chunks(texts) if self._may_cut else self._uncut(texts)

    def _uncut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids += chain.from_iterable(batch_ids)
            lengths += map(len, batch_ids)
        return np.array(ids, ID_TYPE), lengths_to_bounds(np.array(lengths, np.int64))

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = to_bytes(texts)
        chunk_starts = _find_chunk_starts(data, bounds)
        chunks = to_binary(data, chunk_starts).dictionary_encode()
        ids, chunk_bounds = to_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            chunk_bounds[np.searchsorted(chunk_starts, bounds)] // ID_TYPE.itemsize,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk. Plain words are concatenated, encoded and split at word markers, which is twice as fast."""
        is_word = pc.match_substring_regex(chunks, r"^ \pL+$")
        words = chunks.filter(is_word).to_numpy(zero_copy_only=False)
        ids, _ = self._uncut(pa.array(map("".join, batched(words, _WORDS_PER_TEXT))))
        marker_indices = np.flatnonzero(self._is_mark[ids])
        if len(marker_indices) != len(words):
            return to_binary(*self._uncut(chunks))
        word_ids = to_binary(
            ids,
            (
                np.append(0, marker_indices + 1)
                if self._marks_ends
                else np.append(marker_indices, len(ids))
            ),
        )
        chunk_ids = pa.concat_arrays(
            [to_binary(*self._uncut(chunks.filter(pc.invert(is_word)))), word_ids]
        )
        return chunk_ids.take(pc.subtract(pc.rank(is_word), 1))

    def _forget(self) -> None:
        self._chunks, self._ids = _AppendableBinaryColumn(), _AppendableBinaryColumn()
        self._hashes, self._rows = np.full(1, np.iinfo(np.uint64).max), np.zeros(
            1, np.int32
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks. Cache hits are found in a sorted hash array and verified bytewise."""
        if self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        data, bounds = to_bytes(chunks)
        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        hashes, chunks = hashes[order], chunks.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        cache_rows = self._rows[positions]
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.take(cache_rows), chunks).to_numpy(
                zero_copy_only=False
            )
        )
        uncached_chunks = chunks.take(misses)
        cache_rows[misses] = len(self._chunks) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], cache_rows[misses])
        self._chunks.extend(uncached_chunks)
        self._ids.extend(self._encode_chunks(uncached_chunks.cast(pa.large_string())))
        cache_rows[order] = cache_rows.copy()
        return self._ids.take(cache_rows)


class SharedTokenizer:
    """A tokenizer loaded from a file on the driver and broadcast for use in tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        # Workers reuse broadcast values across tasks, so an encoder stored in this dict retains its cache.
        self._state = spark.sparkContext.broadcast({"definition": self._definition})

    @cached_property
    def id_count(self) -> int:
        """The largest token id plus one. Only this property builds the tokenizer on the driver, using tens of megabytes."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, batches: Iterable[pa.RecordBatch], end_id: int) -> Iterator[tuple]:
        """Tokenise the ``text`` column and yield (batch, ids, bounds), with ``end_id`` appended to each text."""
        state = self._state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachingEncoder(state["definition"])
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            ids, bounds = state["encoder"].encode(batch["text"])
            yield batch, np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
        pa.default_memory_pool().release_unused()
