"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomised SVD.

The SVD uses subspace iteration as in Halko, Martinsson and Tropp (2011). Each iteration makes one pass over the
passages, and tasks return only matrices with a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesmill.kernels import sum_in_slices
from seriesmill.llm.ragged import (
    lengths_to_bounds,
    hash_words,
    bounds_to_row_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from seriesmill.runtime import input_bytes

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
_TERM_BITS = 18
N_TERMS = 1 << _TERM_BITS
N_COLUMNS = 1 << 14
_OVERSAMPLING = 8
_ROWS_PER_PRODUCT = 1024
_FEWEST_TASKS, _BYTES_PER_TASK = 4, 16 << 20


def to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id."""
    return (words >> 64 - _TERM_BITS).view(np.int64)


def inverse_document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each term across all rows, and the row count."""

    def count_doc_frequencies(input_batch: pa.RecordBatch) -> np.ndarray:
        frequencies = np.zeros(N_TERMS, np.int64)
        for batch in rebatch_by_text_size([input_batch]):
            words, bounds = hash_words(batch["text"])
            doc_term_keys = np.sort(
                bounds_to_row_indices(bounds) << _TERM_BITS | to_term_ids(words)
            )
            np.add.at(
                frequencies,
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] & N_TERMS - 1,
                1,
            )
        return np.append(frequencies, input_batch.num_rows)

    counts = sum_in_slices(
        texts.select("text"), count_doc_frequencies, (N_TERMS + 1,), np.int64
    )
    frequencies, n_rows = counts[:-1], int(counts[-1])
    return np.log((n_rows + 2) / (frequencies + 1)).astype(np.float32), n_rows


def _weighted_sums(
    weights: np.ndarray, row_indices: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Compute ``weights[i] @ dense[row_indices[i]]`` for each row ``i``."""
    sums = np.empty((len(row_indices), 1, dense.shape[1]), np.float32)
    chunk_size = max(_ROWS_PER_PRODUCT // row_indices.shape[1], 1)
    for start in range(0, len(row_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(
            weights[chunk, None],
            dense.take(row_indices[chunk], axis=0),
            out=sums[chunk],
        )
    return sums[:, 0]


class Passages:
    """A sparse matrix with one L2-normalised TF-IDF row per passage in a batch of texts.

    Each text is split into blocks of ``STRIDE`` words, and each pair of adjacent blocks forms a passage. A term is
    counted once per block so that repeated words cannot dominate. Terms are mapped to ``N_COLUMNS`` columns by signed
    feature hashing, so collisions cancel out in expectation.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray, idf: np.ndarray) -> None:
        lengths = np.diff(bounds)
        n_passages = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE) - 1, 1), 0)
        block_bounds = lengths_to_bounds(n_passages + 1)
        self.text = bounds_to_row_indices(lengths_to_bounds(n_passages))
        self.first_word = concat_ranges(0, n_passages) * STRIDE
        self._strip = concat_ranges(block_bounds[:-1], n_passages)
        # Term ids are 1-based here; 0 is reserved for padding.
        self._terms = np.zeros((block_bounds[-1], STRIDE), np.int32)
        self._terms.reshape(-1)[concat_ranges(block_bounds[:-1] * STRIDE, lengths)] = (
            to_term_ids(words) + 1
        )
        self._terms.sort(axis=1)
        self._terms[:, 1:] *= self._terms[:, 1:] != self._terms[:, :-1]
        signs = np.sign(self._terms) - 2 * (self._terms > N_TERMS // 2)
        self._values = idf[self._terms - 1] * signs.astype(np.float32)
        self.norms = self._norms(idf)
        self._scale = 1 / self.norms[:, None]

    def _norms(self, idf: np.ndarray) -> np.ndarray:
        terms = np.sort(
            np.hstack([self._terms[self._strip], self._terms[self._strip + 1]]), axis=1
        )
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        distinct_terms = terms.reshape(-1)[run_starts]
        values = np.diff(run_starts, append=terms.size) * (
            idf[distinct_terms - 1] * (distinct_terms > 0)
        )
        return np.sqrt(
            np.bincount(run_starts // PASSAGE_WORDS, values**2, len(terms))
        ).astype(np.float32)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block_indices = self._strip[rows, None] + np.arange(2)
        terms, values = (
            array[block_indices].reshape(-1, PASSAGE_WORDS)
            for array in (self._terms, self._values)
        )
        return terms, values * self._scale[rows]

    def cosines(
        self, rows: np.ndarray, other: Passages, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact cosine similarity of each passage in ``rows`` to its counterpart in ``other``."""
        (terms, values), (other_terms, other_values) = self._entries(
            rows
        ), other._entries(other_rows)
        matches = np.flatnonzero(terms[:, :, None] == other_terms[:, None, :])
        pair_idx, pos, other_pos = np.unravel_index(
            matches, (max(len(rows), 1), PASSAGE_WORDS, PASSAGE_WORDS)
        )
        return np.bincount(
            pair_idx,
            values[pair_idx, pos] * other_values[pair_idx, other_pos],
            len(rows),
        )

    def times(self, basis: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix with ``N_COLUMNS`` rows."""
        block_sums = _weighted_sums(self._values, self._terms & N_COLUMNS - 1, basis)
        return (block_sums[self._strip] + block_sums[self._strip + 1]) * self._scale

    def transposed_times(
        self, dense: np.ndarray, total: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply this matrix's transpose by ``dense`` (one row per passage), accumulating into ``total`` if given."""
        total = (
            np.zeros((N_COLUMNS, dense.shape[1]), np.float32)
            if total is None
            else total
        )
        padded = np.zeros((len(self._terms) + 1, dense.shape[1]), np.float32)
        padded[self._strip + 1] = dense * self._scale
        block_sums = padded[1:] + padded[:-1]
        columns = (self._terms & N_COLUMNS - 1).astype(np.uint16).reshape(-1)
        entries = np.flatnonzero(self._terms)
        entries = entries[np.argsort(columns[entries], kind="stable")]
        counts = np.bincount(columns[entries], minlength=N_COLUMNS)
        starts = lengths_to_bounds(counts)[:-1]
        values = self._values.reshape(-1)[entries]
        # Bucket columns by nonzero count, then pad each bucket to a common length and multiply it as a batch.
        bucket_ids = np.frexp(counts * counts)[1]
        for bucket_id in np.unique(bucket_ids[counts > 0]):
            bucket_columns = np.flatnonzero(bucket_ids == bucket_id)
            offsets = np.arange(counts[bucket_columns].max())
            is_valid = offsets < counts[bucket_columns, None]
            indices = starts[bucket_columns, None] + offsets * is_valid
            total[bucket_columns] += _weighted_sums(
                values[indices] * is_valid, entries[indices] // STRIDE, block_sums
            )
        return total


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ W @ A @ basis``, where A has one row per passage of ``texts`` and W holds their weights.

    Per-task results are large, so the task count is kept low and the executors sum the results slice by slice.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(_FEWEST_TASKS + input_bytes(texts) // _BYTES_PER_TASK, n_cores)
    broadcast = texts.sparkSession.sparkContext.broadcast((idf, basis))

    def multiply_batch(input_batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros_like(broadcast.value[1])
        for batch in rebatch_by_text_size([input_batch]):
            passages = Passages(*hash_words(batch["text"]), broadcast.value[0])
            weights = (
                batch["weight"].to_numpy()[passages.text]
                / np.bincount(passages.text)[passages.text]
            )
            passages.transposed_times(
                passages.times(broadcast.value[1])
                * weights.astype(np.float32)[:, None],
                total,
            )
        return total

    product = sum_in_slices(texts, multiply_batch, basis.shape, np.float32, n_tasks)
    broadcast.destroy()
    return product


def _iter_float64_chunks(matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, float64 values) chunks to avoid copying the whole matrix at once."""
    for start in range(0, len(matrix), _ROWS_PER_PRODUCT):
        rows = slice(start, start + _ROWS_PER_PRODUCT)
        yield rows, matrix[rows].astype(np.float64)


def _tall_svd(
    columns: np.ndarray, transform: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values (ascending) and left singular vectors of ``columns @ transform``.

    Those beyond the rank of the product are zero.
    """
    transformed_chunks = (
        chunk @ transform for _, chunk in _iter_float64_chunks(columns)
    )
    eigvals, eigvecs = np.linalg.eigh(
        sum(chunk.T @ chunk for chunk in transformed_chunks)
    )
    eigvecs /= np.sqrt(np.where(eigvals > 1e-10 * eigvals[-1], eigvals, np.inf))
    left_vectors = np.empty(columns.shape, np.float32)
    for rows, chunk in _iter_float64_chunks(columns):
        left_vectors[rows] = chunk @ transform @ eigvecs
    return np.sqrt(np.maximum(eigvals, 0)), left_vectors


def _orthonormalise(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, padded with zero columns if the input is rank-deficient."""
    return _tall_svd(columns, np.eye(columns.shape[1]))[1]


def _nystrom_svd(
    texts: DataFrame, idf: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate singular values (descending) and right singular vectors from the Gram product with ``probes``.

    The columns of ``probes`` must be orthonormal.
    """
    product = _gram_product(texts, idf, probes)
    eigvals, eigvecs = np.linalg.eigh(
        sum(probes[rows].T @ chunk for rows, chunk in _iter_float64_chunks(product))
    )
    values, vectors = _tall_svd(
        product,
        eigvecs / np.sqrt(np.where(eigvals > 1e-6 * eigvals[-1], eigvals, np.inf)),
    )
    return values[::-1], vectors[:, ::-1]


def one_pass_svd(
    texts: DataFrame, idf: np.ndarray, initial_basis: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a single-pass variant of ``randomised_svd``, warm-started from ``initial_basis``.

    Uses the Nystrom method, with the column count of ``initial_basis`` as the target rank. Random vectors are
    appended for oversampling and also replace any zero columns.
    """
    rank = initial_basis.shape[1]
    probes = np.random.default_rng([seed, rank]).standard_normal(
        (N_COLUMNS, rank + _OVERSAMPLING)
    )
    np.copyto(probes[:, :rank], initial_basis, where=initial_basis.any(0))
    probes = _orthonormalise(probes)
    values, basis = _nystrom_svd(texts, idf, probes)
    return values[:rank], np.ascontiguousarray(basis[:, :rank])


def randomised_svd(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` singular values of the passage matrix and its right singular vectors as columns.

    ``texts`` contains (text, weight) rows. Each text's weight is split equally among its passages.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (N_COLUMNS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_iterations + 1):
        basis = _orthonormalise(_gram_product(texts, idf, basis))
    values, basis = _nystrom_svd(texts, idf, basis)
    return values[:rank], np.ascontiguousarray(basis[:, :rank])
