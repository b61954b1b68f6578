"""Detect verbatim or paraphrased benchmark items in documents.

Every document passage is compared with the benchmark passages by cosine similarity in a latent semantic space. The
few candidates are then verified at word level, by longest common subsequence and by searching for the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.kernels import to_contiguous_array
from seriesmill.llm.documents import (
    select_texts_parallel,
    text_or_empty,
    select_texts,
    exclude_documents,
)
from seriesmill.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    inverse_document_frequencies,
    one_pass_svd,
    randomised_svd,
    to_term_ids,
)
from seriesmill.llm.ragged import hash_words, rebatch_by_text_size
from seriesmill.llm.subsequence import (
    longest_common_subsequence,
    has_contiguous_match,
    build_match_bitmasks,
)
from seriesmill.runtime import materialize

_LEAKS_SCHEMA = """doc_id long, item_id long, coverage double, verbatim boolean, answered boolean,
    first_word long, end_word long"""
_DOCUMENT_WEIGHT = 0.1
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and sizing parameters for leak detection.

    An item has leaked if a document shares ``verbatim_words`` consecutive words with it, or a subsequence of at least
    ``min_words`` with an IDF-weighted coverage of at least ``min_coverage``. If the answer also appears nearby, the
    threshold is ``answered_coverage``. Items without an answer are treated as completion tasks, with their last
    ``answer_words`` words as the answer.

    The latent space has ``rank`` dimensions; increase this for benchmarks with many thousands of items to reduce false
    positive candidates. It is fitted on all items and all documents. The total document weight is capped at that of
    ``corpus_weight`` items so that a large corpus cannot dominate the fit. Each search pass handles about
    ``benchmark_bytes`` of items.
    """

    min_coverage: float = 0.6
    answered_coverage: float = 0.45
    min_words: int = 8
    verbatim_words: int = 13
    answer_words: int = 5
    min_cosine: float = 0.2
    rank: int = 128
    corpus_weight: float = 100.0
    benchmark_bytes: int = 8 << 20


class _BenchmarkItems:
    """A shard of benchmark items with their passages projected into the latent space."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        basis: np.ndarray,
        config: LeakSearchConfig,
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._idf = idf
        self._basis = basis
        self._search = config
        self._words, self._bounds = hash_words(to_contiguous_array(items["text"]))
        self._answers, self._answer_bounds = hash_words(
            to_contiguous_array(items["answer"])
        )
        self._passages = Passages(self._words, self._bounds, idf)
        vectors = self._passages.times(basis)
        # Normalise similarities by that of an exact copy, since the truncated projection shrinks passages unequally.
        self._vectors = vectors / np.maximum(
            (vectors**2).sum(axis=1, keepdims=True), 1e-12
        )

    def _bar(self, doc_norms: np.ndarray, item_norms: np.ndarray) -> np.ndarray:
        """Return each pair's cosine similarity threshold: half the ratio of the norms, clipped.

        An exact copy only scores the ratio of the norms. This matters for short items, and for items that have leaked
        so often that their words have a low IDF.
        """
        return (item_norms / (2 * doc_norms)).clip(
            self._search.min_cosine / 4, self._search.min_cosine
        )

    def _similar(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document passage, item passage) indices for pairs that are similar in the latent space."""
        vectors = passages.times(self._basis)
        for row, column in product(
            range(0, len(vectors), _BLOCK_SIZE),
            range(0, len(self._vectors), _BLOCK_SIZE),
        ):
            similarities = (
                vectors[row : row + _BLOCK_SIZE]
                @ self._vectors[column : column + _BLOCK_SIZE].T
            )
            thresholds = self._bar(
                passages.norms[row : row + _BLOCK_SIZE, None],
                self._passages.norms[column : column + _BLOCK_SIZE],
            )
            pair_idx = np.flatnonzero(similarities >= thresholds)
            for start in range(0, len(pair_idx), _BLOCK_SIZE):
                doc_idx, item_idx = np.divmod(
                    pair_idx[start : start + _BLOCK_SIZE], similarities.shape[1]
                )
                yield doc_idx + row, item_idx + column

    def _candidates(self, passages: Passages) -> set[tuple[int, int, int]]:
        """Return (document, item, estimated word offset) for pairs confirmed by exact cosine similarity."""
        candidates = set()
        for doc_idx, item_idx in self._similar(passages):
            thresholds = self._bar(
                passages.norms[doc_idx], self._passages.norms[item_idx]
            )
            confirmed = (
                passages.cosines(doc_idx, self._passages, item_idx) >= thresholds
            )
            doc_idx = doc_idx[confirmed]
            item_idx = item_idx[confirmed]
            offsets = passages.first_word[doc_idx] - self._passages.first_word[item_idx]
            candidates.update(
                zip(
                    passages.text[doc_idx].tolist(),
                    self._passages.text[item_idx].tolist(),
                    offsets.tolist(),
                )
            )
        return candidates

    def _check(self, doc_words: np.ndarray, item_idx: int, offset: int) -> tuple | None:
        """Return match details if the item appears near ``offset`` and meets the leak thresholds, otherwise None."""
        config = self._search
        item_words = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
        margin = PASSAGE_WORDS + len(item_words) // 2
        start = max(offset - margin, 0)
        end = offset + len(item_words) + margin
        match_masks = build_match_bitmasks(
            item_words.tolist(), doc_words[start:end].tolist()
        )
        lcs_pairs = longest_common_subsequence(match_masks, len(item_words))
        if len(lcs_pairs) < config.min_words:
            return None
        weights = self._idf[to_term_ids(item_words)].astype(float)
        coverage = round(
            weights[[pos for pos, _ in lcs_pairs]].sum() / weights.sum(), 6
        )
        answer = self._answers[
            self._answer_bounds[item_idx] : self._answer_bounds[item_idx + 1]
        ]
        answer = answer if len(answer) else item_words[-config.answer_words :]
        has_answer = has_contiguous_match(
            build_match_bitmasks(
                answer.tolist(), doc_words[start : end + len(answer)].tolist()
            ),
            len(answer),
        )
        is_verbatim = has_contiguous_match(
            match_masks, min(config.verbatim_words, len(item_words))
        )
        if is_verbatim or coverage >= (
            config.answered_coverage if has_answer else config.min_coverage
        ):
            return (
                coverage,
                is_verbatim,
                has_answer,
                start + lcs_pairs[0][1],
                start + lcs_pairs[-1][1] + 1,
            )
        return None

    def leaks(self, batch: pa.RecordBatch) -> list[tuple]:
        """Return the best match for each (document, leaked item) pair in the batch."""
        words, bounds = hash_words(batch["text"])
        best_matches: dict[tuple[int, int], tuple] = {}
        for doc_idx, item_idx, offset in self._candidates(
            Passages(words, bounds, self._idf)
        ):
            if match := self._check(
                words[bounds[doc_idx] : bounds[doc_idx + 1]], item_idx, offset
            ):
                key = doc_idx, self._ids[item_idx]
                best_matches[key] = max(best_matches.get(key, match), match)
        return [
            (batch["doc_id"][doc_idx].as_py(), item_id, *match)
            for (doc_idx, item_id), match in best_matches.items()
        ]


def _search(
    texts: DataFrame,
    items: pa.Table,
    idf: np.ndarray,
    basis: np.ndarray,
    config: LeakSearchConfig,
) -> DataFrame:
    benchmark_broadcast = texts.sparkSession.sparkContext.broadcast((items, idf, basis))
    schema = StructType.fromDDL(_LEAKS_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark_items = _BenchmarkItems(*benchmark_broadcast.value, config)
        for batch in rebatch_by_text_size(batches):
            yield pa.RecordBatch.from_struct_array(
                pa.array(benchmark_items.leaks(batch), row_type)
            )

    return texts.mapInArrow(scan_partition, schema)


def _fit_latent_space(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the IDF weights and latent basis. Initialising from the items' basis lets the corpus SVD run in one pass."""
    idf, n_documents = inverse_document_frequencies(texts)
    weighted_items = materialize(
        items.select("text", F.lit(1.0).alias("weight")).distinct()
    )
    _, initial_basis = randomised_svd(weighted_items, idf, config.rank)
    doc_weight = min(_DOCUMENT_WEIGHT, config.corpus_weight / max(n_documents, 1))
    _, basis = one_pass_svd(
        texts.select("text", F.lit(doc_weight).alias("weight")).union(weighted_items),
        idf,
        initial_basis,
    )
    return idf, basis


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return a row for each document and each ``benchmark`` item (item_id, text, optional answer) found in it.

    Rows contain both ids, the coverage, flags for a verbatim match and an answer match, and the matched word range.
    Matching ignores case, whitespace and punctuation. Null or empty texts and items shorter than ``min_words`` words
    never match. Duplicate documents are each reported, while duplicate items are reported once; items without an id
    are reported with a null id. Texts are not truncated, other columns are ignored, and empty input produces an empty
    result.
    """
    answer = (
        text_or_empty("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text"), answer
    ).distinct()
    texts = select_texts_parallel(documents)
    idf, basis = _fit_latent_space(texts, items, config)
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer"))
    ).first()[0]
    n_passes = (total_bytes or 0) // config.benchmark_bytes + 1
    shards = (
        items.where(F.pmod(F.xxhash64("text"), n_passes) == shard_id).toArrow()
        for shard_id in range(n_passes)
    )
    return reduce(
        DataFrame.union, (_search(texts, shard, idf, basis, config) for shard in shards)
    )


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Summarise ``find_leaks`` for each row with an id: doc_id, contaminated, maximum coverage and sorted item_ids."""
    leaks_by_doc = find_leaks(documents, benchmark, config).groupBy("doc_id")
    leak_summary = leaks_by_doc.agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        select_texts(documents)
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop all rows whose id is null or flagged by ``find_leaks``, and return the rest unchanged."""
    return exclude_documents(documents, find_leaks(documents, benchmark, config))
