"""Near-duplicate detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.components import connected_components
from seriesmill.llm.documents import select_texts_parallel, exclude_documents
from seriesmill.llm.hamming_trie import (
    FINGERPRINT_BITS,
    MAX_PAIR_ROWS,
    link_fingerprints,
)
from seriesmill.llm.ragged import rebatch_by_text_size
from seriesmill.runtime import join_summary, materialize

SEED = 42
_SHINGLES_PER_COUNT = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint``: the bitwise strict majority of the text's XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are weighted by frequency. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank texts have fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            fingerprints = [
                _fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_texts_parallel(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_pair_rows: int = MAX_PAIR_ROWS,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest doc_id in the connected component) for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; zero gets no special treatment. They
    are deduplicated first, so exact copies add no search cost. Duplicate rows are preserved; rows with a null id are
    dropped. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = nodes.join(
        connected_components(link_fingerprints(nodes, max_distance, max_pair_rows)),
        "node",
        "left",
    )
    groups = components.select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return join_summary(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the rows with the smallest ``doc_id`` in each near-duplicate group.

    Retained rows are unchanged. Rows with the same id are kept or dropped together.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        documents, groups.filter(F.col("doc_id") != F.col("component_id"))
    )
