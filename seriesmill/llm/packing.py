"""Pack tokenised documents into training sequences using best-fit vector bin packing (Panigrahy et al. 2011).

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared piece lengths).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.kernels import extend_schema, with_columns
from seriesmill.llm.documents import select_texts_parallel
from seriesmill.llm.ragged import concat_ranges, to_binary
from seriesmill.llm.tokenizing import SharedTokenizer
from seriesmill.runtime import materialize, repartition_by_size

# A sequence is underfilled if its utilisation is below this ratio in every capacity dimension.
_MIN_FILL_RATIO = 0.99


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic for choosing among the sequences that can fit a piece.

    Rule "norm" minimises the weighted norm of the residual capacity after placement; "dot" maximises the weighted dot
    product of the residual capacity and the piece's demand. If ``weights`` is unset, scarcer capacities weigh more.
    ``attention`` defaults to the cost of one full-length piece. Each task packs about ``shard_pieces`` at a time.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    rule: str = "norm"
    weights: tuple[float, float, float] | None = None
    shard_pieces: int = 8192

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"The rule must be norm or dot, not {self.rule}.")

    @property
    def capacity(self) -> np.ndarray:
        """The capacity vector of an empty sequence: tokens, documents and attention cost."""
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def tokenise_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Returns doc_id, piece, start, length and ids (encoded as little-endian uint32). A null or empty text produces one
    single-token piece. Duplicate rows are preserved; rows with a null ``doc_id`` are dropped. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, bounds in tokenizer.encode(batches, end_id):
            doc_ids = batch["doc_id"].to_numpy()
            piece_counts = -(-np.diff(bounds) // max_tokens)
            piece_indices = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                np.repeat(bounds[:-1], piece_counts) + piece_indices * max_tokens,
                len(token_ids),
            )
            columns = [
                np.repeat(doc_ids, piece_counts),
                piece_indices.astype(np.int32),
                piece_indices * max_tokens,
                np.diff(piece_bounds),
            ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [*columns, to_binary(token_ids, piece_bounds).cast(pa.binary())], names
            )

    return select_texts_parallel(documents).mapInArrow(
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence indices and offsets. Ties go to the earliest sequence."""
    capacity = config.capacity
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    if (demands > capacity).any():
        raise ValueError(
            f"A piece of {lengths.max()} tokens does not fit into an empty sequence."
        )
    load = demands.sum(axis=0) / capacity
    weights = (
        np.array(config.weights or (load / load.max()) ** 8)
        / capacity.astype(float) ** 2
    )
    residual = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_sequences = 0
    for index, demand in enumerate(demands[:, :, None]):
        candidates = (residual[:, :n_sequences] >= demand).all(axis=0).nonzero()[0]
        if len(candidates):
            available = residual.take(candidates, axis=1)
            costs = weights @ (
                (available - demand).astype(float) ** 2
                if config.rule == "norm"
                else available * -1.0 * demand
            )
            target = candidates[costs.argmin()]
        else:
            target, n_sequences = n_sequences, n_sequences + 1
        sequence_indices[index], offsets[index] = (
            target,
            capacity[0] - residual[0, target],
        )
        residual[:, target] -= demand[:, 0]
    return sequence_indices, offsets


def _pack_shards(
    pieces: DataFrame, shard_ids: range, config: PackingConfig
) -> DataFrame:
    """Hash-partition pieces into shards and pack each independently. A sequence id's high 32 bits are its shard id."""
    # Salt the hash per round so that repacking groups the pieces differently.
    shard_hash = F.xxhash64("doc_id", "piece", F.lit(shard_ids.start))
    # Before packing, all pieces in a shard use its first sequence id as the grouping key.
    base_sequence_id = F.shiftleft(
        shard_ids.start + F.pmod(shard_hash, len(shard_ids)), 32
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_indices, offsets = pack_best_fit(
            shard["length"].to_numpy().astype(np.int64), config
        )
        sequence_ids = shard["sequence_id"].to_numpy() + sequence_indices
        return with_columns(
            shard.drop_columns("sequence_id"), sequence_id=sequence_ids, offset=offsets
        )

    pieces_by_shard = repartition_by_size(
        pieces.withColumn("sequence_id", base_sequence_id), "sequence_id"
    ).groupBy("sequence_id")
    return pieces_by_shard.applyInArrow(
        pack_shard,
        extend_schema(pieces, pieces.columns, "sequence_id long, offset long"),
    )


def _find_underfilled_sequences(packed: DataFrame, config: PackingConfig) -> DataFrame:
    """Return ``sequence_id`` and the ``pieces`` count for sequences below ``_MIN_FILL_RATIO`` in every dimension."""
    length = F.col("length").cast("long")
    loads = F.sum(length), F.count("*"), F.sum(length * length)
    fill_ratio = F.greatest(
        *(load / capacity for load, capacity in zip(loads, config.capacity.tolist()))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.count("*").alias("pieces"), fill_ratio.alias("fill")
    )
    return sequences.filter(F.col("fill") < _MIN_FILL_RATIO).drop("fill")


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add or overwrite the ``sequence_id`` and ``offset`` columns on rows of (doc_id, piece, length).

    Pieces are hash-partitioned into shards, so each shard reflects the corpus's length distribution regardless of
    source, and long documents are spread across shards. Each shard is packed in descending length order, with ties
    broken by doc_id and piece. Pieces in underfilled sequences are then resharded and repacked until they are packed
    in a single shard or the sequence count stops decreasing. Duplicate rows are preserved.
    """

    def allocate_shard_ids(n_pieces: int, first_id: int) -> range:
        return range(first_id, first_id + max(1, round(n_pieces / config.shard_pieces)))

    input_pieces = materialize(pieces.drop("sequence_id", "offset"))
    shard_ids = allocate_shard_ids(input_pieces.count(), 0)
    packed = _pack_shards(input_pieces, shard_ids, config)
    finalised = []
    while len(shard_ids) > 1:
        packed = packed if finalised else materialize(packed)
        underfilled = materialize(_find_underfilled_sequences(packed, config))
        n_sequences, n_pieces = underfilled.agg(F.count("*"), F.sum("pieces")).first()
        if n_sequences < 2:
            break
        shard_ids = allocate_shard_ids(n_pieces, shard_ids.stop)
        pieces_to_repack = packed.join(underfilled, "sequence_id", "left_semi").drop(
            "sequence_id", "offset"
        )
        repacked = materialize(_pack_shards(pieces_to_repack, shard_ids, config))
        if repacked.select("sequence_id").distinct().count() >= n_sequences:
            break
        finalised.append(packed.join(underfilled, "sequence_id", "left_anti"))
        packed = repacked
    return reduce(lambda acc, df: acc.unionByName(df), finalised, packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: doc_ids, lengths and concatenated ids, in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", "pieces.doc_id", "pieces.length", token_ids
    ).toDF("sequence_id", "doc_ids", "lengths", "ids")
