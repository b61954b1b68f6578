"""Store a corpus as a single entropy-coded stream of token ids, sorted by ascending ``doc_id``.

The output directory holds two Parquet tables. ``frequencies`` is the rANS frequency table for the whole corpus.
``blocks`` has one row per batch of whole documents: its stream offset, document metadata and a ``rans.Block``. Blocks
are partitioned into shards numbered in stream order. Each block decodes independently given the frequency table, so
reading needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seriesmill.kernels import iter_single_rows, tree_reduce
from seriesmill.llm.documents import select_texts
from seriesmill.llm.ragged import lengths_to_bounds, to_binary, to_bytes
from seriesmill.llm.rans import CHECKPOINT_IDS, Block, RansCoder, scale_counts
from seriesmill.llm.tokenizing import SharedTokenizer
from seriesmill.runtime import scratch_folder, estimate_partition_count

BLOCK_IDS = 1 << 20
_FREQUENCIES_SCHEMA = "id long, frequency long"
_DOCUMENTS_SCHEMA = "start long, doc_ids array<long>, lengths array<long>"
_BLOCKS_SCHEMA = f"""{_DOCUMENTS_SCHEMA}, n_tokens long, stretch long, states binary, positions array<long>, checksums array<long>,
    words binary"""
# Rows can be several megabytes, so Parquet must check its buffer size after every row.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_FAST_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def _are_disjoint(id_ranges: Iterable[Sequence[int]]) -> bool:
    """Return whether the id ranges are disjoint. The first two entries of each are its inclusive bounds."""
    return all(
        previous[1] < current[0] for previous, current in pairwise(sorted(id_ranges))
    )


def _iter_candidate_shardings(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield candidate ``shard`` assignments, cheapest first. Each shard is a disjoint id range within one partition.

    Input files written in id order already meet this requirement, so their texts need no shuffle.
    """
    split_id = F.xxhash64(
        F.spark_partition_id(), F.input_file_name(), F.input_file_block_start()
    )
    # Input file metadata is unavailable for rows produced by a join.
    with suppress(AnalysisException):
        sharded_by_split = texts.withColumn("shard", split_id)
        shard_stats = (
            texts.select("doc_id", split_id.alias("shard"))
            .groupBy("shard")
            .agg(F.min("doc_id"), F.max("doc_id"))
        )
        id_ranges = shard_stats.drop("shard").collect()
        if len(
            id_ranges
        ) >= texts.sparkSession.sparkContext.defaultParallelism and _are_disjoint(
            id_ranges
        ):
            yield sharded_by_split
    yield texts.repartitionByRange(
        estimate_partition_count(texts), "doc_id"
    ).withColumn("shard", F.spark_partition_id().cast("long"))


def _batch_documents(
    encoded_batches: Iterable[tuple], block_ids: int
) -> Iterator[list[tuple]]:
    """Yield single-shard batches of (shard, doc_id, ids) with at most ``block_ids`` tokens, or one oversized document."""
    batch, n_tokens = [], 0
    for rows, ids, bounds in encoded_batches:
        shards, doc_ids = (
            rows[name].to_numpy().tolist() for name in ("shard", "doc_id")
        )
        for shard, doc_id, (start, end) in zip(
            shards, doc_ids, pairwise(bounds.tolist())
        ):
            if batch and (shard != batch[0][0] or n_tokens + end - start > block_ids):
                yield batch
                batch, n_tokens = [], 0
            batch.append((shard, doc_id, ids[start:end]))
            n_tokens += end - start
    if batch:
        yield batch


def _build_raw_blocks(
    sharded_texts: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    block_ids: int,
    id_type: np.dtype,
) -> DataFrame:
    """Tokenise texts into raw blocks, with ``start`` offsets relative to their shard."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offsets: Counter[int] = Counter()
        for doc_batch in _batch_documents(tokenizer.encode(batches, end_id), block_ids):
            (shard, *_), doc_ids, ids = zip(*doc_batch)
            row = {
                "shard": shard,
                "start": shard_offsets[shard],
                "doc_ids": doc_ids,
                "lengths": [len(tokens) for tokens in ids],
            }
            yield pa.RecordBatch.from_pylist(
                [{**row, "ids": np.concatenate(ids).astype(id_type).tobytes()}]
            )
            shard_offsets[shard] += sum(row["lengths"])

    return sharded_texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        tokenise, f"shard long, {_DOCUMENTS_SCHEMA}, ids binary"
    )


def _count_ids(raw_blocks: DataFrame, id_count: int, id_type: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield "ids", (
            np.bincount(to_bytes(batch["ids"])[0].view(id_type), minlength=id_count),
        )

    return tree_reduce(raw_blocks.select("ids"), count_batch).get(
        "ids", [np.zeros(id_count, np.int64)]
    )[0]


def _write_encoded_blocks(
    raw_blocks: DataFrame,
    shards: Sequence[Row],
    frequencies: np.ndarray,
    id_type: np.dtype,
    checkpoint_ids: int,
    path: str,
) -> None:
    """Encode and write blocks without a shuffle. ``shards`` lists each ``shard`` and its ``n_tokens`` in stream order."""
    spark = raw_blocks.sparkSession
    offsets = accumulate((row.n_tokens for row in shards), initial=0)
    broadcast_state = spark.sparkContext.broadcast(
        (frequencies, dict(zip((row.shard for row in shards), enumerate(offsets))))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(broadcast_state.value[0])
        shard_lookup = broadcast_state.value[1]
        for row in iter_single_rows(batches):
            metadata = row.drop_columns("ids").to_pylist()[0]
            shard_index, shard_offset = shard_lookup[metadata["shard"]]
            block = coder.encode(to_bytes(row["ids"])[0].view(id_type), checkpoint_ids)
            metadata.update(shard=shard_index, start=shard_offset + metadata["start"])
            yield pa.RecordBatch.from_pylist([metadata | block._asdict()])

    encoded = raw_blocks.mapInArrow(encode, f"shard long, {_BLOCKS_SCHEMA}").withColumn(
        "shard", F.format_string("%08d", "shard")
    )
    writer = (
        encoded.sortWithinPartitions("shard", "start")
        .write.options(**_LARGE_ROW_OPTIONS)
        .partitionBy("shard")
    )
    writer.parquet(f"{path}/blocks", compression="none")
    # Write the frequency table last so that the output of an interrupted write cannot be read.
    used_ids = np.flatnonzero(frequencies)
    frequency_table = spark.createDataFrame(
        pa.table({"id": used_ids, "frequency": frequencies[used_ids]}),
        _FREQUENCIES_SCHEMA,
    )
    frequency_table.coalesce(1).write.parquet(f"{path}/frequencies")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    checkpoint_ids: int = CHECKPOINT_IDS,
) -> None:
    """Tokenise every text, append ``end_id`` to it and write the stream to ``path``, which must be unused.

    A null or empty text produces only ``end_id``, and a text with more than ``block_ids`` tokens gets its own block.
    Rows with a duplicate ``doc_id`` are all written, ordered by text; rows with a null ``doc_id`` are dropped. Empty
    input produces an empty stream. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    id_count = max(tokenizer.id_count, end_id + 1)
    id_type = np.min_scalar_type(id_count - 1)
    for sharded_texts in _iter_candidate_shardings(select_texts(documents)):
        with scratch_folder(spark, "tokens") as staging_dir:
            blocks = _build_raw_blocks(
                sharded_texts, tokenizer, end_id, block_ids, id_type
            )
            blocks.write.options(
                **_LARGE_ROW_OPTIONS, **_FAST_COMPRESSION_OPTIONS
            ).parquet(f"{staging_dir}/blocks")
            raw_blocks = spark.read.schema(blocks.schema).parquet(
                f"{staging_dir}/blocks"
            )
            docs_by_shard = raw_blocks.select(
                "shard", F.inline(F.arrays_zip("doc_ids", "lengths"))
            ).groupBy("shard")
            shard_stats = docs_by_shard.agg(
                F.min("doc_ids"), F.max("doc_ids"), F.sum("lengths").alias("n_tokens")
            )
            shards = sorted(shard_stats.collect(), key=lambda row: row[1])
            # Input splits can differ between scans, so check that the shards actually written are disjoint.
            if _are_disjoint(row[1:] for row in shards):
                frequencies = scale_counts(_count_ids(raw_blocks, id_count, id_type))
                _write_encoded_blocks(
                    raw_blocks, shards, frequencies, id_type, checkpoint_ids, path
                )
                return


def _load_blocks_and_frequencies(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Broadcast]:
    """Load the blocks and broadcast the frequencies as an array with one entry per vocabulary id."""
    table = (
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    frequencies = np.bincount(
        table["id"].to_numpy(), table["frequency"].to_numpy()
    ).astype(np.int64)
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(
        f"{path}/blocks"
    ), spark.sparkContext.broadcast(frequencies)


def _block(row: pa.RecordBatch) -> Block:
    return Block(**row.select(Block._fields).to_pylist()[0])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: doc_id, start (stream offset), n_tokens and ids (little-endian uint32)."""
    blocks, frequencies = _load_blocks_and_frequencies(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies.value)
        for row in iter_single_rows(batches):
            lengths = row["lengths"].flatten()
            bounds = lengths_to_bounds(lengths.to_numpy())
            ids = to_binary(coder.decode(_block(row)), bounds).cast(pa.binary())
            columns = [
                row["doc_ids"].flatten(),
                row["start"][0].as_py() + bounds[:-1],
                lengths,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read a non-empty stream range as one (start, ids) row per block, decoding each from its nearest checkpoint."""
    blocks, frequencies = _load_blocks_and_frequencies(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies.value)
        for row in iter_single_rows(batches):
            block_start = row["start"][0].as_py()
            ids = coder.decode(
                _block(row), max(start - block_start, 0), stop - block_start
            )
            yield pa.record_batch(
                {"start": [max(start, block_start)], "ids": [ids.tobytes()]}
            )

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    return blocks.filter(overlaps).mapInArrow(decode, "start long, ids binary")
