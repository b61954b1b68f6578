"""Test tokenisation against the uncached tokenizer, and round trips through entropy coding and token files."""

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from seriesmill.llm import jobs, token_files, tokenizing
from seriesmill.llm.rans import RansCoder, scale_counts
from seriesmill.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from seriesmill.llm.tokenizing import CachingEncoder
from seriesmill.runtime import save
from tests.llm.support import DOCS_WITH_IDS, get_physical_plan
from tests.support import column_values

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *"aZ1 ,.'s!-(%\n\t\x1cé\u0301\u00a0\u0085\u2003\u3000漢😀Σİ",
    "  ",
    "'re",
    " the",
    "<|endoftext|>",
]


@cache
def plain(name):
    return Tokenizer.from_file(jobs.resolve_tokenizer_path(name))


@cache
def caching(name):
    return CachingEncoder(plain(name).to_str(), cache_bytes=4000)


def reference_token_ids(text, name=VOCABULARIES[0]):
    return plain(name).encode(text, add_special_tokens=False).ids


def split(ids, bounds):
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_caching_encoder_matches_full_text_encoding(name, texts):
    assert split(*caching(name).encode(pa.array(texts))) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_text_is_not_chunked_with_prepend_normalizer():
    tokenizer = Tokenizer.from_str(plain(VOCABULARIES[0]).to_str())
    tokenizer.normalizer = normalizers.Prepend("#")
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["one, two three"]))
    assert ids.tolist() == tokenizer.encode("one, two three").ids


def test_shared_tokenizer_is_built_lazily_on_id_count_access(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(tokenizing, "Tokenizer")
        shared = tokenizing.SharedTokenizer(
            spark, jobs.resolve_tokenizer_path(VOCABULARIES[1])
        )
    assert shared.id_count == plain(VOCABULARIES[1]).get_vocab_size()


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 70_000) | st.just(3), min_size=1, max_size=700),
    st.integers(1, 600),
    st.data(),
)
def test_any_block_range_round_trips(ids, checkpoint_ids, data):
    coder = RansCoder(scale_counts(np.bincount(ids)))
    block = coder.encode(np.array(ids), checkpoint_ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert coder.decode(block).tolist() == ids
    assert coder.decode(block, start, stop).tolist() == ids[start:stop]


def test_encoded_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.3, 600_000) % 50_000
    counts = np.bincount(ids)
    coder = RansCoder(scale_counts(counts))
    block = coder.encode(ids)
    assert len(block.positions) == 3
    assert (
        8 * len(block.words + block.states)
        < 1.06 * -np.log2(counts[ids] / len(ids)).sum()
    )
    np.testing.assert_array_equal(coder.decode(block), ids)


def test_corruption_is_detected_and_confined_to_its_checkpoint_interval():
    ids = np.random.default_rng(1).integers(0, 100, 4096)
    coder = RansCoder(scale_counts(np.bincount(ids, minlength=101)))
    block = coder.encode(ids, checkpoint_ids=1024)
    # Deliberately corrupt the first words of the stream.
    corrupted = block._replace(words=bytes(8) + block.words[8:])
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(corrupted)
    np.testing.assert_array_equal(coder.decode(corrupted, 1024), ids[1024:])
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(np.array([100]))


def test_sample_round_trips_through_token_files(spark, tables, texts, tmp_path):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(jobs.export_token_ids(spark, tables, str(tmp_path)).collect())
        == expected
    )
    assert (
        start
        < sum(file.stat().st_size for file in tmp_path.glob("blocks/*/*.parquet"))
        < 1.3 * start
    )


def test_edge_case_rows_round_trip_through_small_blocks(spark, awkward, tmp_path):
    tokenizer_path = jobs.resolve_tokenizer_path(VOCABULARIES[0])
    write_token_files(
        awkward,
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
        block_ids=200,
        checkpoint_ids=3000,
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*reference_token_ids(text), 70_000]) for doc_id, text in DOCS_WITH_IDS
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    starts = pq.read_table(tmp_path / "blocks")["start"].to_pylist()
    assert starts == sorted(starts) and len(starts) > 4

    stream = b"".join(row.ids for row in rows)
    for start, stop in ((3, 9000), (40_000, 40_001)):
        parts = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert (
            parts[0].start == start
            and b"".join(part.ids for part in parts) == stream[4 * start : 4 * stop]
        )


@pytest.mark.parametrize(("file", "stays"), [("id div 10", True), ("id % 9", False)])
def test_shuffles_only_when_file_id_ranges_overlap(spark, tmp_path, file, stays):
    df = spark.range(89, -1, -1, 1).selectExpr(
        "id as doc_id", "repeat('a ', id) as text", f"{file} as file"
    )
    saved_df = save(df, f"{tmp_path}/in", ["file"])
    assert (
        "Exchange"
        not in get_physical_plan(next(token_files._iter_candidate_shardings(saved_df)))
    ) == stays
    for name, input_df in (
        ("plain", saved_df),
        ("joined", saved_df.join(saved_df.select("doc_id"), "doc_id")),
    ):
        write_token_files(
            input_df,
            f"{tmp_path}/{name}",
            jobs.resolve_tokenizer_path(VOCABULARIES[0]),
            end_id=0,
            block_ids=300,
        )
        starts = np.cumsum(
            [0, *(len(reference_token_ids("a " * doc_id)) + 1 for doc_id in range(89))]
        )
        assert (
            column_values(
                read_token_files(spark, f"{tmp_path}/{name}"), "start", "doc_id"
            )
            == starts.tolist()
        )


def test_empty_input_writes_empty_stream(spark, nothing, tmp_path):
    write_token_files(
        nothing, str(tmp_path), jobs.resolve_tokenizer_path(VOCABULARIES[0]), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
