"""Test vector best-fit packing against a reference implementation, and check invariants of packed corpora."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesmill.llm import jobs
from seriesmill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenise_into_pieces,
    pack_pieces,
)
from tests.llm.support import DOCS_WITH_IDS


def reference_best_fit(lengths, packing):
    bins, assignments = [], []

    def utilisation(members):
        return (
            np.array([sum(members), len(members), sum(n * n for n in members)])
            / packing.capacity
        )

    for length in lengths:
        costs = {}
        for bin_id, members in enumerate(bins):
            remaining = 1 - utilisation([*members, length])
            if remaining.min() >= 0:
                terms = (
                    remaining**2
                    if packing.rule == "norm"
                    else -(1 - utilisation(members)) * utilisation([length])
                )
                costs[bin_id] = terms @ packing.weights
        assignments.append(min(costs, key=costs.get, default=len(bins)))
        bins += [[]] * (not costs)
        bins[assignments[-1]].append(length)
    return assignments


def expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def assert_gapless(packed, max_tokens):
    pieces = packed.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (pieces.offset == ends - pieces.length).all() and ends.max() <= max_tokens


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 11), min_size=1, max_size=40),
    st.sampled_from(["norm", "dot"]),
)
def test_bin_assignments_match_reference_best_fit(lengths, rule):
    packing = PackingConfig(
        tokens=16, documents=4, attention=128, rule=rule, weights=(1.0, 0.25, 0.5)
    )
    assert pack_best_fit(np.array(lengths), packing)[0].tolist() == reference_best_fit(
        lengths, packing
    )


@pytest.mark.parametrize(
    ("packing", "sequences"),
    [
        (PackingConfig(tokens=12), [0, 0, 0, 1]),
        (PackingConfig(tokens=12, documents=2), [0, 0, 1, 1]),
        (PackingConfig(tokens=12, attention=31), [0, 1, 2, 3]),
    ],
)
def test_enforces_each_capacity_limit(packing, sequences):
    assert pack_best_fit(np.array([4, 4, 4, 4]), packing)[0].tolist() == sequences


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit(np.array([9]), PackingConfig(tokens=10, attention=80))
    with pytest.raises(ValueError, match="norm or dot"):
        PackingConfig(rule="first")


def test_sample_packing_is_lossless_and_near_optimal(spark, tables, texts):
    packed = jobs.packed_documents(spark, tables).toPandas()
    assert list(packed) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in expected_pieces(texts.items(), 4096)
    ]
    assert sorted(packed.iloc[:, :5].itertuples(index=False)) == expected
    assert_gapless(packed, 4096)
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 4096) + 1


def test_edge_case_rows_are_packed_in_shards_and_assembled(awkward):
    pieces = tokenise_into_pieces(
        awkward,
        jobs.resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        max_tokens=512,
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'extra' as offset"),
        PackingConfig(512, documents=3, shard_pieces=50),
    )
    packed_pdf = packed.toPandas()
    assert sorted(packed_pdf.iloc[:, :5].itertuples(index=False)) == sorted(
        expected_pieces(DOCS_WITH_IDS, 512)
    )
    assert_gapless(packed_pdf, 512)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert max(len(row.doc_ids) for row in sequences.values()) == 3
    for piece in packed_pdf.itertuples():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


def test_under_filled_sequences_are_repacked_across_shards(spark):
    pieces = spark.range(600).selectExpr(
        "id as doc_id", "0 as piece", "1 + id % 7 as length"
    )
    packed = pack_pieces(pieces, PackingConfig(tokens=64, shard_pieces=50)).toPandas()
    assert list(packed) == [*pieces.columns, "sequence_id", "offset"] and sorted(
        packed.doc_id
    ) == list(range(600))
    assert_gapless(packed, 64)
    assert packed.sequence_id.nunique() == math.ceil(packed.length.sum() / 64)


def test_empty_input_returns_no_sequences(nothing):
    assert jobs.build_packing_plan(nothing).count() == 0
