"""Tests that each corpus pipeline stage removes the expected documents and handles edge-case input."""

import random

import pytest

import corpus_pipeline
from seriesmill.llm.tables import read_table
from seriesmill.runtime import materialize
from tests.llm.support import EDGE_CASE_DOCS, documents

FIRST_INJECTED_ID = 10_000


def test_each_stage_removes_expected_documents(spark, tables, sql):
    labelled = sql(
        "select doc_id, text, quality from documents join labels using (doc_id) order by doc_id"
    ).to_pylist()
    benchmark_text = sql("from benchmark order by item_id")["text"][0].as_py()
    # Synthetic documents sampled from the words of high-quality ones: a long one, a short one, a low-quality one,
    # an exact duplicate (ignoring whitespace), a near-duplicate and one with benchmark contamination.
    words = " ".join(row["text"] for row in labelled if row["quality"]).split(" ")
    rng = random.Random(0)
    long_text, short_text, clean_prefix = (
        " ".join(rng.choices(words, k=n_words)) for n_words in (4000, 300, 300)
    )
    low_quality_text = short_text.upper().replace(" ", "!! ")
    injected_texts = [
        long_text,
        short_text,
        low_quality_text,
        short_text.replace(" ", " \t", 1),
        f"{long_text} so",
        f"{clean_prefix} {benchmark_text}",
    ]
    edge_case_rows = [
        (doc_id and doc_id + 20_000, text) for doc_id, text in EDGE_CASE_DOCS
    ]
    rows = [
        *((row["doc_id"], row["text"]) for row in labelled),
        *enumerate(injected_texts, FIRST_INJECTED_ID),
        *edge_case_rows,
    ]
    docs, removed_by_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = set(docs.collect()), materialize(stage(spark, docs, tables))
        assert (
            docs.dtypes == documents(spark, []).dtypes
            and set(docs.collect()) <= input_rows
        )
        removed_by_stage.append(
            [
                row.doc_id - FIRST_INJECTED_ID
                for row in input_rows - set(docs.collect())
                if row.text in injected_texts
            ]
        )
    assert removed_by_stage == [[2], [3], [4], [5]]
    retained_ids = sorted(row.doc_id for row in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert (
        sorted(row.doc_id for row in packed.filter("piece = 0").collect())
        == sorted(set(retained_ids))
        == retained_ids
    )


def test_pipeline_retains_clean_documents_without_duplicates(spark, tables, texts, sql):
    retained_ids = {row.doc_id for row in corpus_pipeline.run(spark, tables).collect()}
    benchmark_texts = sql("from benchmark")["text"].to_pylist()
    assert (
        len({" ".join(texts[doc_id].split()) for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(texts)
    )
    assert not any(
        benchmark_text in texts[doc_id]
        for doc_id in retained_ids
        for benchmark_text in benchmark_texts
    )
    low_quality_ids = set(sql("from labels where quality = 0")["doc_id"].to_pylist())
    assert len(retained_ids & low_quality_ids) <= 0.05 * len(low_quality_ids)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, tables, stage):
    assert (
        stage(
            spark, materialize(read_table(spark, tables, "documents").limit(0)), tables
        ).count()
        == 0
    )
