"""Test the latent space against dense linear algebra, and leak detection on injected and perturbed items."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmill.llm import jobs, latent
from seriesmill.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from seriesmill.llm.latent import (
    N_COLUMNS,
    N_TERMS,
    Passages,
    inverse_document_frequencies,
    randomised_svd,
    to_term_ids,
)
from seriesmill.llm.ragged import hash_words
from seriesmill.llm.subsequence import (
    longest_common_subsequence,
    has_contiguous_match,
    build_match_bitmasks,
)
from tests.llm.support import DOCS_WITH_IDS, documents, generate_text

ITEM_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.integers(0, 3), max_size=25)


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    for word in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (np.array(right) == word))
        )
    return row[-1]


def perturb_text(text, fraction, rng):
    """Return the text with a fraction of its words replaced, dropped or followed by a filler word."""
    words = text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = rng.choice(["", "otherwise", f"{words[index]} indeed"])
    return " ".join(words)


def test_word_hashes_ignore_case_whitespace_and_punctuation():
    hashes, bounds = hash_words(
        pa.array(
            [
                "Été, «déjà»—VU2 漢字。",
                "",
                "été déjà\nvu2 漢 字",
                "a" * 16 + "b " + "a" * 17,
            ]
        )
    )
    assert bounds.tolist() == [0, 5, 5, 10, 12]
    assert hashes[:5].tolist() == hashes[5:10].tolist() and len(set(hashes)) == 7


@settings(max_examples=300, deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 5))
def test_lcs_and_contiguous_match_agree_with_reference(item, window, n):
    bitmasks = build_match_bitmasks(item, window)
    pairs = longest_common_subsequence(bitmasks, len(item))
    assert len(pairs) == lcs_length(item, window) and all(
        item[i] == window[j] for i, j in pairs
    )
    assert (np.diff(np.reshape(pairs, (-1, 2)), axis=0) > 0).all()
    ngrams = [
        {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}
        for words in (item, window)
    ]
    assert has_contiguous_match(bitmasks, n) == bool(ngrams[0] & ngrams[1])


def test_idf_counts_each_term_once_per_document(spark):
    idf, n_rows = inverse_document_frequencies(
        documents(spark, enumerate(["a b a", "A c", "", "a"]))
    )
    assert n_rows == 4
    np.testing.assert_allclose(
        idf[to_term_ids(hash_words(pa.array(["a b z"]))[0])],
        np.log([6 / 4, 6 / 2, 6]),
        rtol=1e-6,
    )


def test_randomised_svd_matches_dense_svd(spark):
    topics = [generate_text(seed, 9).split() for seed in range(4)]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(topics[min(n % 7, 3)], k=30)) for n in range(60)]
    idf = np.ones(N_TERMS, np.float32)
    passages = Passages(*hash_words(pa.array(texts)), idf)
    dense = passages.transposed_times(np.eye(len(texts))).T
    assert dense.shape == (60, N_COLUMNS)
    np.testing.assert_allclose(np.linalg.norm(dense, axis=1), 1, rtol=1e-5)
    cosines = passages.cosines(np.arange(60), passages, np.zeros(60, int))
    np.testing.assert_allclose(cosines, dense @ dense[0], atol=1e-5)

    df = spark.createDataFrame(
        [(text, 1.0) for text in texts], "text string, weight double"
    )
    values, basis = randomised_svd(df, idf, rank=4)
    _, exact_values, exact_basis = np.linalg.svd(dense, full_matrices=False)
    np.testing.assert_allclose(values, exact_values[:4], rtol=1e-3)
    np.testing.assert_allclose(
        np.linalg.norm(exact_basis[:4] @ basis, axis=1), 1, rtol=1e-3
    )
    np.testing.assert_allclose(passages.times(basis), dense @ basis, atol=1e-5)


def test_sample_report_matches_brute_force_search(spark, tables, texts, sql):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        row["item_id"]: normalise(row["text"])
        for row in sql("from benchmark order by item_id").to_pylist()
    }
    docs = {doc_id: normalise(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in docs.items()
    }
    rows = jobs.contamination_report(spark, tables).collect()
    assert {row.doc_id: row.item_ids for row in rows} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) == row.coverage for row in rows)


def test_recall_on_perturbed_items_is_close_to_brute_force(spark, texts):
    rng = random.Random(0)
    sources = sorted(
        {
            text
            for text in texts.values()
            if len(set(text.split())) > 150 and "\n" in text
        }
    )
    vocabulary = " ".join(sources).split()
    items = [
        " ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(200)
    ]
    rows = []
    for item, source in zip(items, rng.sample(sources, len(items))):
        words, insert_at = source.split(), rng.randrange(60)
        rows.append(
            " ".join(
                [*words[:insert_at], perturb_text(item, 0.3, rng), *words[insert_at:60]]
            )
        )
    item_words, row_words = (
        [hash_words(pa.array([text]))[0] for text in side] for side in (items, rows)
    )
    expected = {
        (-1 - doc, item)
        for doc, row in enumerate(row_words)
        for item, words in enumerate(item_words)
        if np.isin(words, row).mean() >= 0.7
        and lcs_length(words, row) >= 0.7 * len(words)
    }
    corpus = documents(
        spark, [*texts.items(), *((-1 - doc, row) for doc, row in enumerate(rows))]
    )
    actual = {
        row[:2]
        for row in find_leaks(
            corpus, spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
        ).collect()
    }
    assert len(expected) > 180 and len(actual & expected) >= 0.97 * len(expected)
    assert all(doc_id == -1 - item_id for doc_id, item_id in actual)


def test_finds_all_leaks_of_short_item_in_half_the_corpus(spark):
    item = generate_text(1000, 10)
    rows = [
        (
            n,
            f"{generate_text(n, 20 + n % 16)} {item * (n % 2)} {generate_text(n + 2000, 30)}",
        )
        for n in range(600)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        spark.createDataFrame([(1, item)], ITEM_SCHEMA),
        LeakSearchConfig(rank=32),
    )
    assert sorted(row.doc_id for row in leaks.collect()) == list(range(1, 600, 2))


def test_flags_excerpts_and_answers_but_not_word_overlap(spark):
    long_item = generate_text(100, 300)
    question = generate_text(101, 40)
    rng = random.Random(1)
    partial_question = " ".join(
        word if index % 7 < 4 else "blank"
        for index, word in enumerate(question.split())
    )
    injected = [
        " ".join(long_item.split()[100:125]).upper(),
        f"{partial_question} It is Forty-Two!",
        partial_question,
        " ".join(rng.sample(question.split(), 40)),
        "It is forty two.",
        f"{'spam ' * 30}{generate_text(102, 9)}{' spam' * 30}",
    ]
    rows = [
        (n, f"{generate_text(n, 37)} {text} {generate_text(-n - 1, 50)}")
        for n, text in enumerate(injected + [""] * 40)
    ]
    items = [
        (1, long_item, None),
        (2, question, "forty two"),
        (3, generate_text(102, 9), ""),
    ]
    benchmark = spark.createDataFrame(items, f"{ITEM_SCHEMA}, answer string")
    leaks = sorted(
        find_leaks(
            documents(spark, rows),
            benchmark,
            LeakSearchConfig(rank=32, benchmark_bytes=1000),
        ).collect()
    )
    assert [(row.doc_id, row.item_id, row.verbatim, row.answered) for row in leaks] == [
        (0, 1, True, False),
        (1, 2, False, True),
        (5, 3, True, True),
    ]


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    rows = [(n, generate_text(n, 12)) for n in range(3000)]
    item = generate_text(7, 12)
    fitted_texts = set()
    gram_product = latent._gram_product

    def gram_product_spy(df, *args):
        fitted_texts.update(row.text for row in df.collect())
        return gram_product(df, *args)

    monkeypatch.setattr(latent, "_gram_product", gram_product_spy)
    leaks = find_leaks(
        documents(spark, rows),
        spark.createDataFrame([(1, item)], ITEM_SCHEMA),
        LeakSearchConfig(rank=16),
    )
    assert fitted_texts == {text for _, text in rows} and [
        row.doc_id for row in leaks.collect()
    ] == [7]


def test_drop_contaminated_weights_documents_equally(spark, monkeypatch):
    rows = [(n, generate_text(n, 12)) for n in range(2000)]
    weight_counts = {}
    gram_product = latent._gram_product

    def gram_product_spy(df, *args):
        weight_counts.update(df.groupBy("weight").count().collect())
        return gram_product(df, *args)

    monkeypatch.setattr(latent, "_gram_product", gram_product_spy)
    clean_df = drop_contaminated(
        documents(spark, rows),
        spark.createDataFrame([rows[0]], ITEM_SCHEMA),
        LeakSearchConfig(rank=16),
    )
    assert weight_counts == {1.0: 1, 0.05: 2000}
    assert sorted(clean_df.collect()) == sorted(documents(spark, rows[1:]).collect())


def test_gram_product_collects_one_matrix_in_small_chunks_regardless_of_task_count(
    spark, monkeypatch
):
    texts = [generate_text(n, 200) for n in range(40)]
    idf = np.ones(N_TERMS, np.float32)
    chunk_sizes = []
    texts_df = spark.createDataFrame(
        [(text, 1.0) for text in texts], "text string, weight double"
    ).repartition(4)
    basis = np.random.default_rng(0).standard_normal((N_COLUMNS, 32), np.float32)

    def spy_on_action(action, get_values):
        original_action = getattr(type(texts_df), action)

        def wrapper(df):
            result = original_action(df)
            chunk_sizes.extend(
                len(value)
                for row in get_values(result)
                for value in row
                if isinstance(value, bytes)
            )
            return result

        monkeypatch.setattr(type(texts_df), action, wrapper)

    spy_on_action("collect", iter)
    spy_on_action("toArrow", lambda table: table.to_pydict().values())
    product = latent._gram_product(texts_df, idf, basis)
    assert sum(chunk_sizes) == basis.nbytes and max(chunk_sizes) <= 256 << 10

    passages = Passages(*hash_words(pa.array(texts)), idf)
    expected = passages.transposed_times(
        passages.times(basis) / np.bincount(passages.text)[passages.text, None]
    )
    np.testing.assert_allclose(product, expected, atol=1e-4)


def test_svd_peak_memory_is_small_multiple_of_basis_size(spark):
    df = spark.createDataFrame(
        [(generate_text(n, 30), 1.0) for n in range(200)], "text string, weight double"
    )
    idf = np.ones(N_TERMS, np.float32)
    tracemalloc.start()
    try:
        _, basis = latent.one_pass_svd(df, idf, randomised_svd(df, idf, rank=128)[1])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * basis.nbytes
    np.testing.assert_allclose(basis.T @ basis, np.eye(128), atol=1e-5)


def test_handles_edge_case_documents_and_items(spark, awkward, nothing):
    config = LeakSearchConfig(rank=16)
    suffix = " ".join(generate_text(1, 30_000).split()[-20:])
    benchmark = spark.createDataFrame(
        [(1, suffix), (1, suffix), (None, generate_text(2, 80)), (3, None), (4, "one")],
        ITEM_SCHEMA,
    )
    leaked = {10: [1], 12: [], 2**62: []}
    expected = [
        (n, n in leaked, float(n in leaked), leaked.get(n, []))
        for n, _ in DOCS_WITH_IDS
    ]
    assert sorted(mark_contaminated(awkward, benchmark, config).collect()) == expected
    assert find_leaks(awkward, benchmark.limit(0), config).count() == 0
    assert find_leaks(nothing, benchmark, config).count() == 0
