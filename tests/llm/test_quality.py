"""Test the held-out accuracy of the quality ranking and which inputs affect its scores."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmill.llm import jobs
from seriesmill.llm.quality import (
    ACCEPT_THRESHOLD,
    fit_preferences,
    rank_by_labels,
    rank_by_preferences,
    extract_text_features,
)
from seriesmill.llm.tables import read_table
from tests.llm.support import DOCS_WITH_IDS, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, tables):
    return (
        jobs.quality_scores(spark, tables)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_recovers_known_model_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    weights = fit_preferences(
        differences * np.where(first_wins, 1, -1)[:, None], penalty=1e-4
    )
    np.testing.assert_allclose(weights, true_weights, atol=0.08)


def test_classifies_held_out_documents_accurately(scores, texts, sql):
    assert list(scores.doc_id) == list(texts) and scores.score.between(0, 1).all()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    labelled = scores[scores.held_out].merge(sql("from labels").to_pandas())
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() >= 0.9


def test_scores_ignore_held_out_labels_extra_columns_and_partitioning(
    spark, tables, scores, tmp_path
):
    flipped = F.when(jobs.held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    read_table(spark, tables, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = (
        read_table(spark, tables, "documents").select("doc_id", "text").repartition(5)
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    rescored = (
        jobs.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    np.testing.assert_allclose(rescored.score, scores.score, atol=1e-9)


def test_preferences_set_ranking_and_quantile_sets_rejection_rate(spark):
    df = documents(
        spark,
        [
            (n, generate_text(n, 200 - n) + " " + generate_text(-n, n).upper())
            for n in range(0, 200, 2)
        ],
    )
    pairs = [*((n + 40, n) for n in range(0, 160, 2)), (None, 2), (4, 999)]
    ranked = rank_by_preferences(
        df, spark.createDataFrame(pairs, "winner_id long, loser_id long"), 0.25
    ).toPandas()
    assert ranked.utility.corr(ranked.doc_id) > 0.95
    assert (~ranked.accepted).sum() == 25 and ranked.doc_id[~ranked.accepted].max() < 70


def test_learns_single_negative_label_under_class_imbalance(spark):
    # Synthetic data: one spam document, and the same ordinary sentence for all others.
    text_expr = (
        "if(id = 7, '$$$ BUY NOW !!!', 'The river runs past the old mill.') as text"
    )
    df = spark.range(70_000).selectExpr(
        "id as doc_id", text_expr, "int(id != 7) as quality"
    )
    assert [
        row.doc_id for row in rank_by_labels(df, df).where("not accepted").collect()
    ] == [7]


def test_large_preference_set_matches_local_fit_on_all_pairs(spark):
    df = documents(
        spark,
        [
            (n, generate_text(n, 200 - n) + " " + generate_text(-n, n).upper())
            for n in range(200)
        ],
    )
    pairs = spark.range(120_000).selectExpr(
        "pmod(hash(id), 200) as winner_id", "id % 150 as loser_id"
    )
    features = np.stack(
        extract_text_features(df).toPandas().sort_values("doc_id").features
    ).astype(float)
    winners, losers = features[pairs.toPandas().to_numpy().T]
    scale = 0.02 + np.vstack([winners, losers]).std(axis=0)
    weights = fit_preferences((winners - losers) / scale, penalty=1e-2) / scale
    ranked = rank_by_preferences(df, pairs, 0.25).toPandas().sort_values("doc_id")
    np.testing.assert_allclose(ranked.utility, features @ weights, atol=1e-8)


def test_scores_edge_case_rows(spark, awkward):
    labels = spark.createDataFrame(
        [(10, 1), (12, 1), (12, 1), (11, 0), (5, None), (None, 1), (99, 0)],
        LABEL_SCHEMA,
    )
    rows = sorted(rank_by_labels(awkward, labels).collect())
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in DOCS_WITH_IDS]
    score_by_id = {row.doc_id: row.score for row in rows}
    assert all(0 <= value <= 1 for value in score_by_id.values())
    assert (
        score_by_id[7] == score_by_id[-3]
        and score_by_id[12] == score_by_id[2**62] >= ACCEPT_THRESHOLD > score_by_id[11]
    )


@pytest.mark.parametrize("labels", [[], [(5, 0), (6, 0)]])
def test_accepts_all_documents_without_preference_pairs(
    spark, awkward, nothing, labels
):
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert [row.accepted for row in rank_by_labels(awkward, labels_df).collect()] == [
        True
    ] * len(DOCS_WITH_IDS)
    assert rank_by_labels(nothing, labels_df).count() == 0
