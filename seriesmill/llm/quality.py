"""Document quality ranking with a Bradley-Terry model trained on pairwise preferences.

A document's utility is linear in its text features, and one document is preferred to another with probability
sigmoid(utility difference). Documents below a utility quantile are rejected. Training uses all labels and preferences
without sampling: each optimisation step is one pass over the data, and tasks return only fixed-size aggregates.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.kernels import to_lists, to_matrix, to_vector, tree_reduce
from seriesmill.llm.documents import select_texts_parallel
from seriesmill.llm.ragged import (
    hash_spans,
    mix64,
    bounds_to_row_indices,
    find_runs,
    rebatch_by_text_size,
    to_bytes,
)
from seriesmill.operators.timeline import Timeline
from seriesmill.runtime import materialize

ACCEPT_THRESHOLD = 0.7
# The fraction of a text in each of these character classes is used as a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`|~",
    "\"'()-/:;[]{}",
    "\n",
)
_CHARACTER_CLASS_LOOKUP = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)
_N_WORD_FEATURES = 5
N_FEATURES = 2 * (len(_CHARACTER_CLASSES) + _N_WORD_FEATURES) + 2
_MIN_PAIRS_PER_DOCUMENT = 4
_RANKING_PENALTY = 1e-2
_CALIBRATION_PENALTY = 1e-7
_MIN_FEATURE_SCALE = 0.02
_UTILITY_STEP, _UTILITY_LIMIT = 0.0005, 50.0


def _compute_features(texts: pa.Array) -> np.ndarray:
    """Compute character class ratios, short, long and repeated word ratios, their square roots, and length features."""
    data, bounds = to_bytes(texts)
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    starts, ends = find_runs(data > ord(" "), bounds)
    word_hashes = hash_spans(data, starts, ends)
    word_bounds = np.searchsorted(starts, bounds)
    row_indices = bounds_to_row_indices(word_bounds)
    n_words = np.diff(word_bounds)

    def find_duplicate_hash_rows(
        hashes: np.ndarray, hash_rows: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(hash_rows.view(np.uint64) << 40 | hashes >> 24)
        return (keys[1:][keys[1:] == keys[:-1]] >> 40).view(np.int64)

    within_text = row_indices[2:] == row_indices[:-2]
    trigram_hashes = (
        mix64(mix64(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    rows_by_feature = (
        row_indices[ends - starts <= 3],
        row_indices[ends - starts > 15],
        row_indices[1:][
            (word_hashes[1:] == word_hashes[:-1])
            & (row_indices[1:] == row_indices[:-1])
        ],
        find_duplicate_hash_rows(word_hashes, row_indices),
        find_duplicate_hash_rows(
            trigram_hashes[within_text], row_indices[2:][within_text]
        ),
    )
    word_counts = np.stack(
        [np.bincount(rows, minlength=len(texts)) for rows in rows_by_feature], axis=1
    )
    character_ratios = (
        byte_counts @ _CHARACTER_CLASS_LOOKUP / np.maximum(np.diff(bounds), 1)[:, None]
    )
    ratios = np.hstack(
        [character_ratios, word_counts / np.maximum(n_words, 1)[:, None]]
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(n_words) / 10, 1 / (1 + n_words)]
    )


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` of its full text. Feature values range from 0 to about 1."""

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = to_lists(_compute_features(batch["text"]).astype(np.float32))
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    return select_texts_parallel(documents).mapInArrow(
        featurise_batches, "doc_id long, features array<float>"
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _loss_sums(differences: np.ndarray, weights: np.ndarray) -> tuple:
    """Return the row count and the total logistic loss with its gradient and Hessian."""
    margins = differences @ weights
    error_probs = _sigmoid(-margins)
    hessian = (differences.T * (error_probs * (1 - error_probs))) @ differences
    return (
        len(differences),
        np.logaddexp(0, -margins).sum(),
        -error_probs @ differences,
        hessian,
    )


def _minimise(
    loss_sums_fn: Callable[[np.ndarray], tuple], n_features: int, penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised mean loss by damped Newton steps. ``loss_sums_fn`` maps weights to ``_loss_sums``."""

    def evaluate_objective(
        candidate: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        count, *sums = loss_sums_fn(candidate)
        l2_terms = (
            penalty / 2 * candidate @ candidate,
            penalty * candidate,
            penalty * np.eye(n_features),
        )
        return tuple(
            total / max(count, 1) + l2_term for total, l2_term in zip(sums, l2_terms)
        )

    weights = np.zeros(n_features)
    loss, gradient, hessian = evaluate_objective(weights)
    while gradient @ (step := np.linalg.solve(hessian, gradient)) >= 1e-12:
        while (trial := evaluate_objective(weights - step))[0] > loss:
            step /= 2
        weights, (loss, gradient, hessian) = weights - step, trial
    return weights


def fit_preferences(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights that minimise the L2-regularised mean logistic loss on winner-minus-loser feature differences."""
    return _minimise(
        lambda weights: _loss_sums(differences, weights), differences.shape[1], penalty
    )


def _sum_over_batches(
    df: DataFrame, aggregate_fn: Callable[[pa.RecordBatch], tuple]
) -> tuple | None:
    return tree_reduce(df, lambda batch: [("all", aggregate_fn(batch))]).get("all")


def _fit_table(
    df: DataFrame,
    differences_fn: Callable[[pa.RecordBatch], np.ndarray],
    n_features: int,
    penalty: float,
) -> np.ndarray:
    """Fit as in ``fit_preferences`` over a non-empty DataFrame, applying ``differences_fn`` to each batch."""

    def compute_loss_sums(weights: np.ndarray) -> tuple:
        return _sum_over_batches(
            df, lambda batch: _loss_sums(differences_fn(batch), weights)
        )

    return _minimise(compute_loss_sums, n_features, penalty)


def _fit_ranking(
    pairs: DataFrame, winner_features: DataFrame, loser_features: DataFrame
) -> np.ndarray:
    """Fit ranking weights on all (winner_id, loser_id) ``pairs``, given an (id, features) DataFrame for each side.

    Features are scaled before regularisation so that small but informative ratios still contribute.
    """
    for side, features in (("winner", winner_features), ("loser", loser_features)):
        pairs = pairs.join(features.toDF(f"{side}_id", side), f"{side}_id")

    def compute_moments(batch: pa.RecordBatch) -> tuple:
        stacked = np.vstack([to_matrix(batch["winner"]), to_matrix(batch["loser"])])
        return len(stacked), stacked.sum(axis=0), np.square(stacked).sum(axis=0)

    def compute_scaled_differences(batch: pa.RecordBatch) -> np.ndarray:
        return (to_matrix(batch["winner"]) - to_matrix(batch["loser"])) / scale

    pair_features = materialize(pairs.select("winner", "loser"))
    if not (totals := _sum_over_batches(pair_features, compute_moments)):
        return np.zeros(N_FEATURES)
    count, sums, sum_squares = totals
    scale = _MIN_FEATURE_SCALE + np.sqrt(
        np.maximum(sum_squares / count - np.square(sums / count), 0)
    )
    return (
        _fit_table(
            pair_features, compute_scaled_differences, N_FEATURES, _RANKING_PENALTY
        )
        / scale
    )


def _fit_labels(labelled: DataFrame, n_positive: int, n_negative: int) -> np.ndarray:
    """Fit weights that rank positive (quality 1) documents above negative (quality 0) ones.

    Each document appears in at least ``_MIN_PAIRS_PER_DOCUMENT`` pairs with the other class, assigned in ``draw`` order.
    """
    spark = labelled.sparkSession
    max_class_size = max(n_positive, n_negative)
    numbered = Timeline.at_most(spark, max_class_size, ["quality"], "draw").number(
        labelled
    )
    positives, negatives = (
        numbered.filter(F.col("quality") == label).select("pos", "features")
        for label in (1, 0)
    )
    pair_ids = spark.range(_MIN_PAIRS_PER_DOCUMENT * max_class_size)
    pairs = pair_ids.selectExpr(
        f"(id div {_MIN_PAIRS_PER_DOCUMENT}) % {n_positive} as winner_id",
        f"id % {n_negative} as loser_id",
    )
    return _fit_ranking(pairs, positives, negatives)


def _utility(weights: np.ndarray) -> Column:
    dot_product = F.expr(
        " + ".join(
            f"features[{index}] * {weight:.17e}D"
            for index, weight in enumerate(weights)
        )
    )
    return F.least(
        F.greatest(dot_product, F.lit(-_UTILITY_LIMIT)), F.lit(_UTILITY_LIMIT)
    )


def _score_documents(
    features: DataFrame, weights: np.ndarray, rejection_rate_fn: Callable[..., float]
) -> DataFrame:
    """Score documents against the utility quantile that ``rejection_rate_fn`` selects from a fixed-width histogram."""
    doc_utilities = features.select("doc_id", _utility(weights).alias("utility"))
    histogram = (
        doc_utilities.groupBy(F.rint(F.col("utility") / _UTILITY_STEP).alias("bin"))
        .count()
        .toArrow()
        .sort_by("bin")
    )
    utilities = to_vector(histogram["bin"]) * _UTILITY_STEP
    counts = to_vector(histogram["count"])
    threshold = 0.0
    if len(counts):
        n_rejected_bins = np.searchsorted(
            counts.cumsum(), rejection_rate_fn(utilities, counts) * counts.sum() + 0.5
        )
        padded = np.concatenate([[utilities[0] - 1], utilities, [utilities[-1] + 1]])
        threshold = float(padded[n_rejected_bins : n_rejected_bins + 2].mean())
    score = 1 / (
        1
        + F.exp(
            threshold
            - math.log(ACCEPT_THRESHOLD / (1 - ACCEPT_THRESHOLD))
            - F.col("utility")
        )
    )
    return doc_utilities.withColumns(
        {"score": score, "accepted": score >= ACCEPT_THRESHOLD}
    )


def rank_by_preferences(
    documents: DataFrame, preferences: DataFrame, rejection_rate: float
) -> DataFrame:
    """Train on all (winner_id, loser_id) preferences and reject the bottom ``rejection_rate`` fraction of documents.

    Returns doc_id, utility, score and accepted for every row with a non-null id, including duplicates. The score
    increases with utility from 0 to 1 and equals ``ACCEPT_THRESHOLD`` at the cutoff quantile. Documents tied at the
    cutoff are all accepted. Null texts are scored as empty. Pairs with a null or unknown id are ignored; with no pairs,
    all documents tie. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    features = materialize(extract_text_features(documents))
    weights = _fit_ranking(
        preferences.select("winner_id", "loser_id"), features, features
    )
    return _score_documents(features, weights, lambda *_: rejection_rate)


def rank_by_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank as in ``rank_by_preferences``, with pairs built from all (doc_id, quality) labels, preferring 1 over 0.

    The rejection rate is the expected fraction of low-quality documents in the corpus, estimated by calibrating the
    utilities against the labels. Null labels are ignored. If only one class is present, all documents are accepted.
    """
    features = materialize(extract_text_features(documents))
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    joined = features.join(valid_labels, "doc_id")
    labelled = materialize(
        joined.select("features", "quality", F.xxhash64(*joined.columns).alias("draw"))
    )
    n_positive, n_negative = labelled.agg(
        *(F.count_if(F.col("quality") == label) for label in (1, 0))
    ).first()
    if not n_positive or not n_negative:
        return _score_documents(features, np.zeros(N_FEATURES), lambda *_: 0.0)
    weights = _fit_labels(labelled, n_positive, n_negative)

    def build_calibration_inputs(batch: pa.RecordBatch) -> np.ndarray:
        inputs = np.column_stack(
            [to_matrix(batch["features"]) @ weights, np.ones(batch.num_rows)]
        )
        return inputs * np.where(to_vector(batch["quality"]) == 1, -1, 1)[:, None]

    slope, intercept = _fit_table(
        labelled.drop("draw"), build_calibration_inputs, 2, _CALIBRATION_PENALTY
    )

    def estimate_negative_rate(utilities: np.ndarray, counts: np.ndarray) -> float:
        return np.average(_sigmoid(slope * utilities + intercept), weights=counts)

    return _score_documents(features, weights, estimate_negative_rate)
