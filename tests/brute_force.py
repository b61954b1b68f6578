"""Brute-force reference implementations of the models and metrics, written from their definitions without the library."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def matrix(rows) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix, converting nulls to NaN."""
    return np.array([np.array(row, dtype=float) for row in rows])


class ReferenceEncoder:
    """Encoder built from a weights table, evaluated one kernel tap at a time on a batch of equal-length sequences."""

    def __init__(self, weights: pd.DataFrame) -> None:
        self.layers = {
            layer_key: (
                np.array([matrix(kernel) for kernel in rows.kernel]),
                rows.bias.to_numpy(),
            )
            for layer_key, rows in weights.sort_values("out_ch").groupby(
                ["block_no", "layer"]
            )
        }

    def _layer(self, block: int, name: str, inputs: np.ndarray) -> np.ndarray:
        kernel, bias = self.layers[block, name]
        padding = kernel.shape[2] // 2 * 2**block
        padded = np.pad(inputs, ((0, 0), (padding, padding), (0, 0)))
        taps = enumerate(kernel.transpose(2, 1, 0).copy())
        return bias + sum(
            padded[:, j * 2**block :][:, : inputs.shape[1]] @ tap for j, tap in taps
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        def gelu(v):
            return (
                0.5
                * v
                * (1 + np.tanh(math.sqrt(2 / math.pi) * (v + 0.044715 * v * v * v)))
            )

        hidden = self._layer(0, "input", np.nan_to_num(x)) * ~np.isnan(x).any(
            2, keepdims=True
        )
        for block in range(max(block for block, _ in self.layers) + 1):
            residual = (
                self._layer(block, "skip", hidden)
                if (block, "skip") in self.layers
                else hidden
            )
            hidden = (
                self._layer(
                    block, "conv2", gelu(self._layer(block, "conv1", gelu(hidden)))
                )
                + residual
            )
        return hidden

    def causal(self, x: np.ndarray, positions, mask_last: bool = False) -> np.ndarray:
        """Return the last-step embedding of the 201-step context window ending at each position."""
        padded = np.vstack([np.full((200, x.shape[1]), np.nan), x])
        contexts = np.array([padded[pos : pos + 201] for pos in positions])
        if mask_last:
            contexts[:, -1] = np.nan
        return np.vstack(
            [
                self(batch)[:, -1]
                for batch in np.array_split(contexts, len(contexts) // 16 + 1)
            ]
        )

    def distances(self, z: np.ndarray, positions) -> np.ndarray:
        """Return the L1 distance between the masked and unmasked causal embeddings at each position."""
        return np.abs(
            self.causal(z[:, None], positions)
            - self.causal(z[:, None], positions, mask_last=True)
        ).sum(1)


def dickey_fuller(values: np.ndarray, max_lag: int | None):
    """Return the AIC-selected lag and augmented Dickey-Fuller statistic, or ``(None, None)`` if short or degenerate."""
    n, diffs = len(values), np.diff(values)
    if n < 30:
        return None, None
    max_lag = max_lag or math.ceil(12 * (n / 100) ** 0.25)

    def fit_ols(lag, start):
        t = np.arange(start, n - 1)
        x = np.column_stack(
            [np.ones(len(t)), values[t], *(diffs[t - k] for k in range(1, lag + 1))]
        )
        augmented = np.column_stack([x, diffs[t]])
        if (
            np.linalg.matrix_rank(
                augmented / (np.linalg.norm(augmented, axis=0) + 1e-300), tol=1e-12
            )
            <= x.shape[1]
        ):
            return None
        norms = np.linalg.norm(x, axis=0)
        x_pinv = np.linalg.pinv(x / norms) / norms[:, None]
        rss = np.square(x @ (x_pinv @ diffs[t]) - diffs[t]).sum()
        std_error = math.sqrt(rss / (len(t) - x.shape[1])) * np.linalg.norm(x_pinv[1])
        return (
            len(t) * math.log(rss / len(t)) + 2 * lag,
            x_pinv[1] @ diffs[t] / std_error,
        )

    fits = [fit_ols(lag, max_lag) for lag in range(max_lag + 1)]
    if None in fits:
        return None, None
    lag = int(np.argmin([aic for aic, _ in fits]))
    return lag, fit_ols(lag, lag)[1]


def stationary_series(points: pd.DataFrame) -> pd.DataFrame:
    """Split each series into train and test halves, then difference and standardise it."""
    frames = []
    for _, series in (
        points.dropna(subset="reading").sort_values("epoch_s").groupby("series_id")
    ):
        values, n_train = series.reading.to_numpy(), len(series) // 2
        if not n_train:
            continue
        adf_stats = (
            [dickey_fuller(np.diff(values[:n_train], d), lag)[1] for lag in (1, None)]
            for d in range(4)
        )
        order = next(
            (
                d
                for d, stats in enumerate(adf_stats)
                if all(t is None or t < -2.86 for t in stats)
            ),
            3,
        )
        diffs = np.diff(values, order)
        pos = np.arange(len(values) - order)
        z = standardise(diffs[:, None], pos < n_train - order)[:, 0]
        split = np.where(pos < n_train - order, "train", "test")
        frames.append(
            series[order:].assign(pos=pos, split=split, diff_order=order, z=z)
        )
    return pd.concat(frames)


def standardise(x: np.ndarray, train_idx=slice(None)) -> np.ndarray:
    """Standardise each column using the mean and standard deviation of its training rows."""
    train_df = pd.DataFrame(x[train_idx])
    return (x - train_df.mean().to_numpy()) / np.where(
        train_df.min() == train_df.max(), 1, train_df.std(ddof=0)
    )


def trailing_scores(values: np.ndarray) -> np.ndarray:
    """Return each value's relative deviation from the mean of the previous 21 values."""
    means = np.array(
        [values[t - 21 : t].mean() if t >= 21 else np.nan for t in range(len(values))]
    )
    return (values - means) / np.where(np.abs(means) < 1e-9, np.nan, means)


def suppress_repeats(flags, delay: int) -> list[int]:
    """Suppress flags within ``delay`` steps after an alert. The first ``delay`` steps are never suppressed."""
    alerts = []
    for flag in flags:
        alerts.append(
            int(
                flag and (len(alerts) < delay or not any(alerts[len(alerts) - delay :]))
            )
        )
    return alerts


def adjusted_f1(alerts: pd.DataFrame, delay: int) -> float:
    """Compute pooled point-adjusted F1: a whole anomaly segment counts as detected if alerted within ``delay`` steps."""
    tp = fn = 0
    for _, series in alerts.sort_values("epoch_s").groupby("series_id"):
        anomalies = series[series.is_anomaly == 1]
        for _, segment in anomalies.groupby(
            (anomalies.epoch_s.diff() != series.epoch_s.diff().min()).cumsum()
        ):
            detected = bool(segment.alert.iloc[: delay + 1].any())
            tp = tp + len(segment) * detected
            fn = fn + len(segment) * (not detected)
    return 2 * tp / max(2 * tp + fn + alerts.alert[alerts.is_anomaly == 0].sum(), 1)


def logistic_probabilities(
    train_x: np.ndarray, train_y: np.ndarray, test_x: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps and return the test probabilities."""
    x = np.column_stack([train_x, np.ones(len(train_x))])
    penalty = np.diag([1.0] * train_x.shape[1] + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(150):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probs * (1 - probs)) @ x + penalty
        weights -= 0.3 * np.linalg.solve(
            hessian, x.T @ (probs - train_y) + penalty @ weights
        )
    return 1 / (1 + np.exp(-test_x @ weights[:-1] - weights[-1]))


def macro_average_precision(scores: pd.DataFrame) -> float | None:
    """Compute macro average precision from rows of ``candidate``, ``class_name`` and ``score``."""
    average_precisions = []
    candidates = sorted(set(scores.candidate))
    for candidate in candidates[1:] if len(candidates) == 2 else candidates:
        rows = scores[scores.candidate == candidate]
        score, is_positive = (
            rows.score.to_numpy(),
            (rows.class_name == candidate).to_numpy(),
        )
        if is_positive.any():
            average_precisions.append(
                np.mean(
                    [
                        is_positive[score >= threshold].mean()
                        for threshold in score[is_positive]
                    ]
                )
            )
    return float(np.mean(average_precisions)) if average_precisions else None


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between each row of ``left`` and each row of ``right``."""
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def best_inertia(x: np.ndarray, k: int, n_init: int = 10) -> float:
    """Run k-means++ to convergence ``n_init`` times and return the lowest inertia."""
    inertias = []
    for rng in map(np.random.default_rng, range(n_init)):
        centroids = [x[rng.integers(len(x))]]
        while len(centroids) < k:
            sq_distances = pairwise_distances(centroids, x).min(0) ** 2
            centroids.append(x[rng.choice(len(x), p=sq_distances / sq_distances.sum())])
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(centroids, x).argmin(0)
        ):
            centroids = [x[labels == label].mean(0) for label in np.unique(labels)]
        inertias.append(np.square(pairwise_distances(centroids, x).min(0)).sum())
    return min(inertias)


def ridge_scores(
    steps: pd.DataFrame, stddevs: dict, horizon: int, alphas
) -> dict | None:
    """Tune and evaluate ridge regression for one forecast horizon.

    ``steps`` must have the columns ``station_id``, ``pos``, ``split``, ``emb`` and ``features``.
    """
    samples = {"train": [], "valid": [], "test": []}
    for (station, split), rows in steps.sort_values("pos").groupby(
        ["station_id", "split"]
    ):
        targets = matrix(rows.features)[:, -4:]
        for idx, (pos, emb) in enumerate(
            zip(rows.pos[: max(len(rows) - horizon, 0)], rows.emb)
        ):
            label = targets[idx + 1 : idx + 1 + horizon].ravel()
            if not np.isnan(label).any() and (split != "train" or pos >= 200):
                samples[split].append((emb, label, np.tile(stddevs[station], horizon)))
    if not all(samples.values()):
        return None
    (x, y, _), (valid_x, valid_y, _), (test_x, test_y, scale) = (
        map(np.array, zip(*rows)) for rows in samples.values()
    )

    def compute_residuals(alpha, inputs, labels):
        centred = x - x.mean(0)
        coefs = np.linalg.solve(
            centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
        )
        return (inputs - x.mean(0)) @ coefs + y.mean(0) - labels

    def compute_validation_error(alpha):
        residuals = compute_residuals(alpha, valid_x, valid_y)
        return np.sqrt(np.square(residuals).mean()) + np.abs(residuals).mean()

    alpha = min(alphas, key=compute_validation_error)
    metrics = {
        "horizon": horizon,
        "n_train": len(x),
        "n_test": len(test_x),
        "alpha": alpha,
    }
    for unit, residuals in (
        ("scaled", compute_residuals(alpha, test_x, test_y)),
        ("raw", compute_residuals(alpha, test_x, test_y) * scale),
    ):
        metrics |= {
            f"mse_{unit}": np.square(residuals).mean(),
            f"mae_{unit}": np.abs(residuals).mean(),
        }
    return metrics


def kernel_svm_scores(
    kernel: np.ndarray, labels: np.ndarray, train_mask: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a squared-hinge kernel SVM on ``train_mask`` by pivoting on the dual's KKT conditions, and score all cases."""
    active = train_mask.copy()
    ridge = 1 / (2 * min(cost, 1e6))
    while True:
        support_idx = np.flatnonzero(active)
        system = np.pad(
            kernel[np.ix_(support_idx, support_idx)] + ridge * np.eye(len(support_idx)),
            (0, 1),
            constant_values=1,
        )
        system[-1, -1] = 0
        *dual_coefs, intercept = np.linalg.solve(
            system, np.append(labels[support_idx], 0)
        )
        scores = kernel[:, support_idx] @ dual_coefs + intercept
        violations = np.flatnonzero(
            train_mask & ((1 - labels * scores) * np.where(active, -1, 1) > 1e-12)
        )
        if not len(violations):
            return scores
        active[violations[0]] ^= True
