"""Augmented Dickey-Fuller (ADF) test and differencing order selection.

Each block of a series reduces its regression matrix to the small R factor of a QR decomposition. The stacked factors
determine the fit at every lag, so only the factors are collected per series, regardless of series length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from seriesmill.kernels import (
    FAN_IN,
    repeat_key,
    extend_schema,
    to_vector,
    with_columns,
)
from seriesmill.operators.timeline import Timeline, map_blocks
from seriesmill.runtime import block_rows, repartition_by_size

# The asymptotic 5% critical value of the test with a constant and no trend (MacKinnon, 1994).
CRITICAL_VALUE = -2.86
MIN_VALUES = 30
# Maximum lag for each test variant; None uses Schwert's rule.
VARIANTS: Mapping[str, int | None] = {"one": 1, "auto": None}

_RANK_TOLERANCE = 1e-10
_DOUBLES = pa.list_(pa.float64())


def _schwert_lag(n: int) -> int:
    return math.ceil(12 * (n / 100) ** 0.25)


def _build_regression_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF regression matrix: constant, lagged level, ``lags`` lagged differences and target difference."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _stack_factors(blocks: pa.Table, order: int) -> np.ndarray:
    """Vertically stack the blocks' R factors for the given differencing order."""
    width = _schwert_lag(blocks["n"][0].as_py() - order) + 3
    return np.concatenate(
        [factors[order].values.to_numpy() for factors in blocks["factors"]]
    ).reshape(-1, width)


def _compute_block_factors(
    df: DataFrame, timeline: Timeline, value: str, length: str, max_order: int
) -> GroupedData:
    """Reduce each series to at most ``FAN_IN`` rows, each with one R factor per differencing order.

    ``head`` holds the leading values of the series, which supply the extra regression rows for shorter lags.
    """
    lookback = _schwert_lag(timeline.longest) + 1 + max_order
    keys = timeline.keys

    def build_summary(
        source: pa.Table, head: np.ndarray, matrices: Iterable[np.ndarray]
    ) -> pa.Table:
        factors = pa.array(
            [[np.linalg.qr(matrix, mode="r").ravel() for matrix in matrices]],
            pa.list_(_DOUBLES),
        )
        return with_columns(
            repeat_key(source, [*keys, "pos", "n"]),
            head=pa.array([head], _DOUBLES),
            factors=factors,
        )

    def factorise_block(block: pa.Table, core: slice) -> pa.Table:
        n = block["n"][0].as_py()
        values = to_vector(block[value])
        matrices = []
        for order in range(min(max_order, n - MIN_VALUES) + 1):
            lags = _schwert_lag(n - order)
            segment = values[max(core.start - (lags + 1 + order), 0) : core.stop]
            matrices.append(_build_regression_matrix(np.diff(segment, order), lags))
        return build_summary(
            block[core],
            values[core][block["pos"].to_numpy()[core] < lookback],
            matrices,
        )

    def merge_factors(blocks: pa.Table) -> pa.Table:
        blocks, orders = blocks.sort_by("pos"), range(len(blocks["factors"][0]))
        return build_summary(
            blocks,
            to_vector(blocks["head"]),
            (_stack_factors(blocks, order) for order in orders),
        )

    input_df = df.selectExpr(*keys, "pos", f"`{length}` as n", f"`{value}`").filter(
        "pos < greatest(n, 1)"
    )
    schema = extend_schema(
        input_df,
        [*keys, "pos", "n"],
        "head array<double>, factors array<array<double>>",
    )
    factors, span = map_blocks(
        input_df, keys, factorise_block, schema, before=lookback
    ), block_rows(df.sparkSession)
    while (span := span * FAN_IN) < timeline.longest:
        branches = factors.withColumn("branch", F.expr(f"pos div {span}")).groupBy(
            *keys, "branch"
        )
        factors = branches.applyInArrow(merge_factors, schema)
    return repartition_by_size(factors, *keys).groupBy(*keys)


def _compute_adf_statistic(
    blocks: pa.Table, order: int, max_lag: int | None
) -> tuple[int, float] | tuple[None, None]:
    """Return the lag that minimises AIC and the t-statistic of the lagged level.

    Return ``(None, None)`` if the series is too short or a fit is degenerate.
    """
    n = blocks["n"][0].as_py() - order
    if n < MIN_VALUES:
        return None, None
    schwert_lag = _schwert_lag(n)
    head = np.diff(to_vector(blocks["head"]), order)[: schwert_lag + 1]
    stacked = _stack_factors(blocks, order)

    def compute_r_factor(lags: int) -> np.ndarray:
        return np.linalg.qr(
            np.vstack(
                [
                    stacked[:, [*range(lags + 2), -1]],
                    _build_regression_matrix(head, lags),
                ]
            ),
            mode="r",
        )

    lag_limit = schwert_lag if max_lag is None else min(max_lag, schwert_lag)
    r_full = compute_r_factor(lag_limit)
    if (
        np.abs(np.diag(r_full)) <= _RANK_TOLERANCE * np.linalg.norm(r_full, axis=0)
    ).any():
        return None, None
    n_obs = n - 1 - lag_limit
    rss = np.cumsum(r_full[:1:-1, -1] ** 2)[::-1]
    best_lag = int(
        np.argmin(n_obs * np.log(rss / n_obs) + 2 * np.arange(lag_limit + 1))
    )
    r_best = compute_r_factor(best_lag)
    r_inv_level = np.linalg.inv(r_best[:-1, :-1])[1]
    residual_std = abs(r_best[-1, -1]) / math.sqrt(n - 1 - best_lag - (best_lag + 2))
    return best_lag, float(
        r_inv_level @ r_best[:-1, -1] / (residual_std * np.linalg.norm(r_inv_level))
    )


def adf_test(
    df: DataFrame,
    timeline: Timeline,
    value: str,
    length: str,
    variants: Mapping[str, int | None] = VARIANTS,
) -> DataFrame:
    """Test the first ``length`` values of each series, indexed by ``pos``, for a unit root.

    Return one row per series and ``variant`` with ``n``, ``lag``, ``statistic`` and ``stationary``. The last three are
    null if there are fewer than ``MIN_VALUES`` values or a fit is singular or perfect. Schwert's rule caps the lag.
    """
    keys, variants = timeline.keys, dict(variants)

    def run_variants(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("pos")
        lags, statistics = zip(
            *(
                _compute_adf_statistic(blocks, 0, max_lag)
                for max_lag in variants.values()
            )
        )
        return with_columns(
            repeat_key(blocks, keys, len(variants)),
            variant=list(variants),
            n=pa.array([blocks["n"][0].as_py()] * len(variants), pa.int32()),
            lag=pa.array(lags, pa.int32()),
            statistic=pa.array(statistics, pa.float64()),
        )

    schema = extend_schema(df, keys, "variant string, n int, lag int, statistic double")
    results = _compute_block_factors(df, timeline, value, length, 0).applyInArrow(
        run_variants, schema
    )
    return results.withColumn("stationary", F.col("statistic") < CRITICAL_VALUE)


def differencing_orders(
    df: DataFrame, timeline: Timeline, value: str, length: str, max_order: int = 3
) -> DataFrame:
    """Find the lowest ``diff_order`` per series at which its first ``length`` values fail no ADF test variant.

    A series that fails at every order gets ``max_order``, with ``stationary`` set to false.
    """
    keys = timeline.keys

    def is_stationary(blocks: pa.Table, order: int) -> bool:
        statistics = (
            _compute_adf_statistic(blocks, order, max_lag)[1]
            for max_lag in VARIANTS.values()
        )
        return all(
            statistic is None or statistic < CRITICAL_VALUE for statistic in statistics
        )

    def select_order(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("pos")
        order = next(
            (order for order in range(max_order + 1) if is_stationary(blocks, order)),
            None,
        )
        diff_order = pa.array([max_order if order is None else order], pa.int32())
        return with_columns(
            repeat_key(blocks, keys),
            diff_order=diff_order,
            stationary=[order is not None],
        )

    schema = extend_schema(df, keys, "diff_order int, stationary boolean")
    return _compute_block_factors(df, timeline, value, length, max_order).applyInArrow(
        select_order, schema
    )
