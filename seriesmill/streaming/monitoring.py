"""Streaming anomaly scoring for service metrics. State size per KPI is bounded, however long the query runs.

Points must arrive in time order across micro-batches but may be unordered within one. A point at or before its KPI's
latest timestamp is dropped as a duplicate. Each job stores its table and checkpoint under ``output``, and
the Parquet sink writes every row exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesmill.kernels import iter_single_rows, to_vector
from seriesmill.learning.encoding import CONTEXT_PADDING, last_step_distances
from seriesmill.learning.network import Encoder
from seriesmill.operators.anomaly import (
    THRESHOLD_STDDEVS,
    MIN_TRAILING_MEAN,
    TRAILING_POINTS,
    WARM_UP_POINTS,
)
from seriesmill.operators.scaling import apply_scales
from seriesmill.runtime import block_rows, repartition_by_size

ALERT_SCHEMA = (
    "kpi_id string, epoch_s bigint, reading double, score double, threshold double"
)
DISTANCE_SCHEMA = "kpi_id string, epoch_s bigint, distance double"

_MIN_SENTINEL = -(2**62)


def _new_points(chunks: Iterable[pd.DataFrame], latest_epoch_s: int) -> pd.DataFrame:
    """Return a KPI's points after ``latest_epoch_s`` in time order, deduplicating each chunk as it is read."""
    new_points = pd.concat(
        chunk[chunk.epoch_s > latest_epoch_s].drop_duplicates("epoch_s")
        for chunk in chunks
    )
    return new_points.drop_duplicates("epoch_s").sort_values("epoch_s")


def _apply_with_state_per_kpi(
    points: DataFrame, update_fn: Callable, schema: str, state_schema: str
) -> DataFrame:
    grouped = points.groupBy("kpi_id")
    return grouped.applyInPandasWithState(
        update_fn, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _parquet_append_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    return stream.writeStream.format("parquet").options(
        path=f"{output}/rows", checkpointLocation=f"{output}/progress"
    )


def read_committed_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the rows committed by one of this module's streaming jobs."""
    return spark.read.schema(schema).parquet(f"{output}/rows")


@dataclass
class _DetectorState:
    """Per-KPI state: recent readings, running sums of training scores (shifted by the first score) and the last alert."""

    latest: int = _MIN_SENTINEL
    recent: list[float] = field(default_factory=list)
    n_points: int = 0
    n_scores: int = 0
    base: float = 0.0
    total: float = 0.0
    squares: float = 0.0
    n_tested: int = 0
    last_alert: int = _MIN_SENTINEL

    SCHEMA = (
        "latest bigint, recent array<double>, n_points bigint, n_scores bigint, base double, total double, "
        "squares double, n_tested bigint, last_alert bigint"
    )

    def score(self, readings: np.ndarray) -> np.ndarray:
        history = np.concatenate(
            [np.full(TRAILING_POINTS - len(self.recent), np.nan), self.recent, readings]
        )
        windows = sliding_window_view(history[:-1], TRAILING_POINTS)
        means = np.where(
            windows.min(1) == windows.max(1), windows[:, 0], windows.mean(1)
        )
        means[np.abs(means) < MIN_TRAILING_MEAN] = np.nan
        self.recent = history[-TRAILING_POINTS:].tolist()
        return (readings - means) / means

    def learn(self, scores: np.ndarray) -> None:
        valid_scores = scores[max(WARM_UP_POINTS - self.n_points, 0) :]
        valid_scores = valid_scores[~np.isnan(valid_scores)]
        if len(valid_scores) and not self.n_scores:
            self.base = float(valid_scores[0])
        self.n_points += len(scores)
        self.n_scores += len(valid_scores)
        self.total += float((valid_scores - self.base).sum())
        self.squares += float(np.square(valid_scores - self.base).sum())

    @property
    def threshold(self) -> float:
        if not self.n_scores:
            return math.nan
        mean_offset = self.total / self.n_scores
        return (
            self.base
            + mean_offset
            + THRESHOLD_STDDEVS
            * math.sqrt(
                max(self.squares / self.n_scores - mean_offset * mean_offset, 0)
            )
        )

    def alerts(self, scores: np.ndarray, delay: int) -> list[int]:
        alert_indices = []
        for idx in np.flatnonzero(scores > self.threshold).tolist():
            if (
                self.n_tested + idx < delay
                or self.n_tested + idx - self.last_alert > delay
            ):
                alert_indices.append(idx)
                self.last_alert = self.n_tested + idx
        self.n_tested += len(scores)
        return alert_indices


def raise_alerts(points: DataFrame, output: str, delay: int) -> DataStreamWriter:
    """Append an alert for each test point (``batch_no`` 2) whose score exceeds its KPI's threshold.

    The threshold is fitted on the KPI's training points (``batch_no`` 1). Scoring, thresholding and repeat-alert
    suppression match ``operators.anomaly``.
    """

    def detect_anomalies(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        detector = _DetectorState(*state.getOption or ())
        new_points = _new_points(chunks, detector.latest)
        if new_points.empty:
            return
        scores = detector.score(new_points.reading.to_numpy())
        n_train = int((new_points.batch_no == 1).sum())
        detector.learn(scores[:n_train])
        alert_indices = [
            n_train + idx for idx in detector.alerts(scores[n_train:], delay)
        ]
        detector.latest = int(new_points.epoch_s.iloc[-1])
        state.update(astuple(detector))
        if alert_indices:
            yield new_points.iloc[alert_indices].drop(columns="batch_no").assign(
                score=scores[alert_indices], threshold=detector.threshold
            )

    readings = points.where("reading is not null").select(
        "kpi_id", "batch_no", "epoch_s", "reading"
    )
    return _parquet_append_writer(
        _apply_with_state_per_kpi(
            readings, detect_anomalies, ALERT_SCHEMA, _DetectorState.SCHEMA
        ),
        output,
    )


def score_distances(
    points: DataFrame, scales: DataFrame, encoder: Encoder, output: str
) -> DataStreamWriter:
    """Standardise readings with the per-KPI ``scales`` and append each point's masked embedding distance.

    The stateful step only splits a KPI's new points into blocks with their preceding context. The expensive encoding
    runs after another shuffle, which spreads a skewed KPI across tasks.
    """
    context_len = min(CONTEXT_PADDING, encoder.shape.reach)
    block_size = block_rows(points.sparkSession)

    def split_into_blocks(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_epoch_s, context = state.getOption or (
            _MIN_SENTINEL,
            [math.nan] * context_len,
        )
        new_points = _new_points(chunks, latest_epoch_s)
        if new_points.empty:
            return
        times = new_points.epoch_s.to_numpy()
        values = np.concatenate([context, new_points.z.to_numpy(np.float64)])
        state.update((int(times[-1]), values[-context_len:].tolist()))
        blocks = [
            (
                *key,
                start,
                times[start:][:block_size],
                values[start:][: context_len + block_size],
            )
            for start in range(0, len(new_points), block_size)
        ]
        yield pd.DataFrame(blocks, columns=["kpi_id", "start", "times", "values"])

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(batches):
            times = block["times"].flatten()
            values = to_vector(block["values"])[:, None]
            distances = last_step_distances(
                encoder, values, slice(context_len, len(values))
            )
            kpi_ids = pa.repeat(block["kpi_id"][0], len(times))
            yield pa.record_batch(
                {"kpi_id": kpi_ids, "epoch_s": times, "distance": distances}
            )

    scaled = apply_scales(points.join(scales, "kpi_id", "left"), ["reading"], "z")
    blocks = _apply_with_state_per_kpi(
        scaled.selectExpr("kpi_id", "epoch_s", "z[0] as z"),
        split_into_blocks,
        schema="kpi_id string, start bigint, times array<bigint>, values array<double>",
        state_schema="latest bigint, context array<double>",
    )
    # Spark 4.1 cannot shuffle the output rows of a stateful function until a projection has rewritten them.
    repartitioned = repartition_by_size(
        blocks.withColumn("route", F.xxhash64("kpi_id", "start")), "route"
    )
    return _parquet_append_writer(
        repartitioned.mapInArrow(compute_distances, DISTANCE_SCHEMA), output
    )
