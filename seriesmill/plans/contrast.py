"""Contrastive losses between two embeddings of the same ticker-hours, e.g. from two crops or two models.

Every function expects one row per ``ticker`` and ``ts``, with vectors ``view_a`` and ``view_b`` of equal dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators import contrast
from seriesmill.operators.timeline import Timeline
from seriesmill.runtime import join_summary, materialize

BATCH_SIZE = 16

_BATCH = ["n_steps", "batch_no"]


def _assign_batches(views: DataFrame, batch_size: int) -> tuple[DataFrame, Timeline]:
    """Add step positions and batch tickers of equal series length, ordered by ticker."""
    lengths = materialize(
        views.groupBy("ticker").agg(F.expr("int(count(*)) as n_steps"))
    )
    max_length, n_tickers = lengths.agg(F.max("n_steps"), F.count("*")).first()
    ranked_tickers = Timeline.at_most(
        views.sparkSession, n_tickers, ["n_steps"], "ticker"
    ).number(lengths)
    batches = ranked_tickers.selectExpr(
        "ticker", "n_steps", f"pos div {batch_size} as batch_no"
    )
    timeline = Timeline.at_most(views.sparkSession, max_length or 0, ["ticker"], "ts")
    return join_summary(timeline.number(views), batches, ["ticker"]), timeline


def contrast_between_tickers(
    views: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the instance contrastive loss per batch, using other tickers at the same position as negatives."""
    batched_df, _ = _assign_batches(views, batch_size)
    return contrast.instance_contrastive_loss(batched_df, _BATCH)


def contrast_between_steps(views: DataFrame) -> DataFrame:
    """Compute the temporal contrastive loss per ticker, using its other time steps as negatives."""
    timeline = Timeline.of(views, ["ticker"], "ts")
    return contrast.temporal_contrastive_loss(
        timeline.number(views), timeline
    ).withColumnRenamed("n_pairs", "n_steps")


def contrast_at_all_scales(
    views: DataFrame, embedding_dim: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the encoder's training loss per batch: instance and temporal losses averaged across time scales."""
    return contrast.hierarchical_contrastive_loss(
        *_assign_batches(views, batch_size), _BATCH, "n_steps", embedding_dim
    )
