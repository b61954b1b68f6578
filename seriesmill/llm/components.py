"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.runtime import join_summary, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component_id) rows for a graph given as edges (a, b).

    The ``component_id`` is the component's smallest node, which does not get a row itself. The edge count never
    increases, and the number of iterations grows with the logarithm of the component size. Neighbours are aggregated
    to their minimum rather than collected, so nodes of any degree are supported.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("smallest")
    canonical_edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(canonical_edges.filter(high != low).distinct())
    while True:
        symmetric_edges = edges.union(edges.select("low", "high"))
        node_stats = materialize(
            symmetric_edges.groupBy("low").agg(
                F.min(high).alias("smallest"), F.count("*").alias("degree")
            )
        )
        if node_stats.filter((min_neighbour < low) & (F.col("degree") > 1)).isEmpty():
            return edges.toDF("node", "component_id")
        large_star = edges.join(node_stats, "low").select(
            high, F.least(low, min_neighbour).alias("low")
        )
        edges_with_min = join_summary(
            large_star,
            large_star.groupBy("high").agg(F.min(low).alias("smallest")),
            ["high"],
        )
        small_star = edges_with_min.select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges = materialize(small_star.distinct())
