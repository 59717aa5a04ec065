"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import aliased_columns
from tradeledger.scratch import prepare_lookup, materialize


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_lookup(
        edges.groupBy(*aliased_columns(**{join_key: "high"})).agg(
            *aliased_columns(least="min(low)")
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form star graphs: any node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(n_down="sum(points_down)", n_edges="count(*)")
    )
    return degrees.where("n_down > 0 AND n_edges > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``input_edges`` (columns ``a`` and ``b``) with the minimum ID in its ``component``.

    Self-loops are ignored. The iteration count grows with the logarithm of a component's size, not its diameter.
    """
    edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        large_star = edges.join(_min_neighbours(edges, "low"), "low", "left")
        large_star = materialize(
            large_star.selectExpr("high", "coalesce(least, low) AS low").distinct()
        )
        small_star = large_star.join(_min_neighbours(large_star, "high"), "high")
        edges = materialize(
            small_star.selectExpr(
                "if(low = least, high, low) AS high", "least AS low"
            ).distinct()
        )
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()
