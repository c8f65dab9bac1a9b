"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from tickertone.functions.sql import alias_columns
from tickertone.llm.joins import join_group_aggregates
from tickertone.session import checkpointed


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*alias_columns(low="min(other)", degree="count(*)"))
    )
    return nodes.filter("low < node AND degree > 1").count() == 0


def _contract(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its neighbourhood minimum."""
    large_star = (
        join_group_aggregates(
            _symmetrize_edges(edges),
            "node",
            spread_by="other",
            low="least(node, min(other))",
        )
        .filter("other > node")
        .selectExpr("other AS node", "low AS other")
    )
    return join_group_aggregates(
        large_star, "node", spread_by="other", low="min(other)"
    ).selectExpr("if(other = low, node, other) AS node", "low AS other")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its connected component.

    `input_edges` has columns `node` and `other`. Root nodes have no output row of their own. The
    number of iterations is logarithmic in the length of the longest path.
    """
    oriented_edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpointed(oriented_edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpointed(_contract(edges).distinct())
    return edges.withColumnRenamed("other", "root")
