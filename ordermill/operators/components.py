"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step only aggregates a minimum per node and joins it back. Adjacency lists are never collected, the edge count
never grows, and a path of length n converges in about log(n) steps.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least

from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import (
    materialize,
    materialize_with_metrics,
    release,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its component (``root``). Roots get no row."""
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    links = materialize(links.filter("node > root").distinct())

    # Once every node has a single parent, only large-star steps can change the edges.
    is_forest = has_converged = False
    while not has_converged:
        links, is_unchanged = _run_step(links, _large_star)
        has_converged = is_forest and is_unchanged
        if not is_forest:
            links, is_forest = _run_step(links, _small_star)
    return links.select("node", "root")


def _run_step(
    links: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """Materialize one step and release the previous edges. Return the new edges and whether they are unchanged."""
    next_links, metrics = materialize_with_metrics(
        step(links.select("node", "root")), moved=count_if("moved")
    )
    release(links)
    return next_links, not metrics["moved"]


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if that neighbour is smaller than the root."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return join_dimension(links, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum root, and connect its other roots to that minimum."""
    return (
        join_dimension(links, _find_min_neighbours(links), "node")
        .selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "root <> lowest AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
