"""Connected components and breadth-first search, implemented as iterative joins and aggregations.

No step collects a node's neighbours in one place, so a hub's cost is proportional to its edge count.
State is materialized to shared storage between iterations, which truncates lineage and lets a
job survive executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.operators.keyed import skew_join
from filingworks.scratch import materialize_with_metrics


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    return skew_join(
        edges,
        neighbours.groupBy("a").agg(*aliased_columns(lowest="min(b)")),
        ["a"],
        "left",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``, ``b`` to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. The algorithm alternates large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so the number
    of iterations for a long chain is roughly logarithmic in its length.
    """
    fingerprint_exprs = {"n_edges": "count(*)", "digest": "bit_xor(xxhash64(a, b))"}
    descending_edges = (
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    descending_edges, fingerprint = materialize_with_metrics(
        descending_edges, **fingerprint_exprs
    )
    while True:
        ascending_edges = descending_edges.selectExpr("b AS a", "a AS b")
        # Connect each node's larger neighbours, then its smaller ones, to the minimum node in its neighbourhood.
        large_star = _with_min_neighbour(ascending_edges, descending_edges).selectExpr(
            "b AS a", "coalesce(lowest, a) AS b"
        )
        small_star = _with_min_neighbour(large_star, large_star).selectExpr(
            "IF(b = lowest, a, b) AS a", "lowest AS b"
        )
        previous_fingerprint = fingerprint
        descending_edges, fingerprint = materialize_with_metrics(
            small_star.distinct(), **fingerprint_exprs
        )
        if fingerprint == previous_fingerprint:
            return descending_edges.selectExpr("a AS node", "b AS component")


def bfs_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from the ``node`` values of ``sources`` over ``node``, ``hub`` edges.

    Nodes that share a hub are one hop apart. Each reachable node gets its shortest distance, ``hops``,
    and the minimum source at that distance, ``nearest``. The search traverses the hubs, so it never
    generates node pairs. ``edges`` is read in every iteration and should be materialized.
    """
    levels = []
    frontier = sources.selectExpr("node", "node AS nearest")
    while True:
        frontier, metrics = materialize_with_metrics(
            with_sql_columns(frontier, hops=str(len(levels))), n_nodes="count(*)"
        )
        levels.append(frontier)
        if not metrics["n_nodes"]:
            return reduce(DataFrame.unionByName, levels)
        hubs = (
            skew_join(edges, frontier, ["node"])
            .groupBy("hub")
            .agg(*aliased_columns(nearest="min(nearest)"))
        )
        neighbours = (
            skew_join(edges, hubs, ["hub"])
            .groupBy("node")
            .agg(*aliased_columns(nearest="min(nearest)"))
        )
        # In an undirected graph, any already visited neighbour is in one of the last two levels.
        frontier = skew_join(
            neighbours,
            reduce(DataFrame.unionByName, levels[-2:]),
            ["node"],
            "left_anti",
        )
