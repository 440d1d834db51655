"""Community detection in weighted graphs by greedy modularity maximization."""

import math

from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.operators.keyed import first_per_key, skew_join
from filingworks.scratch import materialize, materialize_with_metrics


def _relabel(df: DataFrame, column: str, merges_df: DataFrame) -> DataFrame:
    targets_df = merges_df.selectExpr(f"a AS {column}", "target")
    return with_sql_columns(
        skew_join(df, targets_df, [column], "left"),
        **{column: f"coalesce(target, {column})"},
    ).drop("target")


def _contract_graph(graph_df: DataFrame) -> DataFrame:
    return graph_df.groupBy("a", "b").agg(*aliased_columns(weight="sum(weight)"))


def _find_best_merges(
    graph_df: DataFrame, volumes_df: DataFrame, total_weight: str
) -> DataFrame:
    """Return the merge ``target`` for each community ``a`` whose best neighbour belongs to a mutual-best pair."""
    cross_edges_df = skew_join(
        graph_df.where("a <> b"), volumes_df.select("a", "share"), ["a"]
    )
    gains_df = skew_join(
        cross_edges_df, volumes_df.selectExpr("a AS b", "share AS other_share"), ["b"]
    ).selectExpr("a", "b", f"weight / {total_weight} - share * other_share AS gain")
    # Break ties by a hash of the pair so that a chain of equal gains does not merge only one pair per iteration.
    best_neighbours_df = first_per_key(
        gains_df.where("gain > 0"),
        ["a"],
        ["gain DESC", "xxhash64(least(a, b), greatest(a, b))", "b"],
    )
    mutual_pairs_df = (
        best_neighbours_df.groupBy(
            *aliased_columns(target="least(a, b)", other="greatest(a, b)")
        )
        .count()
        .where("count = 2")
    )
    pair_members_df = mutual_pairs_df.selectExpr(
        "explode(array(target, other)) AS b", "target"
    )
    return skew_join(best_neighbours_df, pair_members_df, ["b"]).select("a", "target")


def modularity_communities(edges_df: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Assign each ``node`` of the undirected edges ``a``, ``b``, ``weight`` to a ``community``, labelled by one member.

    Uses parallel greedy merging. Each community selects the neighbour with the highest modularity
    gain. Mutual-best pairs merge, along with every community that selected either member. The
    graph is then contracted, so each iteration is cheaper than the last. Merging stops when
    modularity improves by less than ``min_gain``. The result is deterministic.
    """
    symmetric_edges_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
    graph_df, graph_metrics = materialize_with_metrics(
        _contract_graph(symmetric_edges_df), total="coalesce(sum(weight), 1)"
    )
    membership_df = graph_df.selectExpr("a AS node", "a AS community").distinct()
    total_weight = f"{graph_metrics['total']}D"
    best_membership_df = membership_df
    best_modularity = -math.inf
    while True:
        shares_df = graph_df.groupBy("a").agg(
            *aliased_columns(
                share=f"sum(weight) / {total_weight}",
                inside=f"sum(IF(a = b, weight, 0)) / {total_weight}",
            )
        )
        volumes_df, metrics = materialize_with_metrics(
            shares_df, modularity="coalesce(sum(inside - share * share), 0)"
        )
        gain = metrics["modularity"] - best_modularity
        if gain < min_gain:
            return membership_df if gain > 0 else best_membership_df
        best_membership_df = membership_df
        best_modularity = metrics["modularity"]
        merges_df = materialize(_find_best_merges(graph_df, volumes_df, total_weight))
        membership_df = _relabel(membership_df, "community", merges_df)
        graph_df = materialize(
            _contract_graph(
                _relabel(_relabel(graph_df, "a", merges_df), "b", merges_df)
            )
        )
