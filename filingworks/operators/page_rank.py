"""PageRank on an undirected bipartite graph in which every edge connects a *node* to a *hub*.

Each score is ``1 - damping`` plus ``damping`` times the sum of the neighbours' scores, each divided
by its degree. Substituting the node equations into the hub equations gives ``x = inflow + A x`` for
the hubs alone, where the eigenvalues of ``I - A`` lie between ``1 - damping ** 2`` and 1. Given
these bounds, Chebyshev iteration solves it in a third of the joins that power iteration needs,
and nodes of degree 1 are eliminated from the loop entirely.
"""

import math

from pyspark.sql import DataFrame

from filingworks.functions.expressions import aliased_columns
from filingworks.operators.keyed import skew_join
from filingworks.scratch import materialize, materialize_with_metrics

# Number of steps chained into one query plan before the scores are materialized to shared storage.
_STEPS_PER_CYCLE = 7


def _build_transition_factors(
    edges: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Factor the matrix ``A`` into hub-to-``via`` weights (``sent``) and ``via``-to-hub weights (``received``).

    A ``via`` is either a node shared by several hubs or a hub's self-loop, flagged by ``own``. The self-loop
    represents all of the hub's degree-1 nodes, and also propagates its inflow and current score through a step.
    """
    shared_edges = skew_join(edges.where("node_degree > 1"), hubs, ["hub"]).selectExpr(
        "hub",
        "false AS own",
        "node AS via",
        "1 / hub_degree AS sent",
        f"{damping**2}D / node_degree AS received",
        "0D AS inflow",
    )
    self_loops = hubs.selectExpr(
        "hub",
        "true AS own",
        "hub AS via",
        "1D AS sent",
        "own_share AS received",
        "inflow",
    )
    return shared_edges.unionByName(self_loops)


def _chebyshev_cycle(min_eigenvalue: float) -> tuple[list[float], float]:
    """Return the step sizes for eigenvalues in ``[min_eigenvalue, 1]`` and the error contraction factor per cycle."""
    centre = (1 + min_eigenvalue) / 2
    radius = (1 - min_eigenvalue) / 2
    roots = (
        centre + radius * math.cos(math.pi * (k + 0.5) / _STEPS_PER_CYCLE)
        for k in range(_STEPS_PER_CYCLE)
    )
    return [1 / root for root in roots], 1 / math.cosh(
        _STEPS_PER_CYCLE * math.acosh(centre / radius)
    )


def _relax_scores(
    scores: DataFrame, transitions: DataFrame, step_size: float
) -> DataFrame:
    """Update each hub's score by ``step_size`` times its residual. Reads ``scores`` once so steps can be chained."""
    contributions = (
        skew_join(transitions, scores, ["hub"])
        .groupBy("own", "via")
        .agg(*aliased_columns(amount="sum(score * sent)"))
    )
    score_expr = f"sum({step_size}D * (amount * received + inflow) + IF(own, {1 - step_size}D * amount, 0))"
    return (
        skew_join(transitions, contributions, ["own", "via"])
        .groupBy("hub")
        .agg(*aliased_columns(score=score_expr))
    )


def _solve_hub_scores(
    transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    step_sizes, contraction = _chebyshev_cycle(1 - damping**2)
    scores = transitions.where("own").selectExpr(
        "hub", f"inflow / {1 - damping**2}D AS score"
    )
    while True:
        previous_scores = scores.selectExpr("hub", "score AS before")
        for step_size in step_sizes:
            scores = _relax_scores(scores, transitions, step_size)
        scores, (max_change,) = materialize_with_metrics(
            scores.join(previous_scores, "hub"), change="max(abs(score / before - 1))"
        )
        # The change shrinks by the same factor each cycle, so estimate the remaining error as a geometric series.
        if (
            max_change is None
            or max_change * contraction / (1 - contraction) <= tolerance
        ):
            return scores


def bipartite_page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank, returning ``is_hub``, ``id``, ``n_links`` and ``score`` for each vertex.

    ``edges`` must hold distinct ``node``, ``hub`` pairs and be materialized.
    Scores average 1, and are refined until their estimated relative error is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges_with_degree = materialize(
        skew_join(
            edges,
            edges.groupBy("node").agg(*aliased_columns(node_degree="count(*)")),
            ["node"],
        )
    )
    hubs = edges_with_degree.groupBy("hub").agg(
        *aliased_columns(
            hub_degree="count(*)",
            inflow=f"{1 - damping}D * (1 + {damping}D * sum(1 / node_degree))",
            own_share=f"{damping**2}D * count_if(node_degree = 1) / count(*)",
        )
    )
    hub_scores = _solve_hub_scores(
        materialize(_build_transition_factors(edges_with_degree, hubs, damping)),
        damping,
        tolerance,
    ).join(hubs, "hub")
    node_scores = (
        skew_join(edges, hub_scores, ["hub"])
        .groupBy("node")
        .agg(
            *aliased_columns(
                n_links="count(*)",
                score=f"{1 - damping}D + {damping}D * sum(score / hub_degree)",
            )
        )
    )
    return hub_scores.selectExpr(
        "true AS is_hub", "hub AS id", "hub_degree AS n_links", "score"
    ).unionByName(
        node_scores.selectExpr("false AS is_hub", "node AS id", "n_links", "score")
    )
