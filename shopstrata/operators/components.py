"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration maps every node to the node with the smallest hash within two hops, then rewrites the edges
between those representatives. A star graph contracts in one iteration. Each iteration removes a constant
fraction of the nodes, so even a long chain converges in a logarithmic number of iterations, each on less data.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from shopstrata.operators.frames import explode_rows
from shopstrata.operators.joins import lookup_join
from shopstrata.sinks.scratch import materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, identified by a member's node ID."""
    edges = edges.toDF("node", "neighbour")
    contractions = []
    for iteration in count():
        contracted_edges, metrics = materialize_measured(
            _contract_edges(edges, iteration),
            {"open": expr("count_if(component != neighbour_component)")},
        )
        contractions.append(contracted_edges)
        if not metrics["open"]:
            break
        edges = (
            contracted_edges.filter("component != neighbour_component")
            .selectExpr(
                "least(component, neighbour_component)",
                "greatest(component, neighbour_component)",
            )
            .toDF("node", "neighbour")
            .distinct()
        )

    labels = _get_node_representatives(contractions.pop())
    for contracted_edges in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            _get_node_representatives(contracted_edges), final_labels, "component"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Annotate each edge with the representatives of both endpoints."""
    endpoints = (col("node"), col("neighbour"))
    candidates = edges.select(
        explode_rows(
            {"node": node, "offer": candidate}
            for node in endpoints
            for candidate in endpoints
        )
    )
    one_hop_minima = candidates.groupBy("node").agg(
        F.min(struct(xxhash64(lit(iteration), "offer"), "offer"))
    )
    two_hop_candidates = lookup_join(
        candidates, one_hop_minima.toDF("offer", "best"), "offer"
    )
    representatives = two_hop_candidates.groupBy("node").agg(
        F.min("best")["offer"].alias("component")
    )
    return lookup_join(
        lookup_join(edges, representatives, "node"),
        representatives.toDF("neighbour", "neighbour_component"),
        "neighbour",
    )


def _get_node_representatives(contracted_edges: DataFrame) -> DataFrame:
    return contracted_edges.selectExpr(
        "stack(2, node, component, neighbour, neighbour_component) AS (node, component)"
    ).distinct()
