"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This shrinks any graph by a constant factor on average, so even a long chain converges
in a logarithmic number of iterations, and the edge list never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return a two-column edge list as ``(node, neighbour)`` rows in both directions."""
    forward = edges.toDF("node", "neighbour")
    return forward.unionByName(edges.toDF("neighbour", "node"))


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_by_hash(name: str) -> Column:
        return struct(
            xxhash64(name, lit(iteration)).alias("rank"), col(name).alias("leader")
        )

    min_ranked = F.min(least(rank_by_hash("node"), rank_by_hash("neighbour")))
    return (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(min_ranked["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b")
    for endpoint in ("a", "b"):
        endpoints = lookup_join(
            endpoints, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    cross_group_edges = endpoints.filter("leader_a != leader_b")
    return cross_group_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node of a two-column undirected edge list.

    Each component is identified by one of its nodes. ``edges`` is read several times, so it should
    be cheap to compute.
    """
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        levels.append(materialize(_choose_leaders(edges, len(levels))))
        edges = materialize(_contract_edges(edges, levels[-1]))

    components = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        resolved = lookup_join(
            level, components.toDF("leader", "component"), ["leader"]
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components
