"""Cluster duplicates by computing connected components over links between ids.

Duplicate graphs consist of many small, dense components. Each task therefore computes the
components of its own partition first, and only cross-partition links go on to the next round.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize

LINKS_PER_TASK = 1_000_000

_COMPONENT_SCHEMA = "node bigint, component bigint"


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids and the smallest id in each node's connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return nodes, nodes[root]


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        links = pa.Table.from_batches(partition_batches)
        components = find_local_components(
            links["low"].to_numpy(), links["high"].to_numpy()
        )
        yield pa.record_batch(list(components), names=["node", "component"])


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each id in a two-column, undirected edge list.

    A component is identified by its smallest id. Each task holds at most about ``links_per_task``
    links, even if they all share one node. ``links`` is read several times, so materialize it first.
    """
    links = links.toDF("a", "b").selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    )
    num_partitions = math.ceil(links.count() / links_per_task)
    if num_partitions <= 1:
        return materialize(
            links.coalesce(1).mapInArrow(_merge_partition, _COMPONENT_SCHEMA)
        )

    partitioned_links = links.distinct().repartitionByRange(
        num_partitions, "low", "high"
    )
    local_components = materialize(
        partitioned_links.mapInArrow(_merge_partition, _COMPONENT_SCHEMA)
    )
    leaders = materialize(
        local_components.groupBy("node").agg(F.min("component").alias("leader"))
    )
    leader_links = lookup_join(local_components, leaders.toDF("node", "a"), ["node"])
    leader_links = lookup_join(
        leader_links, leaders.toDF("component", "b"), ["component"]
    )
    cross_partition_links = materialize(
        leader_links.filter("a != b").select("a", "b").distinct()
    )
    leader_components = find_connected_components(
        cross_partition_links, links_per_task
    ).toDF("leader", "component")
    return lookup_join(leaders, leader_components, ["leader"]).selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
