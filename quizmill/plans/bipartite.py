"""Iterative message passing on a bipartite graph, such as students and questions.

Joining the edges to both vertex sets would shuffle every edge in each iteration. Instead, each
vertex set is hash-partitioned into *blocks*, cached on the executors with their edges. An iteration
shuffles only values: a block sends each target block one array, with the values of the vertices
adjacent to it. Sender and receiver both order those vertices by key, so no keys are shuffled.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from quizmill.plans.scratch import cached, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 2_000_000


class Block(NamedTuple):
    """The inputs to an update step for the vertices of one block.

    Attributes:
        degree: The number of edges of each vertex.
        total: The summed weight of those edges.
        group: A group id shared by vertices with the same value in the first key column.
        value: The value of each vertex before the step.
        neighbours: The value of the adjacent vertex for each edge, grouped by vertex.
    """

    degree: np.ndarray
    total: np.ndarray
    group: np.ndarray
    value: np.ndarray
    neighbours: np.ndarray

    def sum(self, edge_values: np.ndarray) -> np.ndarray:
        """Sum ``edge_values`` per vertex. The array must be aligned with ``neighbours``."""
        return np.add.reduceat(edge_values, self.degree.cumsum() - self.degree)


def _dense_ranks(edges: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by ``columns``."""
    ranks = np.zeros(len(edges), np.int64)
    for name in columns:
        distinct = pc.unique(edges[name]).sort()
        ranks = ranks * len(distinct) + pc.index_in(edges[name], distinct).to_numpy()
        if name != columns[0]:
            ranks = np.unique(ranks, return_inverse=True)[1]
    return ranks


def _pack_indices(indices: np.ndarray) -> bytes:
    return indices.astype(np.int32).tobytes()


def _unpack_indices(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.int32)


def _build_blocks(
    edges: DataFrame, keys: list[str], neighbour_keys: list[str], num_blocks: int
) -> DataFrame:
    """Hash-partition the vertices identified by ``keys`` and return one row per block.

    ``slots`` maps each edge to an index into the values that the block receives. ``senders`` holds
    the vertex indices of the outgoing values, and ``sent`` the number of values per target block.
    """

    def pack_block(rows: pa.Table) -> pa.Table:
        vertex_ids = _dense_ranks(rows, keys)
        slots = _dense_ranks(rows, ["target", *neighbour_keys])
        order = np.argsort(vertex_ids * len(rows) + slots)
        degree = np.bincount(vertex_ids)
        vertices = rows.select(keys).take(order[degree.cumsum() - degree])
        routes = np.sort(
            rows["target"].to_numpy().astype(np.int64) * len(degree) + vertex_ids
        )
        targets, senders = np.divmod(
            routes[np.diff(routes, prepend=-1) > 0], len(degree)
        )
        block = {
            "block": rows["block"][:1],
            "members": pa.ListArray.from_arrays(
                [0, len(vertices)], vertices.to_struct_array().combine_chunks()
            ),
            "degree": [degree],
            "total": [np.bincount(vertex_ids, rows["weight"].to_numpy())],
            "group": [_dense_ranks(vertices, keys[:1])],
            "slots": [_pack_indices(slots[order])],
            "senders": [_pack_indices(senders)],
            "sent": [np.bincount(targets)],
        }
        return pa.table(block)

    edges_with_blocks = edges.withColumns(
        {
            "block": pmod(F.hash(keys[0]), num_blocks),
            "target": pmod(F.hash(neighbour_keys[0]), num_blocks),
        }
    )
    schema = (
        f"block int, members array<{edges.select(*keys).schema.simpleString()}>, "
        "degree array<bigint>, total array<double>, group array<bigint>, "
        "slots binary, senders binary, sent array<bigint>"
    )
    return (
        edges_with_blocks.groupBy("block")
        .applyInArrow(pack_block, schema)
        .repartition(num_blocks, "block")
    )


def _send_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        values = row["value"].values.to_numpy()[_unpack_indices(row["senders"])]
        send_counts = row["sent"].values.to_numpy()
        targets, payloads = np.flatnonzero(send_counts), np.split(
            values, send_counts.cumsum()
        )
        messages = {
            "block": targets.astype(np.int32),
            "source": pa.repeat(row["block"], len(targets)),
            "message": [payloads[target].tobytes() for target in targets],
        }
        yield pa.record_batch(messages)


@dataclass(frozen=True)
class VertexSet:
    """The vertices on one side of a bipartite graph, partitioned into ``count`` blocks.

    The *state* of a vertex set has one row per ``block``, with a ``value`` array and optionally
    other arrays, each holding one number per vertex.
    """

    blocks: DataFrame
    count: int

    def start(self, value: Callable[[Column, Column], Column]) -> DataFrame:
        """Build the initial state by applying ``value`` to each vertex's degree and total weight."""
        return self.blocks.select(
            "block", zip_with("degree", "total", value).alias("value")
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Return the ``state`` values that each block of the other vertex set needs for its update."""
        routed = self._beside(self.blocks.select("block", "senders", "sent"), state)
        messages = routed.mapInArrow(
            _send_messages, "block int, source int, message binary"
        )
        sorted_messages = sort_array(collect_list(struct("source", "message")))[
            "message"
        ]
        messages_by_block = messages.repartition(self.count, "block").groupBy("block")
        return messages_by_block.agg(sorted_messages.alias("messages"))

    def update(
        self,
        state: DataFrame,
        messages: DataFrame,
        step: Callable[[Block], Sequence[np.ndarray]],
        names: Sequence[str] = ("value",),
    ) -> DataFrame:
        """Apply ``step`` to each block and materialize its arrays as the next state's ``names`` columns."""

        def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                neighbour_values = np.frombuffer(b"".join(row["messages"].as_py()))
                vertex_arrays = (
                    row[name].values.to_numpy() for name in Block._fields[:-1]
                )
                results = step(
                    Block(
                        *vertex_arrays, neighbour_values[_unpack_indices(row["slots"])]
                    )
                )
                arrays = {name: [result] for name, result in zip(names, results)}
                yield pa.record_batch({"block": pa.repeat(row["block"], 1), **arrays})

        blocks = self._beside(self.blocks.drop("members", "senders", "sent"), state)
        schema = ", ".join(["block int", *(f"{name} array<double>" for name in names)])
        blocks_with_messages = blocks.join(messages.hint("shuffle_hash"), "block")
        return materialize(blocks_with_messages.mapInArrow(apply_step, schema))

    def table(self, state: DataFrame) -> DataFrame:
        """Materialize one row per vertex: its key columns, ``degree``, ``total`` and ``value``."""
        blocks = self._beside(
            self.blocks.select("block", "members", "degree", "total"), state
        )
        vertices = blocks.select(
            inline(arrays_zip("members", "degree", "total", "value"))
        )
        return materialize(vertices.select("members.*", "degree", "total", "value"))

    def _beside(self, blocks: DataFrame, state: DataFrame) -> DataFrame:
        values = state.select("block", "value").repartition(self.count, "block")
        return blocks.join(values.hint("shuffle_hash"), "block")


@contextmanager
def bipartite(
    edges: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    weight: str | None = None,
) -> Iterator[tuple[VertexSet, VertexSet]]:
    """Yield the vertex sets keyed by ``left`` and ``right``, cached for the ``with`` block.

    Without a ``weight`` column every edge has weight 1. All edges of a vertex are in one block, so
    aggregate duplicate edges first; this bounds each degree by the size of the other vertex set.
    """
    weights = col(weight).cast("double") if weight else lit(1.0)
    edges = materialize(edges.select(*left, *right, weights.alias("weight")))
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(cores, math.ceil(edges.count() / EDGES_PER_BLOCK))
    with (
        cached(
            _build_blocks(edges, list(left), list(right), num_blocks)
        ) as left_blocks,
        cached(
            _build_blocks(edges, list(right), list(left), num_blocks)
        ) as right_blocks,
    ):
        # Spark only knows the partitioning of a cache once it has been materialized.
        left_blocks.select("block").union(right_blocks.select("block")).count()
        yield VertexSet(left_blocks, num_blocks), VertexSet(right_blocks, num_blocks)
