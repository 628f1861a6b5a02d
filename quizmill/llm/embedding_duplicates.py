"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first. The rest are hashed into one bucket (``cell``) per LSH
table (``deal``). Oversized buckets are split into blocks, and the block pairs, or *tiles*, are
searched by separate tasks. A tile emits one row per linked vector, with its link count and a local
component root, so individual pairs are never shuffled.

A very large cluster of near-identical vectors would still need a quadratic number of tiles. Such
clusters are detected by sampling, and the vectors close enough to a cluster's pivot form a *core
cluster*. Its members are guaranteed to link to each other, so they are only counted, and are
compared only with vectors outside their core cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from quizmill.llm.arrays import to_list_array
from quizmill.llm.collisions import (
    CollisionSearch,
    generate_random_projections,
    rescale_vectors,
    l2_normalize,
)
from quizmill.llm.corpus import read_corpus
from quizmill.llm.groups import find_local_components, find_connected_components
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize

_TILE_KEYS = ["deal", "cell", "low_block", "high_block"]
_PIVOT_SAMPLE_ROWS = 2000


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matrix of matching vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _as_matrix(vectors.filter(dims == dim))


def _assign_lsh_cells(num_tables: int, num_bits: int) -> Column:
    """Return a vector's bucket in each LSH table. Different dimensions never share a bucket."""

    @arrow_udf("array<bigint>")
    def hash_to_buckets(vectors: pa.Array) -> pa.Array:
        buckets = np.zeros((len(vectors), num_tables), np.int64)
        for row_mask, matrix in _group_by_dimension(vectors):
            num_rows, dim = matrix.shape
            sign_bits = (
                rescale_vectors(matrix)
                @ generate_random_projections(dim, num_tables * num_bits, purpose=1)
                > 0
            )
            hashes = sign_bits.reshape(num_rows, num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
            buckets[row_mask] = (dim << num_bits) + hashes
        return to_list_array(buckets)

    return hash_to_buckets("embedding")


def _assign_core_cluster(sample: DataFrame, search: CollisionSearch) -> Column:
    """Return a vector's core cluster id, or null. The sample only affects performance."""
    sample_by_dim = _group_by_dimension(
        sample.select("embedding").limit(_PIVOT_SAMPLE_ROWS).toArrow()[0]
    )
    pivots = {
        matrix.shape[1]: search.find_pivots(matrix) for _, matrix in sample_by_dim
    }

    @arrow_udf("bigint")
    def find_core_ids(vectors: pa.Array) -> pa.Array:
        core_ids = np.full(len(vectors), -1)
        for row_mask, matrix in _group_by_dimension(vectors):
            dim = matrix.shape[1]
            if len(pivots.get(dim, ())):
                in_core = l2_normalize(matrix) @ pivots[dim].T >= search.core_cosine
                pivot_ids = dim * _PIVOT_SAMPLE_ROWS + in_core.argmax(axis=1)
                core_ids[row_mask] = np.where(in_core.any(axis=1), pivot_ids, -1)
        return pa.array(core_ids, mask=core_ids < 0)

    return find_core_ids("embedding")


def _link_core_cluster_members(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", "copies", "core").dropna()
    core_stats = members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return lookup_join(members, core_stats, ["core"]).selectExpr(
        "node", "root", "size - copies AS links"
    )


def _tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every tile that includes its block.

    The largest core cluster in an oversized bucket gets dedicated blocks, which are never paired
    with each other.
    """
    entries = nodes.select("*", posexplode("cells").alias("deal", "cell"))
    largest_core = F.max(when(col("core").isNotNull(), struct("count", "core")))
    core_size = coalesce(largest_core["count"], lit(0))
    oversized_buckets = (
        entries.groupBy("deal", "cell", "core")
        .count()
        .groupBy("deal", "cell")
        .agg(
            largest_core["core"].alias("main_core"),
            ceil(core_size / block_size).alias("core_blocks"),
            ceil((F.sum("count") - core_size) / block_size).alias("other_blocks"),
            F.sum("count").alias("size"),
        )
        .filter(col("size") > block_size)
    )
    block_expr = """IF(core = main_core, other_blocks + pmod(xxhash64(node), core_blocks),
        pmod(xxhash64(node), other_blocks))"""
    partners_expr = (
        "sequence(0, other_blocks + IF(core = main_core, 0, core_blocks) - 1)"
    )
    return (
        lookup_join(entries, materialize(oversized_buckets), ["deal", "cell"])
        .fillna({"core_blocks": 0, "other_blocks": 1})
        .filter("other_blocks > 0")
        .selectExpr(
            *entries.columns,
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _search_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    table_id, low_block, high_block = (
        tile[name][0].as_py() for name in ("deal", "low_block", "high_block")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _as_matrix(tile["embedding"])
    buckets = _as_matrix(tile["cells"])
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)

    core_ids = tile["core"].fill_null(-1).to_numpy()
    is_candidate = (nodes[left, None] < nodes[right]) | (low_block != high_block)
    is_candidate &= (core_ids[left, None] != core_ids[right]) | (core_ids[right] < 0)
    rows, columns = np.nonzero(
        search.close_pairs(vectors[left], vectors[right], is_candidate)
    )
    left, right = left[rows], right[columns]
    # To avoid double counting, keep a pair only in the first LSH table where it collides.
    for earlier_buckets in buckets.T[:table_id]:
        is_new = earlier_buckets[left] != earlier_buckets[right]
        left, right = left[is_new], right[is_new]

    link_counts = np.bincount(left, copies[right], len(tile))
    link_counts += np.bincount(right, copies[left], len(tile))
    linked, roots = find_local_components(left, right)
    return pa.table(
        {
            "node": nodes[linked],
            "root": nodes[roots],
            "links": link_counts[linked].astype(np.int64),
        }
    )


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding, fingerprint)``, with a null fingerprint for invalid rows."""
    is_float32 = dict(embeddings.dtypes).get("embedding") == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        col("vec_id").isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    fingerprint = array(*(xxhash64(lit(seed), vector) for seed in range(2)))
    return embeddings.select(
        col("vec_id").cast("bigint"),
        vector.alias("embedding"),
        when(is_valid, fingerprint).alias("fingerprint"),
    )


def embedding_groups(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other rows found with a cosine similarity of at least
    ``search.min_cosine``, computed in double precision. ``component_id`` is the smallest id in the
    row's connected component, and ``kept`` is true for that id.

    A vector that is null, empty or zero, contains a null or non-finite value, or has a null id has
    no links and is kept. Vectors of different dimensions never link. Duplicate rows link to each
    other. Other columns are ignored.
    """
    vectors = _with_fingerprint(embeddings)
    valid_vectors = vectors.filter("fingerprint IS NOT NULL")
    num_rows = embeddings.count()
    sample = valid_vectors.sample(
        _PIVOT_SAMPLE_ROWS / max(num_rows, _PIVOT_SAMPLE_ROWS), seed=0
    )
    nodes = materialize(
        valid_vectors.groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumns(
            {
                "cells": _assign_lsh_cells(*search.layout(num_rows)),
                "core": _assign_core_cluster(sample, search),
            }
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, search)

    tiles = _tiles(nodes.drop("fingerprint"), 2 * search.cell_size).groupBy(*_TILE_KEYS)
    tile_links = tiles.applyInArrow(
        search_tile, "node bigint, root bigint, links bigint"
    )
    all_links = materialize(tile_links.union(_link_core_cluster_members(nodes)))
    components = find_connected_components(
        all_links.filter("node != root").select("node", "root")
    )
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))

    node_stats = nodes.select("fingerprint", "node", "copies")
    node_stats = node_stats.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    return lookup_join(
        vectors.drop("embedding"), node_stats, ["fingerprint"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "coalesce(component, node, vec_id) <=> vec_id AS kept",
    )


def run_embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = CollisionSearch.min_cosine
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the one to keep in each cluster."""
    return embedding_groups(
        read_corpus(spark, data_dir, "embeddings"), CollisionSearch(min_cosine)
    )
