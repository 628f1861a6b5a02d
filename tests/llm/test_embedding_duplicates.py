import math

import numpy as np

from quizmill.llm import embedding_duplicates
from quizmill.llm.collisions import CollisionSearch
from quizmill.llm.embedding_duplicates import embedding_groups
from tests.llm.support import table, with_clashing_columns
from tests.support.tables import assert_same_rows, rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_groups(spark, vectors, search):
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    return sorted(rows(embedding_groups(embeddings_df, search)))


def test_edge_counts_and_groups_match_brute_force_with_skewed_cell(spark, as_if_large):
    rng = np.random.default_rng(0)
    unrelated = normalize_vectors(rng.standard_normal((200, 32)))
    chain = [unrelated[0]]
    for _ in range(20):
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.96))
    cluster = sample_vectors_at_cosine(rng, np.tile(unrelated[1], (200, 1)), 0.975)
    near_misses = sample_vectors_at_cosine(rng, unrelated[2:50], 0.9499)
    dense_clusters = sample_vectors_at_cosine(
        rng, np.repeat([unrelated[1], cluster[0]], 90, axis=0), 0.998
    )
    duplicates = [cluster[:30], 7 * cluster[:5], dense_clusters[:9]]
    vectors = rng.permutation(
        np.vstack(
            [unrelated, *chain, cluster, dense_clusters, *duplicates, near_misses]
        )
    )

    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = np.arange(len(vectors))
    for _ in chain:
        component_ids = np.where(adjacency, component_ids, len(vectors)).min(axis=1)
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in enumerate(component_ids)
    ]
    assert (
        collect_embedding_groups(
            spark, vectors, CollisionSearch(recall=1 - 1e-7, cell_size=32)
        )
        == expected
    )


def test_pairs_just_above_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.standard_normal((3000, 64)))
    vectors = np.vstack([originals, sample_vectors_at_cosine(rng, originals, 0.9501)])
    edge_counts = [
        row[1] for row in collect_embedding_groups(spark, vectors, CollisionSearch())
    ]
    assert max(edge_counts) == 1 and np.mean(edge_counts) >= 0.997


def test_large_dense_cluster_does_not_inflate_tile_count(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_counts = []
    original_tiles = embedding_duplicates._tiles

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(embedding_duplicates, "_tiles", tiles_spy)
    unrelated = normalize_vectors(rng.standard_normal((8000, 64)))
    vectors = np.vstack(
        [
            unrelated,
            sample_vectors_at_cosine(rng, np.tile(unrelated[0], (4000, 1)), 0.995),
        ]
    )
    search = CollisionSearch(recall=0.9, cell_size=128)
    groups = collect_embedding_groups(spark, vectors, search)
    assert {row[1:] for row in groups[8000:]} == {(4000, 0, False)}
    assert tile_counts[0] < 1.5 * search.layout(len(vectors))[0] * len(vectors)


def test_unrelated_vectors_rarely_reach_collision_threshold():
    search = CollisionSearch()
    vectors = normalize_vectors(np.random.default_rng(2).standard_normal((1256, 64)))
    counts = search.count_collisions(vectors[:1000], vectors[1000:])
    assert np.mean(counts >= search.min_collisions()) < 1e-3


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    parallel = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
    ]
    unmatched = [(23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0]), (None, [1.0, 2.0])]
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [*enumerate(invalid), *parallel, *unmatched]
    )
    expected = [(n, 0, n, True) for n in [*range(len(invalid)), 23, 24, None]]
    expected += [(n, 3, 20, n == 20) for n, _ in parallel]
    assert_same_rows(
        rows(embedding_groups(with_clashing_columns(embeddings_df))), expected
    )


def test_empty_table_has_no_groups(spark):
    assert embedding_groups(
        table(spark, "vec_id bigint, embedding array<float>", [])
    ).isEmpty()
