import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from quizmill.llm import near_duplicates, sql
from quizmill.llm.groups import find_connected_components
from quizmill.llm.minhash import MinHash, compute_signatures
from tests.llm.support import documents, table, words
from tests.support.tables import assert_same_rows, rows


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def compare_all_pairs(texts):
    sets = [shingles(text) for text in texts]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


def build_edge_case_corpus():
    """Build edit chains, near-threshold clusters, boilerplate and a pair exactly at the threshold."""
    rng = random.Random(1)
    texts = [words(rng, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(3, 7)))
    cluster = [words(rng, 120)]
    for _ in range(150):
        cluster.append(apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 5)))
    boilerplate = words(rng, 60)
    texts += cluster + [
        boilerplate + words(rng, rng.randint(2, 30)) for _ in range(120)
    ]
    texts += [list("abcdefg"), list("abcdefgh"), list("klmnop"), list("klmnopq")]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE ",
        "hi",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 9,
    ]
    texts = [" ".join(text) for text in texts] + edge_cases + ["x " * 5, "x " * 4]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, as_if_large):
    texts = build_edge_case_corpus()
    groups = near_duplicates.near_duplicate_groups(
        documents(spark, list(enumerate(texts)))
    )
    assert sorted(rows(groups)) == compare_all_pairs(texts)


def test_groups_match_reference_sql_on_sample_corpus(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(sql.NEAR_DUPLICATES).fetchall()
    assert_same_rows(
        rows(near_duplicates.run_near_duplicates(spark, sample_dir)), expected
    )


def test_comparison_count_is_linear_for_large_groups_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(2)
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges, *args):
        comparison_counts.append(edges.count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    original = words(rng, 150)
    boilerplate = words(rng, 80)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)]
    texts += [
        boilerplate + apply_random_edits(rng, words(rng, 20), 20) for _ in range(1500)
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    assert (
        near_duplicates.near_duplicate_groups(docs).filter("kept").count() == 1 + 1500
    )
    assert sum(comparison_counts) < 3 * len(texts)


def test_deduplication_preserves_columns_and_compares_long_texts_in_full(spark):
    rng = random.Random(3)
    prefix = words(rng, 100_000)
    original, divergent = (prefix + words(rng, 100_000) for _ in range(2))
    texts = [
        " ".join(text)
        for text in (original, apply_random_edits(rng, original, 50), divergent)
    ]
    records = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = documents(spark, [*records, (8, "twice"), (9, None)])
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        rows(deduplicated_df, "doc_id"), [(0,), (2,), (None,), (None,), (7,), (9,)]
    )


def test_deduplication_keeps_same_row_regardless_of_input_order(spark):
    records = [(1, "loaded many times", f"crawl {n % 7}") for n in range(300)]
    records += [
        (2, "one text", "a"),
        (2, "another text", "a"),
        (3, "", "a"),
        (3, "", "a"),
    ]
    forward, backward = (
        sorted(
            rows(near_duplicates.drop_near_duplicates(documents(spark, input_records)))
        )
        for input_records in (records, records[::-1])
    )
    assert forward == backward
    assert [row[0] for row in forward] == [1, 2, 2, 3, 3]


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [12, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(length):
    rng, minhash = random.Random(length), MinHash()
    estimates, similarities = [], []
    for _ in range(60):
        tokens = words(rng, length)
        texts = [
            " ".join(tokens),
            " ".join(tokens[length // 4 :] + words(rng, length // 8)),
        ]
        a, b = compute_signatures(
            list(minhash.shingle_sets(pa.array(texts))), minhash.probe_orders()
        )
        x, y = map(shingles, texts)
        assert a.all() and b.all()
        estimates.append(np.mean(a == b))
        similarities.append(len(x & y) / len(x | y))
    assert np.mean(estimates) == approx(np.mean(similarities), abs=0.02)


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(4).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(200) if leaf != 50)]
    components = find_connected_components(
        table(spark, "a bigint, b bigint", edges), links_per_task=60
    )
    assert dict(rows(components)) == dict.fromkeys(chain, 1000) | dict.fromkeys(
        range(200), 0
    )
