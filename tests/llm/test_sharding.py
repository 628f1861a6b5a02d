import random
from collections import Counter

from pyspark.sql.functions import coalesce, lit, octet_length

from quizmill.llm import sharding
from tests.llm.support import documents
from tests.support.tables import assert_same_rows, get_final_plan, rows


def compute_reference_shards(items, max_bytes, bucket=1):
    """Map hashes to shard IDs by recursively splitting oversized buckets of ``(hash, bytes)``."""
    if (
        sum(size for _, size in items) <= max_bytes
        or len({doc_hash for doc_hash, _ in items}) == 1
    ):
        return {doc_hash: bucket for doc_hash, _ in items}
    shift = sharding.HASH_BITS - bucket.bit_length()
    left, right = (
        compute_reference_shards(
            [item for item in items if item[0] >> shift == child], max_bytes, child
        )
        for child in (2 * bucket, 2 * bucket + 1)
    )
    return left | right


def corpus(num_docs):
    rng = random.Random(0)
    return [(n, "é" * rng.randrange(200)) for n in range(num_docs)]


def test_shard_assignments_match_recursive_reference(spark, as_if_large):
    hot_key_records = [(7, f"version {n} " * 9) for n in range(300)]
    edge_cases = [
        (900, None),
        (901, ""),
        (None, "no id"),
        (902, "long" * 9999),
        *[(903, "copy" * 99)] * 9,
    ]
    docs = documents(spark, corpus(600) + hot_key_records + edge_cases)
    directory = sharding.plan_shards(docs, 1000)
    assigned_df = directory.assign(docs)
    size = coalesce(octet_length("text"), lit(0))
    assignments = rows(
        assigned_df.select(sharding.document_hash(), size, "shard_id", "doc_id")
    )

    expected = compute_reference_shards([row[:2] for row in assignments], 1000)
    assert len(assignments) == docs.count() and len(directory.page_depths) > 2
    assert [row[2] for row in assignments] == [expected[row[0]] for row in assignments]
    oversized = {shard for shard, _, size in rows(directory.shards()) if size > 1000}
    assert {doc_id for _, _, shard, doc_id in assignments if shard in oversized} == {
        902,
        903,
    }
    assert not any(
        keyword in get_final_plan(assigned_df)
        for keyword in ("Python", "Arrow", "NestedLoop")
    )


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs = documents(spark, corpus(200)).withColumn("shard_id", lit("replaced"))
    manifest = sharding.write_shards(docs, str(tmp_path), 8000)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(rows(written_df.drop("shard_id")), rows(docs.drop("shard_id")))
    sizes = Counter()
    for shard, text in rows(written_df, "shard_id", "text"):
        sizes[shard] += len(text.encode())
    assert (
        dict(rows(manifest, "shard_id", "shard_bytes")) == sizes
        and max(sizes.values()) <= 8000
    )


def test_adding_documents_only_splits_existing_shards(spark):
    def assign_shards(num_docs):
        docs = documents(spark, corpus(num_docs))
        return dict(
            rows(sharding.plan_shards(docs, 4000).assign(docs), "doc_id", "shard_id")
        )

    before = assign_shards(300)
    after = assign_shards(330)
    assert all(f"{after[n]:b}".startswith(f"{shard:b}") for n, shard in before.items())
    assert 0 < sum(after[n] != shard for n, shard in before.items()) < len(before) / 2


def test_corpus_at_size_limit_has_one_shard_and_empty_corpus_has_none(spark, tmp_path):
    directory = sharding.plan_shards(documents(spark, [(1, "abc"), (2, "de")]), 5)
    assert rows(directory.shards()) == [(1, 0, 5)]
    assert rows(sharding.write_shards(documents(spark, []), str(tmp_path))) == []
