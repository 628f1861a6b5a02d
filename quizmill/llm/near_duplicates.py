"""Near-duplicate detection using MinHash LSH over word shingles.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The remaining documents are assigned to one LSH bucket per band of their sketch.
3. Each bucket generates a star graph that pairs its most central member with every other member.
   A document keeps only its most frequent centre, and that pair is verified on the full sets.
4. Star graphs miss matches between members that are not both similar to a centre, so members of
   buckets that still span several components are resolved with an exact prefix filter.

As a result, matching documents that share a bucket are always connected, regardless of bucket size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    mode,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from quizmill.llm.corpus import (
    select_id_and_text,
    semi_join_ids,
    read_corpus,
    anti_join_ids,
)
from quizmill.llm.groups import find_connected_components
from quizmill.llm.minhash import SKETCH_SCHEMA, MinHash
from quizmill.llm.prefix_filter import find_candidate_pairs
from quizmill.llm.side_tables import broadcast_if_small, materialize_side_table
from quizmill.plans.joins import first_per_key, lookup_join
from quizmill.plans.scratch import materialize


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set, or null for unmatchable rows."""
    is_matchable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = (
        sketches.filter(is_matchable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(sketches, materialize_side_table(duplicates), ["fingerprint"])
    return joined.withColumn(
        "original", when(is_matchable, coalesce("original", "doc_id"))
    )


def _find_lsh_candidates(canonical_sketches: DataFrame) -> DataFrame:
    """Return documents with their shared ``buckets`` and those buckets' total size, ``company``.

    The more central a document is to its cluster, the more large buckets it appears in.
    """
    entries = canonical_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize_side_table(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    return (
        lookup_join(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(collect_set("bucket").alias("buckets"), F.sum("count").alias("company"))
    )


def _star_edges(members: DataFrame) -> DataFrame:
    most_central = F.min(struct(-col("company"), "doc_id"))["doc_id"].alias("centre_id")
    centres = materialize_side_table(members.groupBy("bucket").agg(most_central))
    edges = lookup_join(members, centres, ["bucket"], "inner").filter(
        "doc_id != centre_id"
    )
    most_frequent_centre = mode("centre_id", deterministic=True).alias("centre_id")
    return (
        edges.groupBy("doc_id").agg(most_frequent_centre).select("centre_id", "doc_id")
    )


def _confirm(edges: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= minhash.threshold_percent * (
            len(left) + len(right) - overlap
        )

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                minhash.shingle_sets(batch[name])
                for name in ("centre_text", "member_text")
            ]
            mask = np.fromiter(map(is_similar, *sides), bool)
            yield batch.select(["centre_id", "member_id"]).filter(mask)

    # A centre can have a very high degree, so join its text last to avoid shuffling it per edge.
    pairs = edges.toDF("centre_id", "member_id")
    pairs = lookup_join(
        pairs, texts.toDF("member_id", "member_text"), ["member_id"], "inner"
    )
    pairs = lookup_join(
        pairs, texts.toDF("centre_id", "centre_text"), ["centre_id"], "inner"
    )
    return materialize(
        pairs.mapInArrow(filter_similar, "centre_id bigint, member_id bigint")
    )


def _with_components(
    df: DataFrame, components: DataFrame, key: str = "doc_id"
) -> DataFrame:
    joined = lookup_join(
        df, broadcast_if_small(components.toDF(key, "component")), [key]
    )
    return joined.withColumn("component", coalesce("component", key))


def _cluster_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``(node, component)`` for candidates that match at least one other candidate."""
    members = candidates.select("doc_id", "company", explode("buckets").alias("bucket"))
    components = find_connected_components(
        _confirm(_star_edges(members), texts, minhash)
    )

    mixed_buckets = materialize_side_table(
        _with_components(members, components)
        .groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("is_mixed"))
        .filter("is_mixed")
        .select("bucket")
    )
    if mixed_buckets.isEmpty():
        return components
    unresolved_ids = lookup_join(
        members, mixed_buckets, ["bucket"], "left_semi"
    ).select("doc_id")
    unresolved_texts = semi_join_ids(texts, unresolved_ids.distinct())
    edges = find_candidate_pairs(
        _with_components(unresolved_texts, components), minhash
    )
    return find_connected_components(
        components.union(_confirm(edges, unresolved_texts, minhash))
    )


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Text is split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id
    in the connected component, and the document with that id is marked ``kept``.

    Rows with null text, no words or a null id never match and are always kept. Each id should
    identify one text; duplicate input rows give duplicate output rows. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    sketches = _with_canonical_id(
        materialize(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
    )
    candidates = materialize(_find_lsh_candidates(sketches.filter("doc_id = original")))
    components = _cluster_candidates(
        candidates, materialize(semi_join_ids(texts, candidates)), minhash
    )
    return _with_components(sketches, components, "original").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component, doc_id) <=> doc_id AS kept",
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, using a row hash as a deterministic tiebreaker."""
    rows = docs.select(
        "doc_id", sha2("text", 256).alias("digest"), struct("*").alias("row")
    )
    return first_per_key(rows, ["doc_id", "digest"], [xxhash64(to_json("row"))]).select(
        "row.*"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`near_duplicate_groups`, preserving all columns.

    Rows with the same id and text as a kept document are also deduplicated to a single row.
    Rows with a null id or no words cannot match, so all of them are retained.
    """
    groups = near_duplicate_groups(docs, minhash)
    duplicate_ids = materialize(
        groups.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(every("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    unique_docs = anti_join_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(_drop_exact_duplicates(semi_join_ids(docs, repeated_ids)))


def run_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold_percent: int = MinHash.threshold_percent,
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    minhash = MinHash(threshold_percent=threshold_percent)
    return near_duplicate_groups(read_corpus(spark, data_dir), minhash)
