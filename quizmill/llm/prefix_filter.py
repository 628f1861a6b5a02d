"""Exact prefix filtering to find candidate pairs of similar texts in different components.

Each text's shingles are sorted by ascending frequency. Similar texts overlap so much that their
rarest shared shingle falls in the prefix of both (Xiao, Wang, Lin and Yu, WWW 2008). Boilerplate
sorts last, so texts that share nothing else are never paired. Texts in the same component are not
paired either.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, struct

from quizmill.llm.arrays import segment_ids
from quizmill.llm.minhash import MinHash
from quizmill.llm.side_tables import materialize_side_table
from quizmill.llm.words import chunk_batches
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize


def _build_shingle_prefixes(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each text's prefix shingles that also occur in another text.

    ``rarer`` is the shingle's zero-based position within its text, by ascending frequency.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = list(minhash.shingle_sets(chunk["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            doc_metadata = chunk.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
            yield doc_metadata.take(segment_ids(sizes)).append_column(
                "shingle", shingles
            )

    shingles = texts.select("doc_id", "component", "text").mapInArrow(
        explode_shingles, "doc_id bigint, component bigint, size bigint, shingle bigint"
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("rarer", col("size") - row_number().over(frequency_window))
        .filter(100 * col("rarer") <= (100 - minhash.threshold_percent) * col("size"))
        .drop("count")
    )


def _can_reach_threshold(
    size: str, position: str, other_size: str, threshold_percent: int
) -> Column:
    """Check if two texts meet the threshold assuming all remaining shingles of one are shared."""
    return expr(
        f"100 * ({size} - {position}) >= {threshold_percent} * ({other_size} + {position})"
    )


def find_candidate_pairs(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate id pairs from ``(doc_id, component, text)`` rows.

    The result is a superset of the matching pairs between different components.
    """
    threshold_percent = minhash.threshold_percent
    prefixes = materialize(_build_shingle_prefixes(texts, minhash))
    min_aggs = [F.min(name).alias(name) for name in ("size", "rarer")]
    cross_component_shingles = materialize_side_table(
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("members"), *min_aggs)
        .groupBy("shingle")
        .agg(
            count("*").alias("components"),
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
            F.min("rarer").alias("least_rarer"),
        )
        .filter("components > 1")
    )
    best_case_other_size = "greatest(least_size, size - rarer + least_rarer)"
    candidates = lookup_join(
        prefixes, cross_component_shingles, ["shingle"], "inner"
    ).filter(
        _can_reach_threshold("size", "rarer", best_case_other_size, threshold_percent)
    )
    # Every new edge has an endpoint outside the largest component, so avoid self-joining it.
    return (
        candidates.filter("component != largest")
        .alias("a")
        .join(candidates.alias("b"), "shingle")
        .filter("b.component = b.largest OR a.component < b.component")
        .filter(_can_reach_threshold("a.size", "a.rarer", "b.size", threshold_percent))
        .filter(_can_reach_threshold("b.size", "b.rarer", "a.size", threshold_percent))
        .selectExpr("a.doc_id AS outsider_id", "b.doc_id AS other_id")
        .distinct()
    )
