"""Shared classifier utilities: held-out folds, size-limited training samples and score reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from quizmill.llm.corpus import select_id_and_text
from quizmill.plans.scratch import materialize


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in ``fold``, by CRC-32 of ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``max_rows`` ids, sampled by lowest hash.

    Labels other than 0 and 1 are ignored, and an id with both labels resolves to 1.
    """
    valid_labels = materialize(
        labels.filter(col(label_column).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # orderBy + limit sends each partition's top rows to a single task, so filter most out first.
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        hash_fraction * valid_labels.count() <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(hash_fraction, "doc_id").limit(max_rows)
    return select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")


def score_report(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    """Return each document's score, predicted label and whether it was held out from training."""
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
