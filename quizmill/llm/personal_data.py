"""Detect and redact personal data (PII): email and IP addresses, card numbers and phone numbers.

Strict patterns produce the *base* spans. Permissive generators add more candidates: obfuscated and
non-ASCII addresses, IPv6, national phone formats, and numbers not delimited from adjacent text.
Boosted trees score each candidate on its format and context, and a calibrated threshold per kind
decides whether to accept it. The trees are compiled to SQL, so the corpus never leaves the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from quizmill.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from quizmill.llm.corpus import read_corpus
from quizmill.llm.span_candidates import (
    KINDS,
    TEXT_KEY,
    find_candidate_spans,
    span_features,
    with_text_key,
)
from quizmill.llm.span_examples import generate_synthetic_examples
from quizmill.plans.joins import lookup_join
from quizmill.plans.projection import compute_once

MAX_TRAINING_SPANS = 50_000
MIN_PRECISION = 0.99

_CALIBRATION_FOLDS = 4
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, is_base: boolean>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted ``trees`` that score candidates, and a score threshold per kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the threshold that maximises recall subject to ``min_precision``.

    The threshold lies midway between the lowest accepted score and the next lower one. If no
    threshold reaches ``min_precision``, return a value above every possible score.
    """
    levels, level_ids = np.unique(-scores, return_inverse=True)
    true_positives = np.bincount(level_ids, labels).cumsum()
    meets_precision = true_positives >= min_precision * np.bincount(level_ids).cumsum()
    if not meets_precision.any():
        return 2.0
    best_index = (true_positives * meets_precision).argmax()
    return float(-np.append(levels, 0.0)[best_index : best_index + 2].mean())


def fit_span_model(
    annotated_docs: DataFrame,
    max_training_spans: int = MAX_TRAINING_SPANS,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Train on ``(doc_id, text, spans)``, where each span has a ``kind``, ``start`` and ``end``.

    A candidate is labelled positive if it exactly matches an annotated span. Features for at most
    ``max_training_spans`` candidates are collected to the driver. Candidates from a quarter of the
    texts are held out to calibrate the thresholds. For a kind with no held-out positives, only
    base spans are detected.
    """
    texts = with_text_key(annotated_docs.select("doc_id", "text", "spans"))
    join_keys = [*TEXT_KEY, "kind", "start", "end"]
    ground_truth = texts.select(*TEXT_KEY, inline("spans")).select(
        *join_keys, lit(1).alias("label")
    )
    sample = (
        lookup_join(
            find_candidate_spans(texts).filter("NOT is_base"),
            ground_truth.distinct(),
            join_keys,
        )
        .orderBy(xxhash64(*join_keys), "before", "after")
        .limit(max_training_spans)
        .select(
            pmod("text_hash", lit(_CALIBRATION_FOLDS)),
            coalesce("label", lit(0)),
            *span_features().values(),
        )
    )
    dataset = np.array(sample.collect(), float).reshape(-1, len(sample.columns))
    is_held_out = dataset[:, 0] == 0
    labels = dataset[:, 1]
    features = dataset[:, 2:]
    trees = fit_boosted_trees(features[~is_held_out], labels[~is_held_out])

    def fit_threshold(kind: str) -> float:
        mask = is_held_out & (
            features[:, list(span_features()).index(f"is_{kind}")] == 1
        )
        return calibrate_threshold(
            trees.chance(features[mask]), labels[mask], min_precision
        )

    return SpanModel(trees, {kind: fit_threshold(kind) for kind in KINDS})


def _select_spans(texts: DataFrame, model: SpanModel) -> DataFrame:
    """Return the accepted ``spans`` of each distinct text that has any, sorted by start and kind."""
    features = span_features()
    rank = (array_position(lit(list(KINDS)), col("kind")) - 1).cast("int")
    threshold = get(lit([model.thresholds[kind] for kind in KINDS]), rank)
    candidates = compute_once(find_candidate_spans(texts), features)
    score = expr(model.trees.as_sql(list(features)))
    accepted = candidates.filter(col("is_base") | (score >= threshold))

    span_window = Window.partitionBy(*TEXT_KEY).orderBy(
        "start", desc("end"), desc("is_base"), rank
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", rank.alias("rank"), "end", "kind", "is_base")
    return (
        accepted.withColumn("covered", coalesce(prev_max_end, lit(0)))
        .filter("is_base OR end > covered")
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    rows = docs.select(struct("*").alias("row"), "doc_id", col("text").cast("string"))
    texts = with_text_key(rows)
    joined = lookup_join(texts, _select_spans(texts, model), TEXT_KEY)
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``(doc_id, text)`` row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``is_base``.
    Base spans are always kept, even where two kinds overlap. Predicted spans are kept unless
    contained in another span. Null or empty text has no spans. Rows with a null or duplicate id are
    each evaluated on their own text, and other columns are ignored.
    """
    spans = transform("spans", lambda span: span.dropFields("rank"))
    return _with_spans(docs, model).select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span in ``text`` with a tag such as ``<EMAIL>``, preserving nulls."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring("row.text", acc.end + 1, span.start - acc.end)
        text = concat(acc.text, gap, lit("<"), upper(span.kind), lit(">"))
        updated = struct(text.alias("text"), span.end.alias("end"))
        return when(span.end > acc.end, updated).otherwise(acc)

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    redacted = aggregate(
        "spans",
        initial,
        redact_span,
        lambda acc: concat(acc.text, substr("row.text", acc.end + 1)),
    )
    rows = _with_spans(docs, model).select(
        col("row").withField("text", redacted).alias("row")
    )
    return rows.select("row.*")


def personal_data_report(detections: DataFrame) -> DataFrame:
    """Report each document's base span counts by kind, base span digest and serialised spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def run_personal_data(
    spark: SparkSession, data_dir: str, annotations: str | None = None
) -> DataFrame:
    """Report the personal data in each document.

    ``annotations`` is the path to Parquet training data with columns ``(doc_id, text, spans)``.
    If omitted, the model is trained on synthetic examples.
    """
    examples = (
        spark.read.parquet(annotations)
        if annotations
        else generate_synthetic_examples(spark)
    )
    detections = find_personal_data(
        read_corpus(spark, data_dir), fit_span_model(examples)
    )
    return personal_data_report(detections)
