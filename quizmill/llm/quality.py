"""A quality classifier based on document-level text statistics.

The features describe characters, words and repetition, so the model needs no word lists and
supports any whitespace-delimited language. Scoring is a single pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from quizmill.llm.additive_model import AdditiveModel, fit_additive_model, sigmoid
from quizmill.llm.arrays import (
    to_list_array,
    differs_from_previous,
    segment_ids,
    segment_sums,
)
from quizmill.llm.corpus import read_corpus
from quizmill.llm.labels import in_fold, labelled_sample, score_report
from quizmill.llm.words import (
    TokenizedTexts,
    concat_text_bytes,
    hash_ngrams,
    split_at_whitespace,
    iter_chunk_slices,
)

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "non_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "commonest_word",
)


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes, offsets = concat_text_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = segment_ids(sizes) * 256 + np.frombuffer(text_bytes, np.uint8)[:-1]
    counts = np.bincount(bin_indices, minlength=256 * len(sizes)).reshape(-1, 256)
    return {
        name: counts[:, list(byte_values)].sum(axis=1) / sizes
        for name, byte_values in _CHARACTER_CLASSES.items()
    }


def _count_repeated_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate n-gram count and the maximum n-gram frequency for each text."""
    ngram_hashes = hash_ngrams(hashes, n)
    word_text_ids = segment_ids(words.counts).astype(np.uint64)
    start_text_ids = word_text_ids[: len(ngram_hashes)]
    end_text_ids = word_text_ids[n - 1 :]
    keys = np.sort(
        (start_text_ids << np.uint64(48) | ngram_hashes >> np.uint64(16))[
            start_text_ids == end_text_ids
        ]
    )
    starts = np.flatnonzero(differs_from_previous(keys))
    counts = np.diff(starts, append=len(keys))
    ngram_text_ids = (keys[starts] >> np.uint64(48)).astype(np.int64)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, ngram_text_ids, counts)
    return np.bincount(ngram_text_ids, counts - 1, len(max_counts)), max_counts


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_at_whitespace(texts)
    hashes = words.hashes()
    total = np.maximum(words.counts, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / total

    first_byte = words.data[words.starts]
    is_letter = (first_byte > 127) | (
        (first_byte >= ord("a")) & (first_byte <= ord("z"))
    )
    repeated_words, max_word_frequency = _count_repeated_ngrams(words, hashes, 1)
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean(words.lengths)),
        "short_words": mean(is_letter & (words.lengths <= 3)),
        "long_words": mean(words.lengths > 20),
        "non_words": mean(~is_letter),
        "repeated_words": repeated_words / total,
        "repeated_pairs": _count_repeated_ngrams(words, hashes, 2)[0] / total,
        "repeated_phrases": _count_repeated_ngrams(words, hashes, 5)[0] / total,
        "commonest_word": max_word_frequency / total,
    }


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Nulls are treated as empty strings."""
    features = np.empty((len(texts), len(FEATURES)))
    for chunk in iter_chunk_slices(texts):
        values = _character_shares(texts[chunk]) | _word_statistics(texts[chunk])
        features[chunk] = np.column_stack([values[name] for name in FEATURES])
    return features


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality``, using up to ``max_training_rows`` documents.

    Features are collected to the driver, but texts are not. Documents are deduplicated, and null or
    unmatched labels are ignored. With no labels, every text scores 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(text_features(texts))

    sample = (
        labelled_sample(docs, labels, "quality", max_training_rows)
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), sample["label"].to_numpy()
    )


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability that ``text_col`` is high quality. Nulls score as empty strings."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.log_odds(text_features(texts))))

    return score(col(text_col).cast("string"))


def _is_held_out() -> Column:
    return in_fold(0, folds=5)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`quality_scores` accepts, keeping all columns."""
    model = fit_quality_model(docs, labels.filter(~_is_held_out()))
    return docs.filter(quality_score(model) >= min_score)


def quality_scores(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)`` for each ``(doc_id, text)`` row.

    One fifth of the ids are held out from training so the output can be used for evaluation.
    """
    model = fit_quality_model(docs, labels.filter(~_is_held_out()))
    return score_report(docs, quality_score(model), _is_held_out(), min_score)


def run_quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Train the quality model on the labelled documents and score all documents."""
    labels = read_corpus(spark, data_dir, "labels")
    return quality_scores(read_corpus(spark, data_dir), labels, min_score)
