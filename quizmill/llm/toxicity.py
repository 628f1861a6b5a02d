"""A toxicity classifier that compares how well two Zstandard dictionaries compress a text.

Toxic text is mostly ordinary words. Zstandard's own trainer keeps the *frequent* segments of its
samples, so it would fill both dictionaries with different ordinary words, and that noise would mask
the few abusive ones. Here each dictionary keeps the *discriminative* segments of its class: those
much more frequent there than in the other class, by a statistically significant margin.

Every text is split into short, overlapping windows, and each window is compressed with both
dictionaries. Three things are calibrated on the labels: the minimum frequency ratio of a segment,
the minimum bytes saved for a window to count as toxic, and a logistic regression that maps window
statistics to a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, greatest, lit, log

from quizmill.llm.additive_model import sigmoid
from quizmill.llm.arrays import (
    to_list_array,
    segment_offsets,
    distinct,
    segment_ids,
    concat_ranges,
)
from quizmill.llm.corpus import read_corpus
from quizmill.llm.labels import in_fold, labelled_sample, score_report
from quizmill.llm.minhash import MinHash
from quizmill.llm.words import (
    SPACE,
    chunk_batches,
    split_at_punctuation,
    iter_chunk_slices,
)
from quizmill.plans.joins import first_per_key
from quizmill.plans.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.7

_SEGMENT_BYTES = 6
_FREQUENCY_RATIOS = (4, 8, 16)
_DICTIONARY_BYTES = 1 << 15
_NOT_UTF8 = b"\xff"

# Zstandard stores fewer than 64 literals uncompressed, so only matches change a window's length.
_WINDOW_BYTES = 56
_WINDOW_STEP = _WINDOW_BYTES - _SEGMENT_BYTES + 1
# Without compressible padding, a window with one short match would be stored uncompressed.
_PADDED_BYTES = 80
_SAVING_LEVELS = 16
_WINDOWS_PER_CALL = 20_000


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalise each text to lower-case words, with one space before, between and after them."""
    words = split_at_punctuation(texts)
    is_word_byte = words.data != SPACE
    packed = b" " + words.data[1:][is_word_byte[1:] | is_word_byte[:-1]].tobytes()
    offsets = segment_offsets(words.lengths + 1)[words.bounds].tolist()
    return [packed[start : end + 1] for start, end in pairwise(offsets)]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_SEGMENT_BYTES,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=4,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    spans = np.full((len(windows), 2), _PADDED_BYTES, np.uint64)
    spans[:, 0] *= np.arange(len(windows), dtype=np.uint64)
    buffer = zstandard.BufferWithSegments(windows.tobytes(), spans.tobytes())
    return np.fromiter(map(len, compressor.multi_compress_to_buffer(buffer)), np.int64)


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the Zstandard dictionaries for ``toxic`` and for ``ordinary`` text."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return a histogram for each text of the bytes the toxic dictionary saves per window."""
        toxic = _build_compressor(self.toxic)
        ordinary = _build_compressor(self.ordinary)
        counts = np.zeros((len(texts), _SAVING_LEVELS), np.int64)
        for chunk in iter_chunk_slices(texts):
            for text_ids, windows in _iter_window_batches(
                _normalize_texts(texts[chunk])
            ):
                saved = _compressed_lengths(ordinary, windows) - _compressed_lengths(
                    toxic, windows
                )
                np.add.at(
                    counts[chunk], (text_ids, saved.clip(0, _SAVING_LEVELS - 1)), 1
                )
        return counts


def _iter_window_batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, padded windows) that cover every segment of the texts."""
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(bytes(_WINDOW_BYTES).join([*texts, b""]), np.uint8)
    counts = np.maximum(sizes - _SEGMENT_BYTES, 0) // _WINDOW_STEP + 1
    text_ids = segment_ids(counts)
    starts = segment_offsets(sizes + _WINDOW_BYTES)[
        text_ids
    ] + _WINDOW_STEP * concat_ranges(0, counts)
    all_windows = np.lib.stride_tricks.sliding_window_view(data, _WINDOW_BYTES)
    for batch_start in range(0, len(starts), _WINDOWS_PER_CALL):
        batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_CALL)
        padding = ((0, 0), (0, _PADDED_BYTES - _WINDOW_BYTES))
        yield text_ids[batch_slice], np.pad(all_windows[starts[batch_slice]], padding)


def _evidence(savings: np.ndarray, min_saving: int) -> np.ndarray:
    """Build the features: an intercept and log counts of windows, toxic windows and bytes saved.

    The bytes saved by toxic windows matter in short texts, where several insults share one window.
    """
    toxic_windows = savings[:, min_saving:].sum(axis=1)
    total_windows = savings.sum(axis=1)
    saved_bytes = savings[:, min_saving:] @ np.arange(min_saving, _SAVING_LEVELS)
    toxic_features = np.log1p([toxic_windows, saved_bytes])
    return np.column_stack(
        [np.ones(len(savings)), np.log(total_windows), *toxic_features]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and their calibrated parameters.

    Attributes:
        dictionaries: The dictionaries used to compress each window.
        min_saving: The bytes that the toxic dictionary must save for a window to count as toxic.
        weights: Logistic regression coefficients for the intercept, text length, toxic window
            count and bytes saved.
    """

    dictionaries: Dictionaries
    min_saving: int
    weights: np.ndarray


def _extract_segments(text: bytes) -> np.ndarray:
    """Return the distinct segments (byte n-grams) of a text, encoded as big-endian integers."""
    num_segments = max(len(text) - _SEGMENT_BYTES + 1, 0)
    uint64_view = np.ndarray(num_segments, ">u8", text + bytes(8), strides=(1,))
    return distinct(
        (uint64_view >> np.uint64(64 - 8 * _SEGMENT_BYTES)).astype(np.int64)
    )


def _count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each segment's document frequency in toxic and in ordinary texts, per chunk."""
    for chunk in chunk_batches(batches):
        labelled = zip(_normalize_texts(chunk["text"]), chunk["label"].to_pylist())
        all_keys = np.concatenate(
            [_extract_segments(text) * 2 + label for text, label in labelled]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        toxic = counts * (keys % 2)
        yield pa.record_batch(
            {"segment": keys // 2, "toxic": toxic, "ordinary": counts - toxic}
        )


def train_dictionaries(
    sample: DataFrame, frequency_ratios: Sequence[float]
) -> list[Dictionaries]:
    """Build a dictionary for each ``label`` from the most discriminative segments of its ``text``.

    Returns one pair for each of ``frequency_ratios``: the factor by which a segment must be more
    frequent in its own class than in the other.
    """
    counts = sample.mapInArrow(
        _count_segments, "segment bigint, toxic bigint, ordinary bigint"
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("toxic", "ordinary")]
    segments = materialize(counts.groupBy("segment").agg(*sums))
    totals = segments.agg(*sums, count_if(col("toxic") > 0).alias("tested")).first()

    def build_dictionary(
        target_class: str, other_class: str, min_ratio: float
    ) -> bytes:
        prior = (totals[target_class] + 1) / (
            totals[target_class] + totals[other_class] + 2
        )
        n_target = col(target_class)
        n_other = col(other_class)

        def llr_term(observed: Column, share: float) -> Column:
            return observed * log(
                greatest(observed, lit(1)) / ((n_target + n_other) * share)
            )

        # Log-likelihood ratio (LLR). Among n segments, it rarely exceeds log n by chance alone.
        llr = llr_term(n_target, prior) + llr_term(n_other, 1 - prior)
        selected = (
            segments.filter(n_target / prior > min_ratio * n_other / (1 - prior))
            .filter(llr >= math.log(totals.tested + 1))
            .orderBy(llr.desc(), "segment")
            .limit(_DICTIONARY_BYTES // (_SEGMENT_BYTES + 1))
        )
        content = _NOT_UTF8.join(
            row.segment.to_bytes(_SEGMENT_BYTES) for row in selected.collect()
        )
        # Zstandard does not index the last bytes of a dictionary.
        return content.rjust(_DICTIONARY_BYTES, _NOT_UTF8) + _NOT_UTF8 * 16

    return [
        Dictionaries(
            build_dictionary("toxic", "ordinary", ratio),
            build_dictionary("ordinary", "toxic", ratio),
        )
        for ratio in frequency_ratios
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with a small L2 penalty and return its log loss and weights."""
    l2_penalty = 0.03
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * weights
        )
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum(), weights


def _calibrate(candidates: Sequence[Dictionaries], sample: DataFrame) -> ToxicityModel:
    """Grid-search dictionaries and saving thresholds for the model with the lowest log loss."""

    @arrow_udf("array<bigint>")
    def savings_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.hstack([dictionaries.savings(texts) for dictionaries in candidates])
        )

    savings_table = sample.select(
        "doc_id", "label", savings_udf("text").alias("savings")
    ).toArrow()
    savings_table = savings_table.sort_by("doc_id")
    savings = savings_table["savings"].combine_chunks().flatten().to_numpy()
    savings = savings.reshape(-1, len(candidates), _SAVING_LEVELS)
    labels = savings_table["label"].to_numpy()
    fits = {
        (dictionaries, min_saving): _fit_logistic_regression(
            _evidence(savings[:, i], min_saving), labels
        )
        for i, dictionaries in enumerate(candidates)
        for min_saving in range(1, _SAVING_LEVELS)
    }
    best_params = min(fits, key=lambda params: fits[params][0])
    return ToxicityModel(*best_params, fits[best_params][1])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model of ``labels.toxic`` on the texts of at most ``max_training_rows`` documents.

    Texts are deduplicated by label and minimum shingle hash; otherwise the harmless words of a
    heavily duplicated toxic text would look discriminative. Labels that are null or match no
    document are ignored. Without any label, every text scores 0.5.
    """

    @arrow_udf("binary")
    def min_shingle_udf(texts: pa.Array) -> pa.Array:
        min_shingles = (
            shingles[:1].tobytes() for shingles in MinHash().shingle_sets(texts)
        )
        return pa.array(min_shingles, pa.binary())

    sample = labelled_sample(docs, labels, "toxic", max_training_rows)
    keyed = sample.withColumn("family", min_shingle_udf("text"))
    sample = materialize(
        first_per_key(keyed, ["family", "label"], ["doc_id"]).drop("family")
    )
    return _calibrate(train_dictionaries(sample, _FREQUENCY_RATIOS), sample)


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that ``text_col`` is toxic. Nulls are scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = _evidence(model.dictionaries.savings(texts), model.min_saving)
        return pa.array(sigmoid((features * model.weights).sum(axis=1)))

    return score(col(text_col).cast("string"))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)`` for each ``(doc_id, text)`` row.

    The labels of a third of the ids are held out of training so that the model can be evaluated.
    """
    held_out = in_fold(1, folds=3)
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    return score_report(docs, toxicity_score(model), held_out, min_score)


def run_toxicity_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Train the toxicity model on the labelled documents and score all documents."""
    labels = read_corpus(spark, data_dir, "labels")
    return toxicity_scores(read_corpus(spark, data_dir), labels, min_score)
