"""Latent semantic analysis (LSA) of a corpus and groups of query passages.

Passages are TF-IDF vectors over the query vocabulary, since other words cannot contribute to a
match. The top right singular vectors of the passage-term matrix are computed with a randomised
range finder and a Nystrom approximation (Halko, Martinsson and Tropp, SIAM Review 2011). Each task
multiplies its own passages, and the driver only collects sums whose size is independent of the
corpus size.

A space of a given rank can only distinguish a limited number of queries, so each query group gets
its own space. All spaces are fitted in the same passes over the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quizmill.llm.arrays import segment_offsets, distinct, segment_ids, concat_ranges
from quizmill.llm.words import chunk_batches, split_at_punctuation

PASSAGE_WORDS = 32

# IDF smoothing: without it, a word would look common in a small corpus just because it was leaked.
_UNSEEN_PASSAGES = 1000
_RETAINED_WEIGHT_FRACTION = 0.9
_OVERSAMPLING = 16
_VALUES_PER_CHUNK = 4096


class Passages(NamedTuple):
    """Tokenised texts split into passages.

    Attributes:
        hashes: Concatenated word hashes of all texts.
        text_bounds: Start offset of each text in ``hashes``, followed by the final end offset.
        owners: Index of the text that each passage belongs to.
        starts: Start offset of each passage in ``hashes``. A passage ends where the next starts.
    """

    hashes: np.ndarray
    text_bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[
            self.text_bounds[text_index] : self.text_bounds[text_index + 1]
        ]

    def offsets(self) -> np.ndarray:
        """Return the start offset of each passage within its text."""
        return self.starts - self.text_bounds[self.owners]

    def in_groups(self, max_passages: int) -> Iterator["Passages"]:
        """Yield contiguous groups of roughly equal size, preserving ``owners`` and offsets."""
        num_passages = len(self.starts)
        num_groups = -(-num_passages // max_passages)
        bounds = np.append(self.starts, len(self.hashes))
        for start, end in pairwise(
            np.linspace(0, num_passages, num_groups + 1, dtype=int)
        ):
            offset = bounds[start]
            yield Passages(
                self.hashes[offset : bounds[end]],
                self.text_bounds - offset,
                self.owners[start:end],
                self.starts[start:end] - offset,
            )


def split_into_passages(
    texts: pa.Array, size: int = PASSAGE_WORDS, *, evenly: bool = False
) -> Passages:
    """Split each text every ``size`` words, or ``evenly`` into the same number of passages."""
    words = split_at_punctuation(texts)
    passage_counts = -(-words.counts // size)
    text_ids = segment_ids(passage_counts)
    positions = concat_ranges(0, passage_counts)
    offsets = (
        positions * words.counts[text_ids] // passage_counts[text_ids]
        if evenly
        else positions * size
    )
    return Passages(
        words.hashes(), words.bounds, text_ids, words.bounds[text_ids] + offsets
    )


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, accumulating one entry per row in each vectorised step."""
        row_sizes = np.bincount(self.rows, minlength=self.shape[0])
        longest_first = np.argsort(-row_sizes, kind="stable")
        row_starts = segment_offsets(row_sizes)[longest_first]
        product = np.zeros((len(row_sizes), dense.shape[1]), dense.dtype)
        for step, num_active in enumerate(
            len(row_sizes) - np.bincount(row_sizes).cumsum()[:-1]
        ):
            entries = row_starts[:num_active] + step
            terms = dense.take(self.columns[entries], axis=0)
            terms *= self.values[entries, None]
            product[:num_active] += terms
        return product.take(np.argsort(longest_first), axis=0)

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``, where ``A`` is this matrix with L2-normalised rows."""
        squared_norms = np.bincount(self.rows, self.values**2).astype(np.float32)
        order = np.argsort(self.columns, kind="stable")
        scaled = (self.values / squared_norms[self.rows])[order]
        transposed = SparseMatrix(
            self.columns[order], self.rows[order], scaled, self.shape[::-1]
        )
        return transposed.times(self.times(dense))


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes and their IDF weights, treating each passage as a document."""

    words: np.ndarray
    weights: np.ndarray

    def occurrences(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage index, vocabulary index) pairs as two arrays."""
        word_ids = (
            pc.index_in(passages.hashes, pa.array(self.words)).fill_null(-1).to_numpy()
        )
        rows = segment_ids(np.diff(passages.starts, append=len(word_ids)))
        pairs = distinct((rows << 32 | word_ids)[word_ids >= 0])
        return pairs >> 32, pairs & 0xFFFFFFFF

    def vectors(self, passages: Passages) -> SparseMatrix:
        """Return one TF-IDF row per passage, using binary term frequency."""
        rows, word_ids = self.occurrences(passages)
        shape = len(passages.starts), len(self.words)
        return SparseMatrix(rows, word_ids, self.weights[word_ids], shape)


@dataclass(frozen=True)
class LatentSpace:
    """A ``vocabulary`` and an orthonormal ``basis`` with one row per word."""

    vocabulary: Vocabulary
    basis: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Return the latent vector of each passage."""
        return self.vocabulary.vectors(passages).times(self.basis)


def _sum_over_corpus(
    texts: DataFrame,
    stat_fns: Sequence[Callable[[Passages], np.ndarray]],
    sizes: Sequence[int],
) -> tuple[list[np.ndarray], float]:
    """Return the flattened sum of each statistic over all passages, and the passage count.

    Each task computes partial sums, which are then shuffled and merged chunk by chunk.
    """
    schema = "piece bigint, total binary"
    ends = np.cumsum(sizes)

    def to_record_batch(chunk_sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        totals = [values.tobytes() for values in chunk_sums.values()]
        return pa.record_batch({"piece": list(chunk_sums), "total": totals})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1] + 1)
        for chunk in chunk_batches(batches):
            passages = split_into_passages(chunk["text"])
            for acc, stat_fn in zip(np.split(total, ends), stat_fns):
                acc += stat_fn(passages).ravel()
            total[-1] += len(passages.starts)
        if total.any():
            starts = range(0, len(total), _VALUES_PER_CHUNK)
            yield to_record_batch(
                {start: total[start : start + _VALUES_PER_CHUNK] for start in starts}
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["piece"].to_pylist(), batch["total"]):
                chunk_sums[start] = chunk_sums.get(start, 0) + np.frombuffer(
                    values.as_buffer()
                )
        if chunk_sums:
            yield to_record_batch(chunk_sums)

    partial_sums = texts.select("text").mapInArrow(sum_partition, schema)
    total = np.zeros(ends[-1] + 1)
    for start, values in (
        partial_sums.repartition("piece").mapInArrow(merge_sums, schema).collect()
    ):
        total[start : start + _VALUES_PER_CHUNK] = np.frombuffer(values)
    return np.split(total, ends)[:-1], total[-1]


def _count_passage_frequencies(
    vocabulary: Vocabulary, passages: Passages
) -> np.ndarray:
    """Count the passages that contain each vocabulary word."""
    return np.bincount(
        vocabulary.occurrences(passages)[1], minlength=len(vocabulary.words)
    )


def _prune_vocabulary(vocabulary: Vocabulary, queries: Passages) -> Vocabulary:
    """Keep the rarest words of each query until they cover 90% of its squared weight.

    Words that no query retains are too common to be informative and make up most of the corpus.
    """
    rows, word_ids = vocabulary.occurrences(queries)
    word_ids = word_ids[np.lexsort((-vocabulary.weights[word_ids], rows))]
    squares = vocabulary.weights[word_ids] ** 2
    prefix_sums = np.cumsum(squares) - squares
    prefix_sums -= prefix_sums[np.searchsorted(rows, rows)]
    retained = distinct(
        word_ids[
            prefix_sums < _RETAINED_WEIGHT_FRACTION * np.bincount(rows, squares)[rows]
        ]
    )
    return Vocabulary(
        vocabulary.words[retained], vocabulary.weights[retained].astype(np.float32)
    )


def _compute_idf_weights(
    texts: DataFrame, query_groups: Sequence[Passages]
) -> Iterator[Vocabulary]:
    """Yield a pruned vocabulary per query group, with IDF weights from all corpus passages."""
    word_lists = [distinct(queries.hashes) for queries in query_groups]
    count_fns = [
        partial(_count_passage_frequencies, Vocabulary(hashes, np.ones(len(hashes))))
        for hashes in word_lists
    ]
    counts, num_passages = _sum_over_corpus(
        texts, count_fns, [len(hashes) for hashes in word_lists]
    )
    for queries, words, count_fn, corpus_freq in zip(
        query_groups, word_lists, count_fns, counts
    ):
        inverse_freq = (num_passages + len(queries.starts) + _UNSEEN_PASSAGES) / (
            corpus_freq + count_fn(queries)
        )
        yield _prune_vocabulary(Vocabulary(words, np.log(inverse_freq)), queries)


@dataclass(frozen=True)
class _RangeFinder:
    """Randomised range finder over the corpus and ``queries``, with orthonormal ``probes``."""

    vocabulary: Vocabulary
    queries: Passages
    probes: np.ndarray

    @classmethod
    def at_random(
        cls, vocabulary: Vocabulary, queries: Passages, num_probes: int
    ) -> "_RangeFinder":
        """Initialise random probes biased towards the queries, without scanning the corpus."""
        vocab_size = len(vocabulary.words)
        noise = np.random.default_rng(0).standard_normal(
            (vocab_size, min(num_probes, vocab_size)), np.float32
        )
        initial = cls(vocabulary, queries, noise)
        return initial.turned_to(initial.multiply(queries) + 0.01 * noise)

    def multiply(self, passages: Passages) -> np.ndarray:
        """Multiply the Gram matrix of ``passages`` by the probes."""
        return self.vocabulary.vectors(passages).gram_times(self.probes)

    def sketch(self, corpus_product: np.ndarray, num_passages: float) -> np.ndarray:
        """Combine the corpus and query products, giving the corpus at most half the weight."""
        scale = len(self.queries.starts) / max(num_passages, len(self.queries.starts))
        return scale * corpus_product.reshape(self.probes.shape) + self.multiply(
            self.queries
        )

    def turned_to(self, sketch: np.ndarray) -> "_RangeFinder":
        """Return a copy whose probes are an orthonormal basis spanning ``sketch``."""
        probes = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        return _RangeFinder(self.vocabulary, self.queries, probes)

    def finish(self, sketch: np.ndarray, rank: int) -> LatentSpace:
        """Build the latent space from the top eigenvectors of the Nystrom approximation."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.probes.T @ sketch)
        is_significant = eigenvalues > 1e-6 * eigenvalues.max()
        factor = sketch @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        basis = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
        return LatentSpace(self.vocabulary, np.ascontiguousarray(basis, np.float32))


def _compute_sketches(
    texts: DataFrame, finders: Sequence[_RangeFinder]
) -> list[np.ndarray]:
    products, num_passages = _sum_over_corpus(
        texts,
        [finder.multiply for finder in finders],
        [finder.probes.size for finder in finders],
    )
    return [
        finder.sketch(product, num_passages)
        for finder, product in zip(finders, products)
    ]


def fit_latent_spaces(
    texts: DataFrame,
    query_groups: Sequence[Passages],
    rank: int,
    corpus_passes: int = 1,
) -> list[LatentSpace]:
    """Fit one latent space per query group: the top ``rank`` components of the group and ``texts``.

    The queries and the corpus get the same total weight, so a large corpus cannot dominate the
    space. The corpus is scanned once for the IDF weights and ``corpus_passes`` times for the bases,
    regardless of the number of groups.
    """
    finders = [
        _RangeFinder.at_random(vocabulary, queries, rank + _OVERSAMPLING)
        for vocabulary, queries in zip(
            _compute_idf_weights(texts, query_groups), query_groups
        )
    ]
    sketches = _compute_sketches(texts, finders)
    for _ in range(corpus_passes - 1):
        finders = [
            finder.turned_to(sketch) for finder, sketch in zip(finders, sketches)
        ]
        sketches = _compute_sketches(texts, finders)
    return [finder.finish(sketch, rank) for finder, sketch in zip(finders, sketches)]
