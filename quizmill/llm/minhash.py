"""Shingle sets and their one-permutation MinHash sketches.

A single hash partitions a set into bins, and each bin keeps its minimum (Li, Owen and Zhang, NIPS
2012). Empty bins are filled by optimal densification (Shrivastava, ICML 2017): each copies the
first non-empty bin in its own probe sequence. Two sets then agree in a bin with a probability equal
to their Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from quizmill.llm.arrays import (
    to_list_array,
    differs_from_previous,
    distinct,
    segment_ids,
    splitmix64_mix,
)
from quizmill.llm.words import (
    chunk_batches,
    hash_ngrams,
    split_at_whitespace,
    iter_chunk_slices,
)

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and locality-sensitive hashing (LSH) for comparing texts.

    With the defaults, the probability that two texts share no bucket is about 1 in 50,000 at the
    threshold, and 1 in 8 million at a similarity of 0.8.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold_percent: Minimum Jaccard similarity for two texts to match, as a percentage.
        bands: Number of LSH bands. Each text falls into one bucket per band.
        bins_per_band: Number of bins that must agree for texts to share a bucket.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    bins_per_band: int = 5

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each full text as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` has a single shingle; a text without words has none.
        """
        width = self.shingle_words
        for chunk in iter_chunk_slices(texts):
            words = split_at_whitespace(texts[chunk])
            hashes = words.hashes()
            shingles = hash_ngrams(hashes, width)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= width:
                    yield distinct(shingles[start : end - width + 1])
                else:
                    yield hash_ngrams(hashes[start:end], max(end - start, 1))

    def probe_orders(self) -> np.ndarray:
        """Return each bin's densification probe sequence, which is the same for every text."""
        num_bins = self.bands * self.bins_per_band
        return (
            splitmix64_mix(np.arange(num_bins * num_bins, dtype=np.uint64))
            .reshape(num_bins, num_bins)
            .argsort()
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of each signature."""
        banded = signatures.reshape(-1, self.bands, self.bins_per_band)
        keys = splitmix64_mix(np.arange(1, self.bands + 1, dtype=np.uint64))
        for bin_index in range(self.bins_per_band):
            keys = splitmix64_mix(keys + banded[:, :, bin_index])
        return keys.view(np.int64)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``(doc_id, text)`` to :data:`SKETCH_SCHEMA`. Equal sets share a fingerprint."""
        orders = self.probe_orders()
        for chunk in chunk_batches(batches):
            shingle_sets = list(self.shingle_sets(chunk["text"]))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(
                        self.buckets(compute_signatures(shingle_sets, orders))
                    ),
                }
            )


def compute_signatures(
    shingle_sets: list[np.ndarray], probe_orders: np.ndarray
) -> np.ndarray:
    """Return the densified MinHash signature of each sorted set, or zeros for an empty set."""
    num_bins = len(probe_orders)
    hashes = np.concatenate(shingle_sets)
    bin_ids = ((hashes >> np.uint64(32)).astype(np.int64) * num_bins) >> 32
    flat_indices = (
        segment_ids([len(shingles) for shingles in shingle_sets]) * num_bins + bin_ids
    )
    is_minimum = differs_from_previous(flat_indices)
    signatures = np.zeros((len(shingle_sets), num_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    signatures.flat[flat_indices[is_minimum]] = hashes[is_minimum]
    is_filled.flat[flat_indices[is_minimum]] = True

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    num_probed = 0
    while len(rows):
        probes = probe_orders[empty_bins, num_probed : 2 * num_probed + 1]
        hits = is_filled[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        num_probed = 2 * num_probed + 1
    return signatures
