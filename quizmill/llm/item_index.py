"""Inverted indexes that find candidate matches for benchmark items, with no false negatives."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quizmill.llm.arrays import (
    segment_offsets,
    differs_from_previous,
    distinct,
    segment_ids,
    concat_ranges,
    segment_sums,
    batch_slices,
)
from quizmill.llm.latent_space import Passages
from quizmill.llm.words import concat_text_bytes, normalise_alphanumeric, hash_ngrams

# (text index, item index, first, last): a match may start at word offsets first to last, inclusive.
CandidateRange = tuple[int, int, int, int]

_MATCHES_PER_STEP = 1 << 19
_MIN_RARE_WORDS = 5
_PREFIX_WORDS = 4
_PREFIX_BYTES = 32
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class _Postings:
    """Inverted index of distinct ``keys`` and distinct (item, key index) pairs, sorted by item."""

    keys: np.ndarray
    items: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, keys: np.ndarray) -> "_Postings":
        unique_keys = distinct(keys)
        pairs = distinct(items << 32 | np.searchsorted(unique_keys, keys))
        return cls(unique_keys, pairs >> 32, pairs & _LOW_32_BITS_MASK)

    def matches(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted (item, position in ``keys``) matches in batches that never split an item."""
        key_indices = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        positions = np.flatnonzero(key_indices >= 0)
        key_indices = key_indices[positions].astype(np.int64)
        positions_by_key = np.sort(key_indices << 32 | positions) & _LOW_32_BITS_MASK
        counts = np.bincount(key_indices, minlength=len(self.keys))
        starts = segment_offsets(counts)[self.numbers]
        sizes = counts[self.numbers]
        item_offsets = segment_offsets(np.bincount(self.items))
        for item_slice in batch_slices(
            segment_sums(sizes, item_offsets), _MATCHES_PER_STEP
        ):
            batch = slice(item_offsets[item_slice.start], item_offsets[item_slice.stop])
            items = np.repeat(self.items[batch], sizes[batch])
            pairs = np.sort(
                items << 32
                | positions_by_key[concat_ranges(starts[batch], sizes[batch])]
            )
            yield pairs >> 32, pairs & _LOW_32_BITS_MASK


def _find_candidate_ranges(
    offsets: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: np.ndarray,
) -> Iterator[CandidateRange]:
    """Return merged start ranges for spans that cover a match within one text.

    The matches must be sorted by item and position.
    """
    texts = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[texts + 1]
    texts, items, starts, ends = (
        column[in_bounds] for column in (texts, items, starts, ends)
    )
    min_starts = np.maximum(ends - spans[items] - offsets[texts], 0)
    max_starts = starts - offsets[texts]
    is_new_range = differs_from_previous(items) | differs_from_previous(texts)
    is_new_range[1:] |= min_starts[1:] > max_starts[:-1] + 1
    merged = (
        texts[is_new_range],
        items[is_new_range],
        min_starts[is_new_range],
        max_starts[np.roll(is_new_range, -1)],
    )
    return zip(*(column.tolist() for column in merged))


@dataclass(frozen=True)
class WordIndex:
    """Index for finding every span that shares a minimum number of words with an item.

    A span that shares ``n`` words shares at least ``n - k`` outside the item's ``k`` most frequent
    words, so those are not indexed. The choice of skipped words affects speed, not the result.
    """

    postings: _Postings
    rare_words: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls, items: Passages, min_shared: np.ndarray, spans: np.ndarray
    ) -> "WordIndex":
        """Build an index to find ``min_shared[i]`` words of item ``i`` within ``spans[i]`` words."""
        lengths = np.diff(items.text_bounds)
        item_indices = segment_ids(lengths)
        _, word_ids, counts = np.unique(
            items.hashes, return_inverse=True, return_counts=True
        )
        words_by_frequency = items.hashes[
            np.lexsort((word_ids, -counts[word_ids], item_indices))
        ]
        min_rare_words = np.minimum(
            min_shared, np.maximum(min_shared // 3, _MIN_RARE_WORDS)
        )
        is_rare = (
            concat_ranges(0, lengths) >= (min_shared - min_rare_words)[item_indices]
        )
        return cls(
            _Postings.of(item_indices[is_rare], words_by_frequency[is_rare]),
            min_rare_words,
            spans,
        )

    def stretches(self, texts: Passages) -> Iterator[CandidateRange]:
        """Yield the candidate start ranges for matching spans."""
        for items, positions in self.postings.matches(texts.hashes):
            last = np.arange(len(items)) + self.rare_words[items] - 1
            within_span = (
                positions.take(last, mode="clip") - positions < self.spans[items]
            )
            first = np.flatnonzero(within_span & (last < len(items)))
            first = first[items[last[first]] == items[first]]
            starts = positions[first]
            ends = positions[last[first]] + 1
            yield from _find_candidate_ranges(
                texts.text_bounds, items[first], starts, ends, self.spans
            )


@dataclass(frozen=True)
class RunIndex:
    """Index for finding every span that shares an n-gram of ``width`` words with an item."""

    postings: _Postings
    width: int
    spans: np.ndarray

    @classmethod
    def of(cls, items: Passages, width: int, spans: np.ndarray) -> "RunIndex":
        """Build an index to find the n-grams of item ``i`` within ``spans[i]`` words."""
        counts = np.maximum(np.diff(items.text_bounds) - width + 1, 0)
        ngrams = hash_ngrams(items.hashes, width)[
            concat_ranges(items.text_bounds[:-1], counts)
        ]
        return cls(_Postings.of(segment_ids(counts), ngrams), width, spans)

    def stretches(self, texts: Passages) -> Iterator[CandidateRange]:
        """Yield the candidate start ranges for matching spans."""
        for items, positions in self.postings.matches(
            hash_ngrams(texts.hashes, self.width)
        ):
            yield from _find_candidate_ranges(
                texts.text_bounds, items, positions, positions + self.width, self.spans
            )


@dataclass(frozen=True)
class AnswerIndex:
    """Index that restricts the candidates from ``words`` to texts containing the answer prefix."""

    words: WordIndex
    openings: dict[int, _Postings]

    @classmethod
    def of(cls, word_index: WordIndex, answers: Sequence[np.ndarray]) -> "AnswerIndex":
        """Build an answer prefix index, where ``answers[i]`` holds item ``i``'s answer words."""
        widths = np.minimum([len(answer) for answer in answers], _PREFIX_WORDS)
        prefix_postings = {}
        for width in distinct(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            prefixes = np.concatenate([answers[item][:width] for item in items])
            prefix_postings[width] = _Postings.of(
                items, hash_ngrams(prefixes, width)[::width]
            )
        return cls(word_index, prefix_postings)

    def stretches(self, texts: Passages) -> Iterator[CandidateRange]:
        """Yield the candidate start ranges for matching spans."""
        prefix_matches = set()
        for width, postings in self.openings.items():
            for items, positions in postings.matches(hash_ngrams(texts.hashes, width)):
                text_indices = (
                    np.searchsorted(texts.text_bounds, positions, "right") - 1
                )
                prefix_matches.update(distinct(text_indices << 32 | items).tolist())
        for text, item, first, last in self.words.stretches(texts):
            if text << 32 | item in prefix_matches:
                yield text, item, first, last


def _byte_ngram_hashes(data: bytes, width: int) -> np.ndarray:
    return hash_ngrams(np.frombuffer(data, np.uint8).astype(np.uint64), width)


@dataclass(frozen=True)
class SubstringIndex:
    """Index for matching whole items after :func:`normalise_alphanumeric`, ignoring word breaks."""

    letters: dict[int, bytes]
    openings: _Postings
    width: int

    @classmethod
    def of(cls, items: np.ndarray, texts: pa.Array) -> "SubstringIndex":
        """Index the ``texts`` at indices ``items``. Each must contain an alphanumeric character."""
        patterns = (
            normalise_alphanumeric(texts.take(items))
            .cast(pa.large_binary())
            .to_pylist()
        )
        width = min(_PREFIX_BYTES, *map(len, patterns))
        prefix_hashes = _byte_ngram_hashes(
            b"".join(pattern[:width] for pattern in patterns), width
        )[::width]
        return cls(
            dict(zip(items.tolist(), patterns)),
            _Postings.of(items, prefix_hashes),
            width,
        )

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) for each substring match."""
        text_bytes, offsets = concat_text_bytes(normalise_alphanumeric(texts))
        for items, positions in self.openings.matches(
            _byte_ngram_hashes(text_bytes, self.width)
        ):
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            for text, item, position in zip(
                text_indices.tolist(), items.tolist(), positions.tolist()
            ):
                if text_bytes.startswith(self.letters[item], position):
                    yield text, item
