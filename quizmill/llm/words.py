"""Tokenize Arrow text columns into hashed words, without creating a Python object per word."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quizmill.llm.arrays import (
    GOLDEN_RATIO,
    segment_offsets,
    concat_ranges,
    splitmix64_mix,
    segment_sums,
    batch_slices,
)

SPACE = ord(" ")

_CHUNK_BYTES = 1 << 20
_WHITESPACE = b"\t\n\v\f\r "
_WHITESPACE_TRANSLATION = bytes(
    SPACE if byte in _WHITESPACE else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words.

    Attributes:
        data: The normalised UTF-8 bytes of all texts, with spaces around every word.
        starts: The start offset of each word in ``data``.
        lengths: The length of each word in bytes.
        bounds: Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        heads = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = splitmix64_mix(heads) + self.lengths.astype(np.uint64) * GOLDEN_RATIO

        long_word_ids = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = uint64_view[self.starts[word_ids] + offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_ids] - offsets, 8)]
        tail_hashes = splitmix64_mix(
            splitmix64_mix(tails) + offsets.astype(np.uint64) * GOLDEN_RATIO
        )
        hashes[long_word_ids] += segment_sums(
            tail_hashes, segment_offsets(tail_counts), np.uint64
        )
        return splitmix64_mix(hashes)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes of whole texts, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return batch_slices(sizes.astype(np.int64) + 256, chunk_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying :func:`iter_chunk_slices` to their ``text`` column."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline before, between and after them.

    Returns the bytes and the offsets of those newlines. Nulls are treated as empty text.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b"\n".join([b"", *encoded, b""]), segment_offsets(
        [len(text) + 1 for text in encoded]
    )


def _tokenize(data: np.ndarray, text_bounds: np.ndarray) -> TokenizedTexts:
    is_space = data == SPACE
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = edges[::2] + 1
    return TokenizedTexts(
        data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_bounds)
    )


def split_at_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    joined, text_bounds = concat_text_bytes(texts)
    return _tokenize(
        np.frombuffer(joined.translate(_WHITESPACE_TRANSLATION), np.uint8), text_bounds
    )


def split_at_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on whitespace and punctuation, lowercasing all letters."""
    joined, text_bounds = concat_text_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(joined).translate(_PUNCTUATION_TRANSLATION), np.uint8
    )
    # U+0080 to U+00BF and U+2000 to U+203F contain the typographic spaces, quotes and dashes.
    latin1 = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    data[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = SPACE
    return _tokenize(data, text_bounds)


def normalise_alphanumeric(texts: pa.Array) -> pa.Array:
    """Apply NFKC and case folding, then strip whitespace, punctuation and symbols of any script."""
    folded = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    return pc.replace_substring_regex(
        pa.array(folded, pa.large_string()), r"[^\pL\pM\pN]+", ""
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    combined = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO
        combined += word_hashes[offset : offset + num_ngrams]
    return splitmix64_mix(combined)
