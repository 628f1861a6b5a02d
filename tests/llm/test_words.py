import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quizmill.llm.arrays import segment_sums, batch_slices
from quizmill.llm.words import split_at_punctuation, split_at_whitespace

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x00\x1c\xa0aAbÉé😀", max_size=40), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    words = split_at_whitespace(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    variants = [
        "x" * 999 + "a",
        "x" * 999 + "b",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(split_at_whitespace(pa.array(variants)).hashes())) == len(variants)


def test_split_at_punctuation_normalizes_unicode_case_and_punctuation():
    words = split_at_punctuation(pa.array(["“Élan”—VITAL,\xa0¿qué?", "élan vital qué"]))
    assert words.counts.tolist() == [3, 3]
    assert words.hashes()[:3].tolist() == words.hashes()[3:].tolist()


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_oversized_element_gets_its_own_batch():
    assert list(batch_slices(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
