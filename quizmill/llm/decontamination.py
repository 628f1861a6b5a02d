"""Detect benchmark contamination in a corpus, including paraphrased items.

An inverted index over the benchmark yields every candidate span in a document, and each candidate
is then verified by word matching. A document leaks an item if any of these conditions holds:

* most of the item's words appear in order within a span 1.5 times the item's length;
* about half of them do, and the item's answer appears verbatim;
* it shares a long word n-gram with the item;
* it contains the item as a substring (for items of a few long words or in an unspaced script).

Matching ignores case, punctuation and whitespace. Each leak also gets a similarity score in a
latent semantic space, but a low score never filters it out. Document text is never shuffled.
"""

import math
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quizmill.llm.corpus import select_id_and_text, read_corpus, anti_join_ids
from quizmill.llm.item_index import AnswerIndex, RunIndex, SubstringIndex, WordIndex
from quizmill.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    split_into_passages,
    fit_latent_spaces,
)
from quizmill.llm.words import chunk_batches, normalise_alphanumeric, hash_ngrams
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize

# Item passages are no longer than document passages, so a copy always fits within one window.
_ITEM_PASSAGE_WORDS = 24
# Above this many passages per dimension, a latent space can no longer distinguish them.
_PASSAGES_PER_DIMENSION = 4
_FALLBACK_ANSWER_WORDS = 4
_MIN_PARAPHRASE_WORDS = 10
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# (overlap, answer_found, quoted)
_Evidence = tuple[float, bool, bool]
_Index = WordIndex | AnswerIndex | RunIndex

_LEAK_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("cosine", pa.float64()),
        ("overlap", pa.float64()),
        ("answer_found", pa.bool_()),
        ("quoted", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for leak detection.

    Attributes:
        rank: Dimensions per latent space. A large benchmark is split across several spaces.
        min_overlap: Fraction of an item's words that must match in order to count as a leak.
        min_overlap_with_answer: Overlap threshold used when the answer is also present.
        quote_words: Length of an exact word n-gram match that counts as a leak.
        min_item_words: Minimum in-order word matches; fewer could occur by chance. A shorter item
            falls back to substring search if it has this many characters in an unspaced script.
        min_item_letters: A shorter item also falls back to substring search if it has this many
            alphanumeric characters. All other short items are skipped.
        block_bytes: Approximate size of the benchmark text loaded and searched for in each pass.
    """

    rank: int = 128
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.45
    quote_words: int = 13
    min_item_words: int = 5
    block_bytes: int = 512 << 10
    min_item_letters: int = 20


def common_subsequence_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length (bit-parallel; Crochemore et al., IPL 2001)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        position_masks[word] |= 1 << position
    full_mask = unmatched = (1 << len(item)) - 1
    for word_mask in filter(None, map(position_masks.get, text)):
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def _shares_ngram(left: np.ndarray, right: np.ndarray, ngram_size: int) -> bool:
    left_ngrams = set(hash_ngrams(left, ngram_size).tolist())
    return not left_ngrams.isdisjoint(hash_ngrams(right, ngram_size).tolist())


def _max_span_words(lengths: np.ndarray | int) -> np.ndarray:
    """Return the maximum length, in words, of a matching span for each item length."""
    return lengths + 2 * np.maximum(lengths // 4, 1)


def _get_answer_words(items: Passages, answers: Passages, item: int) -> np.ndarray:
    answer = answers.words_of(item)
    return answer if len(answer) else items.words_of(item)[-_FALLBACK_ANSWER_WORDS:]


def _build_rule_indexes(
    items: Passages, answers: Passages, rules: LeakRules
) -> list[_Index]:
    """Build a candidate index with no false negatives for each word-based rule."""
    lengths = np.diff(items.text_bounds)
    spans = _max_span_words(lengths)

    def build_word_index(min_overlap: float, min_words: int) -> WordIndex:
        # Subtract an epsilon, as floating-point error can push the product just above an integer.
        min_shared = np.ceil(min_overlap * lengths - 1e-6).astype(np.int64)
        return WordIndex.of(items, np.maximum(min_shared, max(min_words, 1)), spans)

    return [
        build_word_index(rules.min_overlap, rules.min_item_words),
        AnswerIndex.of(
            build_word_index(rules.min_overlap_with_answer, _MIN_PARAPHRASE_WORDS),
            [_get_answer_words(items, answers, item) for item in range(len(lengths))],
        ),
        RunIndex.of(items, rules.quote_words, spans),
    ]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


@dataclass(frozen=True)
class _LeakSearcher:
    """Leak detector for one block of benchmark items, with one latent space per passage group."""

    rules: LeakRules
    item_ids: list[int | None]
    items: Passages
    answers: Passages
    groups: Sequence[Passages]
    spaces: Sequence[LatentSpace]
    indexes: Sequence[_Index]
    substrings: SubstringIndex | None

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``(doc_id, text)`` batches to one row per document and leaked item."""
        item_vectors = [
            _normalize_rows(space.project(group))
            for space, group in zip(self.spaces, self.groups)
        ]
        for chunk in chunk_batches(batches):
            leaks = self._evidence(chunk["text"])
            cosines = self._cosines(chunk["text"], list(leaks), item_vectors)
            rows = []
            for ((doc, item), evidence), cosine in zip(leaks.items(), cosines):
                ids = chunk["doc_id"][doc].as_py(), self.item_ids[item]
                rows.append(dict(zip(_LEAK_SCHEMA.names, (*ids, cosine, *evidence))))
            yield pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA)

    def _evidence(self, texts: pa.Array) -> dict[tuple[int, int], _Evidence]:
        """Return the evidence for each leak, keyed by (document index, item index)."""
        docs = split_into_passages(texts)
        candidates = defaultdict(list)
        for index in self.indexes:
            for doc, item, first, last in index.stretches(docs):
                candidates[doc, item].append((first, last))
        leaks = {
            (doc, item): evidence
            for (doc, item), ranges in candidates.items()
            if (evidence := self._verify(docs.words_of(doc), item, ranges))
        }
        for doc, item in set(self.substrings.copies(texts) if self.substrings else ()):
            answer = self.answers.words_of(item)
            answer_found = not len(answer) or _shares_ngram(
                answer, docs.words_of(doc), len(answer)
            )
            leaks[doc, item] = 1.0, answer_found, True
        return leaks

    def _cosines(
        self,
        texts: pa.Array,
        pairs: Sequence[tuple[int, int]],
        item_vectors: Sequence[np.ndarray],
    ) -> list[float]:
        """Return the maximum cosine similarity for each (document, item) pair.

        Each item passage is compared with every window of two adjacent document passages.
        """
        doc_indices, item_indices = np.array(pairs, np.int64).reshape(-1, 2).T
        leaking_docs, doc_indices = np.unique(doc_indices, return_inverse=True)
        docs = split_into_passages(texts.take(leaking_docs))
        max_cosines = np.zeros(len(pairs))
        for group, space, vectors in zip(self.groups, self.spaces, item_vectors):
            windows = space.project(docs)
            windows[:-1] += windows[1:] * (docs.owners[:-1] == docs.owners[1:])[:, None]
            windows = _normalize_rows(windows)
            for pair in np.flatnonzero(np.isin(item_indices, group.owners)):
                passages = vectors[group.owners == item_indices[pair]]
                cosines = windows[docs.owners == doc_indices[pair]] @ passages.T
                max_cosines[pair] = max(max_cosines[pair], cosines.max())
        return max_cosines.tolist()

    def _verify(
        self, doc_words: np.ndarray, item: int, ranges: Sequence[tuple[int, int]]
    ) -> _Evidence | None:
        """Return the evidence for the best matching span that starts within ``ranges``, if any.

        Spans start at a stride of a quarter of the item's length. A range's evidence is an upper
        bound for its spans, so a best-first search bisects the top range until it is a single span.
        """
        stride = max(1, len(self.items.words_of(item)) // 4)
        queue = []
        while True:
            for first, last in {
                (low + -low % stride, high - high % stride) for low, high in ranges
            }:
                if first <= last and (
                    evidence := self._judge(doc_words, item, first, last)
                ):
                    insort(queue, (evidence, first - last, first, last))
            if not queue:
                return None
            evidence, _, first, last = queue.pop()
            if first == last:
                return evidence
            middle = (first + last) // 2
            ranges = (first, middle), (middle + 1, last)

    def _judge(
        self, doc_words: np.ndarray, item: int, first: int, last: int
    ) -> _Evidence | None:
        """Apply the leak rules to the union of the spans starting from ``first`` to ``last``."""
        words = self.items.words_of(item)
        answer = _get_answer_words(self.items, self.answers, item)
        rules = self.rules
        end = last + _max_span_words(len(words))
        span = doc_words[first:end]
        lcs_length = common_subsequence_length(words.tolist(), span.tolist())
        overlap = lcs_length / len(words)
        is_copy = overlap >= rules.min_overlap and lcs_length >= rules.min_item_words
        is_partial_match = overlap >= rules.min_overlap_with_answer
        quoted = lcs_length >= rules.quote_words and _shares_ngram(
            words, span, rules.quote_words
        )
        if (
            is_copy
            or quoted
            or (is_partial_match and lcs_length >= _MIN_PARAPHRASE_WORDS)
        ):
            answer_window = doc_words[first : end + len(answer) + PASSAGE_WORDS]
            answer_found = _shares_ngram(answer, answer_window, len(answer))
            if is_copy or quoted or answer_found:
                return overlap, answer_found, quoted
        return None


def _needs_substring_search(
    texts: pa.Array, has_min_words: np.ndarray, rules: LeakRules
) -> np.ndarray:
    """Return a mask of items that word matching would miss but are long enough to search for."""
    normalized = normalise_alphanumeric(texts)
    unspaced_counts = pc.count_substring_regex(normalized, _UNSPACED_SCRIPTS).to_numpy()
    is_long = pc.utf8_length(normalized).to_numpy() >= max(rules.min_item_letters, 1)
    return np.where(
        has_min_words,
        unspaced_counts > 0,
        is_long | (unspaced_counts >= max(rules.min_item_words, 1)),
    )


def _prepare_search(
    texts: DataFrame, block: pa.Table, rules: LeakRules
) -> _LeakSearcher | None:
    questions = block["text"].combine_chunks()
    has_min_words = np.diff(split_into_passages(questions).text_bounds) >= max(
        rules.min_item_words, 1
    )
    needs_substring = _needs_substring_search(questions, has_min_words, rules)
    is_searchable = has_min_words | needs_substring
    block = block.filter(is_searchable)
    questions = questions.filter(is_searchable)
    if not len(block):
        return None
    items = split_into_passages(questions, _ITEM_PASSAGE_WORDS, evenly=True)
    answers = split_into_passages(block["answer"].combine_chunks())
    groups = list(items.in_groups(_PASSAGES_PER_DIMENSION * rules.rank))
    spaces = fit_latent_spaces(texts, groups, rules.rank) if groups else []
    indexes = _build_rule_indexes(items, answers, rules)
    substring_items = np.flatnonzero(needs_substring[is_searchable])
    substrings = (
        SubstringIndex.of(substring_items, questions) if len(substring_items) else None
    )
    item_ids = block["item_id"].to_pylist()
    return _LeakSearcher(
        rules, item_ids, items, answers, groups, spaces, indexes, substrings
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
) -> DataFrame:
    """Return one row per ``(doc_id, text)`` row and ``(item_id, text)`` item that it leaks.

    ``overlap`` is the longest common subsequence length as a fraction of the item's word count;
    ``cosine``, ``answer_found`` and ``quoted`` hold the remaining evidence. An item with no answer
    in ``answer_column`` is treated as a completion task, with its last four words as the answer.

    Null and empty texts are skipped in both inputs. Null ids are passed through, benchmark items
    are deduplicated, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    items = benchmark.select(
        col("item_id").cast("bigint"),
        col("text").cast("string"),
        (col(answer_column) if answer_column else lit(None))
        .cast("string")
        .alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 8)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / rules.block_bytes)
    leak_dfs = [docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())]
    for block_id in range(num_blocks):
        block = items.where(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in items.columns])
        if searcher := _prepare_search(texts, block, rules):
            leak_dfs.append(
                materialize(
                    texts.mapInArrow(searcher.leaks, from_arrow_schema(_LEAK_SCHEMA))
                )
            )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` leaks a benchmark item, preserving all columns."""
    return anti_join_ids(docs, find_leaks(docs, benchmark, rules, answer_column))


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, leaked item count and best match per row of ``docs``."""
    summary = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        max_by("item_id", struct("overlap", "item_id")).alias("item_id"),
        F.max("overlap").alias("overlap"),
    )
    return lookup_join(docs.select("doc_id"), summary, ["doc_id"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(overlap, 0) AS overlap",
    )


def run_contamination(
    spark: SparkSession, data_dir: str, answer_column: str | None = None
) -> DataFrame:
    """Report whether each document leaks a benchmark item."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return contamination_report(
        docs, find_leaks(docs, benchmark, answer_column=answer_column)
    )
