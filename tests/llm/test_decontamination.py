import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quizmill.llm import decontamination
from quizmill.llm.decontamination import LeakRules, find_leaks
from quizmill.llm.latent_space import split_into_passages, fit_latent_spaces
from tests.llm.support import documents, generate_text, table, words
from tests.support.tables import assert_same_rows, read_records, rows

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if word == candidate else max(row[-1], prev_row[i + 1])
            )
    assert decontamination.common_subsequence_length(left, right) == row[-1]


def test_contamination_report_matches_substring_search_on_sample_corpus(
    spark, sample_dir
):
    items = [item["text"] for item in read_records(sample_dir, "benchmark")]
    expected = {
        doc["doc_id"]: sum(item in doc["text"] for item in items)
        for doc in read_records(sample_dir, "documents")
    }
    report = decontamination.run_contamination(spark, sample_dir)
    actual = rows(report, "doc_id", "n_items", "overlap")
    assert len(actual) == len(expected) and any(expected.values())
    # Junk documents contain items with different case and punctuation, which still fully match.
    assert all(
        n == expected[doc_id] or (n > 0 and overlap == 1)
        for doc_id, n, overlap in actual
    )


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(block_bytes=30_000)], ids=["one", "blocks"]
)
def test_detects_copies_and_paraphrases_but_not_near_misses(spark, rules):
    rng = random.Random(0)
    items = [words(rng, rng.randint(14, 70)) for _ in range(199)] + [words(rng, 400)]

    def paraphrase(item):
        return [f"other{i}" if i % 5 == 2 else word for i, word in enumerate(item)]

    def add_filler(item):
        return [f"{word} filler" if i % 6 == 0 else word for i, word in enumerate(item)]

    def reformat(item):
        return [f"“{word.upper()}”,\n" for word in item]

    contaminated = [
        (n, mutate(items[n]))
        for n in range(50)
        for mutate in (list, paraphrase, add_filler, reformat)
    ]
    contaminated += [(199, items[199][100:160]), (199, paraphrase(items[199]))]
    near_misses = [items[n][3:9] for n in range(50)] + [
        items[n][::-1] for n in range(50)
    ]
    passages = [passage for _, passage in contaminated] + near_misses + [[]] * 100
    texts = [
        f"{generate_text(rng, rng.randrange(150))} {' '.join(passage)} "
        f"{generate_text(rng, rng.randrange(150))}"
        for passage in passages
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(documents(spark, list(enumerate(texts))), benchmark, rules)
    assert sorted(rows(leaks, "doc_id", "item_id")) == list(
        enumerate(n for n, _ in contaminated)
    )


def test_detects_paraphrase_with_rarest_words_replaced(spark):
    rng = random.Random(5)
    common_words = [f"common{n}" for n in range(40)]
    items = [
        [rng.choice(common_words) if i % 3 else f"rare{n}x{i}" for i in range(48)]
        for n in range(20)
    ]
    paraphrases = [
        [word if word in common_words else "other" for word in item] for item in items
    ]
    texts = [
        " ".join(rng.choices(common_words, k=70) + text)
        for text in paraphrases + [[]] * 200
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(documents(spark, list(enumerate(texts))), benchmark)
    assert sorted(rows(leaks, "doc_id", "item_id")) == [(n, n) for n in range(20)]


def test_detects_quote_at_every_item_offset(spark):
    rng = random.Random(7)
    common_words = [f"common{n}" for n in range(24)]
    rare_words = [f"rare{n}" for n in range(24)]
    item = rare_words[:12] + common_words + rare_words[12:]
    quotes = [
        item[offset : offset + length] for length in (13, 12) for offset in range(36)
    ]
    texts = [
        f"{generate_text(rng, n)} {' '.join(quote)} end"
        for n, quote in enumerate(quotes)
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    leaks = find_leaks(documents(spark, list(enumerate(texts))), benchmark)
    assert sorted(rows(leaks, "doc_id", "quoted")) == [(n, True) for n in range(36)]


def brute_force_leak_overlaps(text, item, answer, rules):
    """Scan every sliding window of ``text`` and yield the overlap of each that counts as a leak."""

    def contains(span, ngram):
        return f" {' '.join(ngram)} " in f" {' '.join(span)} "

    step = max(len(item) // 4, 1)
    length = len(item) + 2 * step
    ngrams = [
        item[n : n + rules.quote_words]
        for n in range(len(item) - rules.quote_words + 1)
    ]
    for start in range(0, len(text), step):
        span, context = (
            text[start : start + length],
            text[start : start + length + len(answer) + 32],
        )
        lcs_len = decontamination.common_subsequence_length(item, span)
        overlap = lcs_len / len(item)
        if (
            (overlap >= rules.min_overlap and lcs_len >= rules.min_item_words)
            or (
                overlap >= rules.min_overlap_with_answer
                and lcs_len >= 10
                and contains(context, answer)
            )
            or any(contains(span, ngram) for ngram in ngrams)
        ):
            yield overlap


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(quote_words=4)], ids=["usual", "quotes"]
)
def test_find_leaks_matches_brute_force(spark, rules):
    rng = random.Random(6)
    vocab = [f"word{n}" for n in range(25)]

    def sample(min_words, max_words):
        weights = [1 / (rank + 2) for rank in range(len(vocab))]
        return rng.choices(vocab, weights, k=rng.randint(min_words, max_words))

    items = [(sample(5, 30), sample(1, 2)) for _ in range(25)]
    texts = [sample(0, 120) for _ in range(50)]
    expected = [
        (doc_id, item_id, overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := max(brute_force_leak_overlaps(text, *item, rules), default=0))
    ]
    assert 50 < len(expected) < len(items) * len(texts) / 2
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(n, *map(" ".join, item)) for n, item in enumerate(items)],
    )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    leaks = find_leaks(docs, benchmark, rules, "answer")
    assert sorted(rows(leaks, "doc_id", "item_id", "overlap")) == expected


def test_large_benchmark_has_full_recall_and_few_false_candidates(spark, monkeypatch):
    rng = random.Random(4)
    verified_items = []
    original_verify = decontamination._LeakSearcher._verify

    def verify_spy(searcher, text, item, shifts):
        verified_items.append(item)
        return original_verify(searcher, text, item, shifts)

    items = [generate_text(rng, rng.randint(14, 60)) for _ in range(1500)]
    leaked_ids = range(0, len(items), 15)
    texts = [
        (n, f"{generate_text(rng, 150)} {items[n]} {generate_text(rng, 150)}")
        for n in leaked_ids
    ]
    docs = documents(spark, texts).select("doc_id", "text")
    block = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    searcher = decontamination._prepare_search(docs, block, LeakRules())

    monkeypatch.setattr(decontamination._LeakSearcher, "_verify", verify_spy)
    leaks = pa.Table.from_batches(searcher.leaks(docs.toArrow().to_batches())).sort_by(
        "doc_id"
    )
    assert (
        leaks["doc_id"].to_pylist() == leaks["item_id"].to_pylist() == list(leaked_ids)
    )
    assert len(verified_items) < 0.05 * len(texts) * len(items)


def test_passage_groups_preserve_hashes_owners_and_offsets():
    passages = split_into_passages(
        pa.array(["a b c d e f g", None, "h", "i j k"]), size=2
    )
    groups = list(passages.in_groups(3))
    assert [group.owners.tolist() for group in groups] == [[0, 0], [0, 0], [2, 3, 3]]
    assert [group.offsets().tolist() for group in groups] == [[0, 2], [4, 6], [0, 0, 2]]
    assert np.array_equal(
        np.concatenate([group.hashes for group in groups]), passages.hashes
    )


def test_low_overlap_paraphrase_is_flagged_only_with_answer(spark):
    rng = random.Random(1)
    question = [f"term{n}" for n in range(40)]
    paraphrase = " ".join(
        "else" if i % 5 < 2 else word for i, word in enumerate(question)
    )
    texts = [
        f"{generate_text(rng, 50)} {paraphrase}? {suffix}"
        for suffix in ("It is Blue Whale.", "Who knows")
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, " ".join(question), "blue whale")])
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark, answer_column="answer"
    )
    assert rows(leaks, "doc_id", "overlap", "answer_found", "quoted") == [
        (0, 0.6, True, False)
    ]


def test_handles_edge_case_documents_and_items(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30)
    stopword_text = "it is in a to and of the it is in a to and of the"
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, stopword_text), (3, None), (4, "the")],
    )
    contaminated = [
        (1, f"{generate_text(rng, 200_000)} {item}"),
        (2, item),
        (2, item),
        (None, stopword_text),
    ]
    docs = documents(spark, [*contaminated, (5, None), (6, ""), (7, "the"), (7, "the")])
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(rows(clean_df, "doc_id")) == [(5,), (6,), (7,), (7,)]
    leaks = rows(find_leaks(docs, benchmark), "doc_id", "item_id")
    assert_same_rows(leaks, [(1, 1), (2, 1), (2, 1), (None, None)])


def test_detects_items_with_few_words_but_many_characters(spark):
    # These questions and documents are synthetic test data.
    items = [
        "下列哪一条河流最长，它流经几个国家？",
        "日本で2番目に高い山はどれですか。",
        "已知 x 等于 3 且 y 等于 4 求两数之和",
        "Define antidisestablishmentarianism",
        "河流",
        "who is it",
    ]
    texts = [
        items[0],
        "请回答下列哪一条河流最长,\n它流经几个国家?谢谢",
        "問題「日本で２番目に高い山はどれですか」答えは北岳。",
        "练习已知x等于3且y等于4求两数之和并说明",
        "Please DEFINE: anti-disestablishmentarianism.",
        "下列哪一条河流最长，它流经几个城市？",
        "河流 who is it",
        None,
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks = find_leaks(documents(spark, list(enumerate(texts))), benchmark)
    expected = [
        (doc_id, item_id, 1.0) for doc_id, item_id in enumerate([0, 0, 1, 2, 3])
    ]
    assert sorted(rows(leaks, "doc_id", "item_id", "overlap")) == expected


def test_finds_no_leaks_when_either_table_is_empty(spark):
    records = [(1, "one two three four five six")]
    assert find_leaks(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, records)
    ).isEmpty()
    assert find_leaks(
        documents(spark, records), table(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()


def test_randomized_basis_approximates_exact_svd(spark):
    rng = random.Random(3)
    topics = [words(rng, 40) for _ in range(6)]
    texts = [" ".join(rng.sample(topics[n % 6], 20)) for n in range(330)]
    queries = split_into_passages(pa.array(texts[:30]))
    corpus = split_into_passages(pa.array(texts[30:]))
    (space,) = fit_latent_spaces(
        documents(spark, list(enumerate(texts[30:]))), [queries], rank=6
    )

    def to_unit_vectors(passages):
        dense = space.vocabulary.vectors(passages).times(np.eye(len(space.basis)))
        return dense / np.linalg.norm(dense, axis=1, keepdims=True)

    matrix = np.vstack(
        [to_unit_vectors(queries), to_unit_vectors(corpus) * np.sqrt(30 / 300)]
    )
    optimal_energy = (np.linalg.svd(matrix).S[:6] ** 2).sum()
    assert ((matrix @ space.basis) ** 2).sum() > 0.99 * optimal_energy
