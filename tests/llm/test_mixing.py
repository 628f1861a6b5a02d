import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col, when
from pytest import approx

from quizmill.llm.mixing import cyclic_weights, plan_mix
from quizmill.session import scoped_settings
from tests.llm.support import documents, generate_text, table
from tests.support.awkward import LARGE_DATA_CONF
from tests.support.tables import assert_same_rows, get_final_plan, rows


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: float(scale * weight) for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def corpus():
    rng = random.Random(0)
    counts = {"hot": 400, "B": 3, "a": 40, "é": 25, "😀": 90, "￿": 1, "": 60, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (n, generate_text(rng, rng.randint(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *docs,
        (900, None, "mute"),
        (901, " ", "a"),
        (902, "a\xa0b\vc", "a"),
        (None, "x", "a"),
    ]


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark):
    docs = documents(spark, corpus())
    report = plan_mix(docs, cyclic_weights(docs)).report()
    word_counts = {
        n: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for n, text, _ in corpus()
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, _, source in corpus():
        source_sizes[source] += word_counts[doc_id]
    targets = compute_reference_targets(source_sizes)

    for row in report.collect():
        assert (row.size, row.source_size) == (
            word_counts.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert row.target == approx(targets[row.source])
        assert row.copies - row.target // max(row.source_size, 1) in (0, 1)
        assert row.taken == row.copies * row.size and row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert not word_counts and sampled_sizes == approx(targets, abs=30)
    assert not any(
        keyword in get_final_plan(report)
        for keyword in ("Python", "Arrow", "NestedLoop")
    )


def test_splitting_skewed_sources_preserves_results_and_apply_matches_report(spark):
    docs = documents(spark, corpus() + corpus()[:5])
    baseline_df = plan_mix(docs, cyclic_weights(docs)).report()
    with scoped_settings(spark, LARGE_DATA_CONF):
        mix = plan_mix(docs.repartition(5), cyclic_weights(docs))
        assert Counter(rows(mix.report())) == Counter(rows(baseline_df))
        mixed_df = mix.apply(docs)
        expected = [
            (n,)
            for n, copies in rows(baseline_df, "doc_id", "copies")
            for _ in range(copies)
        ]
        assert mixed_df.columns == docs.columns
        assert_same_rows(rows(mixed_df, "doc_id"), expected)


def test_sampling_favors_high_quality_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, [(n, "word", "web" if n < 4000 else "other") for n in range(5000)]
    )
    weights = table(
        spark, "source string, weight double", [("web", 1.0), ("absent", 5.0)]
    )
    quality = when(col("doc_id") % 2 == 0, 4).otherwise(1)
    sampled_ids = [
        n for (n,) in rows(plan_mix(docs, weights, quality, 0.08).apply(docs), "doc_id")
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == 400 and max(sampled_ids) < 4000
    assert sum(n % 2 == 0 for n in sampled_ids) / 400 == approx(0.79, abs=0.06)


def test_handles_empty_corpus_and_null_text(spark):
    for records, expected in [
        ([], []),
        ([(1, None, None)], [(1, 0, 0, 0.0, 0, 0, None)]),
    ]:
        docs = documents(spark, records)
        assert rows(plan_mix(docs, cyclic_weights(docs)).report()) == expected
