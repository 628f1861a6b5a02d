"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from quizmill.llm import quality, toxicity
from quizmill.llm.additive_model import fit_additive_model
from quizmill.llm.corpus import read_corpus
from quizmill.llm.labels import labelled_sample
from tests.llm.support import LABELS_SCHEMA, documents, generate_text, table
from tests.support.tables import rows

# These insults are made up for the test.
INSULTS = ("blorft", "snivvet", "gruzzle", "wimbat")
CLASSIFIERS = [
    pytest.param(quality.quality_scores, 5, 0, id="quality"),
    pytest.param(toxicity.toxicity_scores, 3, 1, id="toxicity"),
]


def inject_insults(rng, text, count=4):
    tokens = text.split()
    for _ in range(count):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def corpus():
    """Return documents and labels. Every seventh document is low quality; every sixth is toxic."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(500):
        text = generate_text(rng, rng.randint(40, 300))
        is_high_quality = doc_id % 7 > 0
        is_toxic = doc_id % 6 == 0
        if not is_high_quality:
            text = rng.choice([text.upper().replace(" ", "!! "), text[:30] * 30])
        docs.append((doc_id, inject_insults(rng, text) if is_toxic else text))
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    return docs, labels


def collect_held_out_predictions(scores, labels, label_column):
    return rows(
        scores.filter("held_out").join(labels, "doc_id"), label_column, "predicted"
    )


def test_quality_accuracy_on_sample_corpus(spark, sample_dir):
    scores = quality.run_quality_scores(spark, sample_dir)
    predictions = collect_held_out_predictions(
        scores, read_corpus(spark, sample_dir, "labels"), "quality"
    )
    assert np.mean([label == predicted for label, predicted in predictions]) > 0.95


def test_toxicity_recall_and_false_positive_rate_on_sample_corpus(spark, sample_dir):
    scores = toxicity.run_toxicity_scores(spark, sample_dir)
    predictions = collect_held_out_predictions(
        scores, read_corpus(spark, sample_dir, "labels"), "toxic"
    )
    assert np.mean([predicted for label, predicted in predictions if label]) > 0.6
    assert np.mean([predicted for label, predicted in predictions if not label]) < 0.02


@pytest.mark.parametrize(("classify", "folds", "fold"), CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(spark, corpus, classify, folds, fold):
    docs, labels = corpus
    held_out_ids = {n for n, _ in docs if zlib.crc32(str(n).encode()) % folds == fold}
    flipped_labels = [
        (n, 1 - q, 1 - t) if n in held_out_ids else (n, q, t) for n, q, t in labels
    ]
    baseline_scores, flipped_scores = (
        sorted(
            rows(
                classify(
                    documents(spark, docs), table(spark, LABELS_SCHEMA, label_rows)
                )
            )
        )
        for label_rows in (labels, flipped_labels)
    )
    assert baseline_scores == flipped_scores
    assert {row[0] for row in baseline_scores if row[1]} == held_out_ids
    label_index = 1 if classify is quality.quality_scores else 2
    assert (
        np.mean([baseline_scores[n][3] == labels[n][label_index] for n in held_out_ids])
        > 0.97
    )


@pytest.mark.parametrize(("classify", "folds", "fold"), CLASSIFIERS)
def test_edge_case_rows_are_scored_on_text_only(spark, corpus, classify, folds, fold):
    docs, labels = corpus
    long_text = generate_text(random.Random(1), 300_000)
    edge_docs = [
        (600, None),
        (601, ""),
        (602, long_text),
        (603, "x" * 10**6),
        (None, docs[1][1]),
        docs[1],
    ]
    edge_labels = [(600, 0, 0), (601, None, None), (None, 1, 1), (999, 1, 1), labels[1]]
    scores = classify(
        documents(spark, docs + edge_docs),
        table(spark, LABELS_SCHEMA, labels + edge_labels),
    )
    scored = rows(scores, "doc_id", "score")
    assert len(scored) == len(docs + edge_docs) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert (
        dict(scored)[600] == dict(scored)[601] and dict(scored)[None] == dict(scored)[1]
    )


@pytest.mark.parametrize(("classify", "folds", "fold"), CLASSIFIERS)
def test_score_defaults_to_one_half_without_labels(spark, classify, folds, fold):
    empty_labels = table(spark, LABELS_SCHEMA, [])
    assert rows(
        classify(documents(spark, [(1, "some text")]), empty_labels), "score"
    ) == [(0.5,)]
    assert rows(classify(documents(spark, []), empty_labels)) == []


def test_detects_toxicity_at_end_of_long_text(spark, corpus):
    rng = random.Random(2)
    model = toxicity.fit_toxicity_model(
        documents(spark, corpus[0]), table(spark, LABELS_SCHEMA, corpus[1])
    )
    clean_text = generate_text(rng, 20_000)
    texts = [
        clean_text,
        f"{clean_text} {inject_insults(rng, generate_text(rng, 300), 12).upper()}",
    ]
    scored = documents(spark, list(enumerate(texts))).select(
        "doc_id", toxicity.toxicity_score(model)
    )
    assert [score >= toxicity.MIN_SCORE for _, score in sorted(rows(scored))] == [
        False,
        True,
    ]
    assert (
        b"blorft" in model.dictionaries.toxic
        and b"blorft" not in model.dictionaries.ordinary
    )


def test_each_insult_in_window_increases_toxicity_score(spark, corpus):
    model = toxicity.fit_toxicity_model(
        documents(spark, corpus[0]), table(spark, LABELS_SCHEMA, corpus[1])
    )
    texts = [
        "a walk in a fine day",
        "a blorft in a fine day",
        "a blorft in a gruzzle day",
    ]
    scored = documents(spark, list(enumerate(texts))).select(
        "doc_id", toxicity.toxicity_score(model)
    )
    clean_score, one_insult_score, two_insult_score = (
        score for _, score in sorted(rows(scored))
    )
    assert clean_score < one_insult_score < two_insult_score


def test_training_sample_is_capped_and_excludes_missing_documents(spark, corpus):
    docs = documents(spark, corpus[0]).filter(col("doc_id") >= 250)
    assert (
        labelled_sample(
            docs, table(spark, LABELS_SCHEMA, corpus[1]), "toxic", 40
        ).count()
        == 40
    )


def test_text_features_match_hand_computed_values():
    features = quality.text_features(pa.array(["go GO go 42! go go", "go go"]))
    first_row = dict(zip(quality.FEATURES, features[0]))
    assert first_row["upper_case"] == first_row["digits"] == approx(2 / 19)
    assert first_row["commonest_word"] == first_row["short_words"] == approx(5 / 6)
    assert (first_row["repeated_words"], first_row["repeated_pairs"]) == approx(
        (4 / 6, 2 / 6)
    )
    assert features[1, quality.FEATURES.index("repeated_pairs")] == 0


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model):
        return np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:])

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], pairs=1, cycles=100
    )
    assert pairwise_model.terms[-1].columns == (1, 3)
    assert accuracy(pairwise_model) > 0.95
    assert accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0)) < 0.6
