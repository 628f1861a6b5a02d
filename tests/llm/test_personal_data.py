"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from quizmill.llm import personal_data
from quizmill.llm.boosted_trees import fit_boosted_trees
from quizmill.llm.span_examples import generate_synthetic_examples
from tests.llm.support import documents, table
from tests.support.tables import assert_same_rows, get_final_plan, read_records, rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [n * (1 + i % 2) for i, n in enumerate(reversed(digits(text)))]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def build_reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind in REFERENCE_RULES]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, model, sample_dir):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "1",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "+",
        "+1",
        " ",
        "-",
    ]
    fragments += [
        "(",
        ")",
        "_",
        "😀",
        "é",
        "\n",
        "4111111111111111",
        "5555 5555 5555 4444",
        "123456789",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [doc["text"] for doc in read_records(sample_dir, "documents")]
    records = [
        *enumerate(texts),
        (1, "other@text.org"),
        (2, texts[2]),
        (None, "a@b.c"),
        (-1, None),
    ]
    detected_df = personal_data.find_personal_data(documents(spark, records), model)
    report = personal_data.personal_data_report(detected_df)
    assert_same_rows(
        rows(report.drop("spans")),
        [build_reference_report(*record) for record in records],
    )
    assert not any(
        keyword in get_final_plan(report)
        for keyword in ("Python", "Arrow", "UDF", "NestedLoop")
    )


def test_model_detects_additional_spans_from_format_and_context(spark, model):
    redactions = {
        "😀 Write to jo@example.org.": "😀 Write to <EMAIL>.",
        "mail jürgen@example.de now": "mail <EMAIL> now",
        "ask jo [at] example [dot] org": "ask <EMAIL>",
        "from 2001:db8:85a3::8a2e:370:7334 today": "from <IP> today",
        "Call 555-0142 or (202) 555-0143": "Call <PHONE> or <PHONE>",
        "phone: 2025550143": "phone: <PHONE>",
        "+1 (202) 555-0143 4111111111111111": "<PHONE> <CARD>",
        "+1 (202) 555-0143 192.168.100.200": "<PHONE> <IP>",
        "my card 4111 1111 1111 1112": "my card <CARD>",
    }
    non_pii = [
        "order 2025550143",
        "count 4111111111111112 stars",
        "on 2024-05-17 at 12:30:45",
    ]
    non_pii += [
        "look at example.com",
        "ssh root@localhost",
        "pi is 3.14159",
        "1914-1918",
        "",
        None,
    ]
    docs = documents(spark, list(enumerate([*redactions, *non_pii])))
    redacted_df = personal_data.redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    texts = [text for _, text in sorted(rows(redacted_df, "doc_id", "text"))]
    assert texts == [*redactions.values(), *non_pii]


def test_model_has_high_precision_and_recall_on_holdout_set(spark, model):
    holdout_df = generate_synthetic_examples(spark, 15_000).filter("doc_id >= 12000")

    def collect_spans(docs):
        return set(
            rows(
                docs.selectExpr("doc_id", "inline(spans)"),
                "doc_id",
                "kind",
                "start",
                "end",
            )
        )

    detected_df = personal_data.find_personal_data(holdout_df, model)
    base = collect_spans(
        detected_df.selectExpr("doc_id", "filter(spans, span -> span.is_base) AS spans")
    )
    predicted = collect_spans(detected_df) - base
    expected = collect_spans(holdout_df) - base
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_long_repeated_sequences_do_not_overflow(spark, model):
    prefixes = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 50_000,
        "x@" + "y." * 50_000,
        "+1" + "-" * 300_000,
    ]
    docs = documents(
        spark, [(n, f"{prefix}, jo@example.org") for n, prefix in enumerate(prefixes)]
    )
    spans_by_id = dict(rows(personal_data.find_personal_data(docs, model)))
    assert [spans_by_id[n][-1].start for n in range(len(prefixes))] == [
        len(prefix) + 2 for prefix in prefixes
    ]


def test_untrained_model_detects_only_base_spans(spark):
    untrained_model = personal_data.fit_span_model(
        generate_synthetic_examples(spark, 0)
    )
    docs = documents(spark, [(1, "call 555-0142 or jo@example.org")])
    assert rows(personal_data.redact_personal_data(docs, untrained_model), "text") == [
        ("call 555-0142 or <EMAIL>",)
    ]
    assert personal_data.find_personal_data(
        documents(spark, []), untrained_model
    ).isEmpty()


def test_boosted_tree_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 5, (400, 2)).astype(float)
    trees = fit_boosted_trees(features, (features[:, 0] > features[:, 1]).astype(float))
    features_df = table(spark, "a double, b double", features.tolist())
    scored = np.array(
        rows(features_df.selectExpr("a", "b", f"{trees.as_sql('ab')} AS chance"))
    )
    assert np.allclose(scored[:, 2], trees.chance(scored[:, :2]))
    assert ((scored[:, 2] > 0.5) == (scored[:, 0] > scored[:, 1])).all()


def test_calibration_selects_lowest_threshold_meeting_target_precision():
    scores = np.array([0.9, 0.8, 0.6, 0.5, 0.1])
    labels = np.array([1, 1, 0, 1, 0])
    assert personal_data.calibrate_threshold(scores, labels, 1.0) == pytest.approx(0.7)
    assert personal_data.calibrate_threshold(scores, labels, 0.75) == pytest.approx(0.3)
    assert personal_data.calibrate_threshold(scores, 0 * labels, 0.5) > 1
