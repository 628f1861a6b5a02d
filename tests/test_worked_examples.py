"""Test analytics, audit and revision jobs against hand-computed results for a small dataset."""

from datetime import datetime, timedelta

import pytest
from pytest import approx

from quizmill.analytics import engagement, learning, subjects, votes
from quizmill.warehouse import quality, revisions
from tests.support.records import (
    BASE_TIME,
    sent_answer,
    sent_question,
    staged,
    stored_answers,
    stored_questions,
)
from tests.support.tables import rows, write_data_dir

MINUTES_PER_WEEK = 7 * 24 * 60

# The correct options are a, b and c; question 9 is not stored. Base time: Mon 2025-05-19 10:00.
ANSWERS = stored_answers(
    ("ana", 1, 1, "b", 0),
    ("ana", 1, 2, "a", 30),
    ("ana", 2, 1, "b", 61),
    ("Bia", 1, 1, "a", 0),
    ("Bia", 1, 1, "c", 0),
    ("Bia", 2, 1, "b", MINUTES_PER_WEEK),
    ("caio", 1, 1, "b", 0),
    ("caio", 1, 3, "", 1),
    ("caio", 2, 1, "B", 2),
    ("davi", 9, 1, "d", MINUTES_PER_WEEK),
)
STAGED = [
    staged(1, sent_answer("Bia", 1, 1, "c")),
    staged(2, sent_question(1, "a")),
    staged(3, sent_question(1, "c")),
    staged(4, sent_answer("ana", 1, 1, "c")),
    staged(5, sent_answer("eva", 9, 1, "d")),
    staged(6, sent_question(9, "d")),
    staged(7, sent_question(1, "c", question_text="reworded")),
]

EXPECTED = {
    votes.run_most_voted_options: ["1 a 2 0 True", "1 b 2 0 False", "2 b 2 1 True"],
    votes.run_valid_vote_shares: ["1 5 1 0 83.33", "2 2 0 1 66.67", "3 0 0 0 None"],
    subjects.run_subject_difficulty_rollup: [
        "both text text 9 4 2 3 44.44",
        "assunto text None 9 4 2 3 44.44",
        "dificuldade None text 9 4 2 3 44.44",
        "total None None 9 4 2 3 44.44",
    ],
    subjects.run_subject_leaderboards: ["text ana 2 3 1", "text Bia 2 3 2"],
    subjects.run_student_report_cards: [
        "ana text 2 1 2 100.00 66.67",
        "Bia text 2 2 1 50.00 33.33",
        "caio text 2 0 0 0.00 0.00",
    ],
    learning.run_attempt_learning_curve: ["text 1 6 3 1 50.00", "text 2 2 1 1 66.67"],
    learning.run_choice_transitions: ["1 b a 1 50.00", "1 b other 1 50.00"],
    engagement.run_study_sessions: [
        "ana 05-19 10:00 05-19 10:30 2 1 1",
        "ana 05-19 11:01 05-19 11:01 1 1 1",
        "Bia 05-19 10:00 05-19 10:00 2 1 1",
        "Bia 05-26 10:00 05-26 10:00 1 1 1",
        "caio 05-19 10:00 05-19 10:02 3 2 0",
        "davi 05-26 10:00 05-26 10:00 1 1 0",
    ],
    engagement.run_weekly_retention: [
        "2025-05-19 0 3 3 100.00",
        "2025-05-19 1 1 3 33.33",
        "2025-05-26 0 1 1 100.00",
    ],
    quality.run_answer_quality_audit: ["2025-05-20 10 0 1 2 1 6 2"],
    quality.run_orphan_answers: ["9 1 1 05-26 10:00 05-26 10:00 True"],
    quality.run_reconcile_staged_answers: [
        "1 Bia 1 1 repeat 5",
        "4 ana 1 1 conflict 1",
        "5 eva 9 1 new None",
    ],
    revisions.run_question_versions: [
        "1 1 None 3 text text text text text a text text False",
        "1 2 3 7 text text text text text c text text True",
        "1 3 7 None reworded text text text text c text text False",
        "2 1 None None text text text text text b text text False",
        "3 1 None None text text text text text c text text False",
        "9 1 6 None text text text text text d text text False",
    ],
    revisions.run_grade_as_of_arrival: [
        "1 1 a c False True",
        "4 1 c c True True",
        "5 9 None d False True",
    ],
    revisions.run_regrade_after_upsert: ["ana 3 2 1 3 1 3", "davi 0 0 None 1 1 1"],
}


@pytest.fixture(scope="module")
def class_dir(tmp_path_factory):
    loaded_at = BASE_TIME + timedelta(hours=24, minutes=30)
    return write_data_dir(
        tmp_path_factory.mktemp("class"),
        questions=stored_questions({1: "a", 2: "b", 3: "c"}),
        answers=[{**answer, "criado_em": loaded_at} for answer in ANSWERS],
        staged_records=STAGED,
    )


def as_text(value):
    return f"{value:%m-%d %H:%M}" if isinstance(value, datetime) else str(value)


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: job.__name__.removeprefix("run_")
)
def test_job_output_matches_expected_rows(spark, class_dir, job):
    actual = [" ".join(map(as_text, row)) for row in rows(job(spark, class_dir))]
    assert sorted(actual) == sorted(EXPECTED[job])


def test_discrimination_equals_correlation_with_other_question(spark, class_dir):
    # First-attempt scores for ana, Bia and caio are 0, 1, 0 on question 1 and 1, 1, 0 on question 2.
    first, second = sorted(rows(learning.run_question_discrimination(spark, class_dir)))
    assert first == approx((1, 3, 1 / 3, 0.5)) and second == approx((2, 3, 2 / 3, 0.5))


def test_compaction_keeps_first_of_conflicting_duplicates(spark, class_dir):
    compacted_rows = rows(
        quality.run_compact_answers(spark, class_dir), "id", "copies", "conflicting"
    )
    assert sorted(compacted_rows) == [
        (n, 1 + (n == 4), n == 4) for n in range(1, 11) if n != 5
    ]
