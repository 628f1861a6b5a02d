"""Block-wise question scoring, where words shared by all subjects cause no row explosion."""

from string import ascii_lowercase

from quizmill.models import labels
from quizmill.session import scoped_settings
from tests.support.records import stored_questions
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import make_dataframe, rows

# Synthetic question text: 26 words shared by all subjects, plus one unique to each subject.
COMMON = " ".join(letter * 2 for letter in ascii_lowercase)
QUESTIONS = [
    question
    for index, subject in enumerate(ascii_lowercase)
    for question in stored_questions(
        dict.fromkeys(range(40 * index, 40 * index + 40), "a"),
        assunto=subject,
        question_text=f"{COMMON} {subject}",
    )
]


def collect_predictions(spark):
    classified = labels.classify_question_subject(
        make_dataframe(spark, "questions", QUESTIONS)
    )
    return sorted(rows(classified, "question_id", "predicted"))


def test_words_are_not_shuffled_once_per_subject(spark, tmp_path, as_if_large):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with scoped_settings(spark, no_coalesce_conf):
        predictions, shuffled_row_count = count_shuffled_rows(
            spark, tmp_path, lambda: collect_predictions(spark)
        )
    assert predictions == [
        (question["question_id"], question["assunto"]) for question in QUESTIONS
    ]
    assert shuffled_row_count < 4 * 28 * len(QUESTIONS)


def test_predictions_do_not_depend_on_block_size(spark, monkeypatch):
    single_block_predictions = collect_predictions(spark)
    monkeypatch.setattr(labels, "WORDS_PER_BLOCK", 500)
    assert collect_predictions(spark) == single_block_predictions
