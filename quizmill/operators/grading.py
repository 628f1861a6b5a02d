"""Grading of answers against the answer key.

Choices are compared exactly, with no trimming or case folding, and null never matches. There are
two rules, which differ only when the correct option is an empty string: statistics count an empty
choice as a match, whereas grading an individual answer treats the question as having no answer key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quizmill.functions.keys import record_key
from quizmill.plans.joins import lookup_join
from quizmill.schemas import ANSWER, ANSWER_FIELDS
from quizmill.sources.tables import read_quiz


def matches_answer_key(
    choice: str = "alternativa_escolhida", key: str = "alternativa_correta"
) -> Column:
    """Check whether the choice equals the answer key, for reports and models. Never null."""
    return coalesce(col(choice) == col(key), lit(False))


def is_graded_correct(
    choice: str = "alternativa_escolhida", key: str = "alternativa_correta"
) -> Column:
    """Check whether the choice equals a non-empty answer key, for grading. Never null."""
    return matches_answer_key(choice, key) & (col(key) != "")


def score_answers(
    questions: DataFrame, answers: DataFrame, *question_cols: str
) -> DataFrame:
    """Return the answers to known questions, with a ``correct`` flag and ``question_cols``."""
    answer_keys = questions.select("question_id", "alternativa_correta", *question_cols)
    scored = lookup_join(answers, answer_keys, ["question_id"], "inner").withColumn(
        "correct", matches_answer_key()
    )
    return scored.drop("alternativa_correta")


def grade_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``is_correct`` (false for unknown questions) to every answer."""
    answer_keys = questions.select("question_id", "alternativa_correta")
    graded = lookup_join(answers, answer_keys, ["question_id"]).withColumns(
        {"record_key": record_key(ANSWER), "is_correct": is_graded_correct()}
    )
    return graded.drop("alternativa_correta")


def run_grade_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every stored answer as correct or incorrect."""
    graded = grade_answers(*read_quiz(spark, data_dir))
    return graded.select("id", "record_key", *ANSWER_FIELDS, "is_correct")
