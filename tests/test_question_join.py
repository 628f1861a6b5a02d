"""Tests for joining answers to a questions table too large for a plain broadcast join."""

import pytest

from quizmill.streaming import hot_keys
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import assert_same_rows, rows


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("limit", "most_shuffled"), [(40_000, 10_000), (15_000, 65_000)]
)
def test_only_questions_over_broadcast_limit_are_shuffled(
    spark, tmp_path, monkeypatch, how, limit, most_shuffled
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", limit)
    questions = spark.range(2010).selectExpr(
        "nullif(id % 2000 - 50, 7) AS question_id",
        "nullif(string(id % 9), '0') AS assunto",
    )
    answers = spark.range(20_000).selectExpr(
        "id", "nullif(id % 2200 - 100, 8) AS question_id"
    )
    columns = ["id", "question_id", "assunto"]
    joined, shuffled_count = count_shuffled_rows(
        spark,
        tmp_path,
        lambda: rows(hot_keys.join_questions(answers, questions, how), *columns),
    )
    assert_same_rows(
        joined, rows(answers.join(questions, "question_id", how), *columns)
    )
    assert shuffled_count < most_shuffled
