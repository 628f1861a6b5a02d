"""Batch updates and deletes shuffle the targeted rows rather than the whole table."""

import pytest

from quizmill.operators import keyed
from quizmill.plans import joins
from quizmill.schemas import ANSWER
from tests.support.records import sent_answer, stored_answers
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import make_dataframe, rows

NUM_ANSWERS = 10_000


def edit_every_hundredth(spark, tmp_dir, operator, verb):
    """Edit every 100th answer; return the stored choices, call statuses and shuffled row count."""
    attempts = [("ana", n, 1, "a", 0) for n in range(NUM_ANSWERS)]
    answers = make_dataframe(spark, "answers", stored_answers(*attempts))
    payload = sent_answer("ana", 0, 1, "b")
    calls = [
        {"seq": n, "verb": verb, "path_key": f"ana:{n}:1", "payload": payload}
        for n in range(0, NUM_ANSWERS, 100)
    ]

    def apply_edits():
        result = operator(answers, ANSWER, make_dataframe(spark, "answer_calls", calls))
        choices = sorted(rows(result.rows, "question_id", "alternativa_escolhida"))
        return choices, rows(result.outcomes, "status")

    (choices, statuses), num_shuffled = count_shuffled_rows(spark, tmp_dir, apply_edits)
    return choices, statuses, num_shuffled


@pytest.mark.parametrize("words", [1, 16, 4096])
def test_split_by_keys_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(-500, 500).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id % 5 = 0").selectExpr("int(key) AS key")
    candidates, unmatched = (
        rows(part, "id") for part in joins.split_by_keys(df, keys_df, ["key"])
    )
    assert sorted(candidates + unmatched) == rows(df, "id")
    assert all(row_id % 5 for (row_id,) in unmatched)


def test_delete_avoids_full_table_shuffle(spark, tmp_path, as_if_large):
    choices, statuses, num_shuffled = edit_every_hundredth(
        spark, tmp_path, keyed.delete_records, "delete"
    )
    assert choices == [(n, "a") for n in range(NUM_ANSWERS) if n % 100]
    assert statuses == [("deleted",)] * 100
    assert num_shuffled < NUM_ANSWERS / 4


def test_update_avoids_full_table_shuffle(spark, tmp_path, as_if_large):
    choices, statuses, num_shuffled = edit_every_hundredth(
        spark, tmp_path, keyed.update_records, "update"
    )
    assert choices == [(n, "a" if n % 100 else "b") for n in range(NUM_ANSWERS)]
    assert statuses == [("updated",)] * 100
    assert num_shuffled < NUM_ANSWERS / 4
