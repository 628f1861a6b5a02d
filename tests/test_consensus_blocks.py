"""The consensus model does not reshuffle votes between iterations."""

from quizmill.models.consensus import consensus_answer_key
from tests.support.records import stored_answers, stored_questions
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import assert_same_rows, make_dataframe, rows


def test_iterations_do_not_shuffle_votes(spark, tmp_path, as_if_large):
    votes = [(f"s{s}", q, 1, "aaab"[s % 4], 0) for s in range(200) for q in range(50)]
    questions = make_dataframe(
        spark, "questions", stored_questions(dict.fromkeys(range(50), "a"))
    )
    answers = make_dataframe(spark, "answers", stored_answers(*votes))
    result, num_shuffled = count_shuffled_rows(
        spark, tmp_path, lambda: rows(consensus_answer_key(questions, answers))
    )
    assert num_shuffled < 6 * len(votes)

    # Each iteration triples the odds of the majority option.
    options = [("a", 150, 3**10 / (3**10 + 1), True), ("b", 50, 1 / (3**10 + 1), False)]
    assert_same_rows(result, [(q, *option) for q in range(50) for option in options])
