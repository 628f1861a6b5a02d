import random

import pytest

from quizmill.analytics import copying, sql
from tests.support.records import stored_answers, stored_questions
from tests.support.tables import (
    assert_matches_sql,
    make_dataframe,
    rows,
    write_data_dir,
)


@pytest.mark.parametrize("small_crowd", [1, 8])
def test_finds_all_pairs_across_group_sizes(spark, tmp_path, monkeypatch, small_crowd):
    monkeypatch.setattr(copying, "SMALL_CROWD", small_crowd)
    monkeypatch.setattr(copying, "STUDENTS_PER_BLOCK", 4)
    rng = random.Random(0)
    attempts = [
        (f"s{student}", question, 1, rng.choice("abbc"), rng.randrange(1 + question))
        for student in range(120)
        for question in rng.choices(range(14), k=rng.randrange(2, 16))
    ]
    data_dir = write_data_dir(
        tmp_path,
        questions=stored_questions(dict.fromkeys(range(14), "a")),
        answers=stored_answers(*attempts),
    )
    pairs = copying.run_shared_wrong_answer_pairs(spark, data_dir)
    assert pairs.count() > 5
    assert_matches_sql(pairs, data_dir, sql.SHARED_WRONG_ANSWER_PAIRS)
    assert_matches_sql(
        copying.run_copying_groups(spark, data_dir), data_dir, sql.COPYING_GROUPS
    )


def test_common_wrong_answers_are_counted_without_all_pairs_join(spark):
    common_errors = [
        (f"s{n}", question, 1, "b", 0) for n in range(50_000) for question in (1, 2)
    ]
    rare_errors = [("s1", 3, 1, "c", 9), ("s2", 3, 1, "c", 9)]
    answers = make_dataframe(
        spark, "answers", stored_answers(*common_errors, *rare_errors)
    )
    questions = make_dataframe(
        spark, "questions", stored_questions({1: "a", 2: "a", 3: "a"})
    )
    pairs = copying.shared_wrong_answer_pairs(questions, answers)
    assert rows(pairs, "usuario_a", "usuario_b", "shared_questions") == [
        ("s1", "s2", 3)
    ]


@pytest.mark.parametrize("side", [20, 60])
def test_candidates_scale_with_row_count_not_group_size(
    spark, tmp_path, monkeypatch, side
):
    candidate_counts = []
    generate_candidates = copying._proposals

    def spy_on_candidates(*args):
        candidates = generate_candidates(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(copying, "_proposals", spy_on_candidates)
    # Each wrong answer is shared by many students, but any two of them share at most one.
    grid = [
        (f"s{n}", question, 1, "b", minute % side)
        for n in range(side**2)
        for question, minute in enumerate((n, n // side, n + n // side))
    ]
    guest = [
        ("guest", question, 1, "b", minute)
        for question in range(3)
        for minute in range(side)
    ]
    clique = [
        (f"r{n}", question, 1, "c", 0) for n in range(12) for question in range(5)
    ]
    questions = stored_questions(dict.fromkeys(range(5), "a"))
    answers = stored_answers(
        *grid, *guest, *clique, *(("copier", *rest) for _, *rest in grid[:3])
    )
    data_dir = write_data_dir(tmp_path, questions=questions, answers=answers)
    pairs = copying.run_shared_wrong_answer_pairs(spark, data_dir)
    assert_matches_sql(pairs, data_dir, sql.SHARED_WRONG_ANSWER_PAIRS)
    assert candidate_counts[0] < len(answers)
