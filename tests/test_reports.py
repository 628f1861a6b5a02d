"""Test the seven reports against hand-calculated results."""

import csv
from pathlib import Path

from quizmill.reports import questions as on_questions
from quizmill.reports import students as on_students
from quizmill.reports.export import run_export_report_csv, save_csv
from quizmill.session import scoped_settings
from quizmill.warehouse.end_to_end import run_posts_to_reports
from tests.support.awkward import TEXTS
from tests.support.records import (
    post,
    sent_answer,
    sent_question,
    stored_answers,
    stored_questions,
)
from tests.support.tables import get_final_plan, make_dataframe, rows, write_data_dir

DESCRIPTION_COLUMNS = ("question_text", "dificuldade", "assunto")


def read_csv(table_dir: Path) -> list[dict]:
    """Read the latest CSV export in a directory without using Spark."""
    records = []
    for path in sorted(max(table_dir.glob("part=*")).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_saved_metrics(reports_dir: Path) -> dict[str, list[str]]:
    return {
        table_dir.name: [
            " ".join(
                value
                for name, value in record.items()
                if name not in DESCRIPTION_COLUMNS
            )
            for record in read_csv(table_dir)
        ]
        for table_dir in reports_dir.iterdir()
    }


def format_metrics(report, *columns):
    return [" ".join(map(str, row)) for row in rows(report, *columns)]


def test_reuploaded_answers_are_counted_once_per_poll(spark, tmp_path):
    questions = [sent_question(2, "d"), sent_question(1, "c"), sent_question(3, "b")]
    choices = {("dora", 1): "cc", ("jonas", 2): "da", ("Yara", 3): "dd"}
    answers = [
        sent_answer(*key, n, choices[key][n - 1]) for n in (1, 2) for key in choices
    ]
    data_dir = write_data_dir(
        tmp_path / "in",
        question_posts=[post(1, questions)],
        answer_posts=[post(poll, answers, poll) for poll in range(1, 5)],
    )
    run_posts_to_reports(spark, data_dir, str(tmp_path / "out"))
    assert read_saved_metrics(tmp_path / "out" / "reports") == {
        "vote_distribution": [
            "1 c 8 100.00",
            "2 a 4 50.00",
            "2 d 4 50.00",
            "3 d 8 100.00",
        ],
        "question_accuracy": ["1 8 8 100.00", "2 8 4 50.00", "3 8 0 0.00"],
        "question_participation": ["1 8 1 33.33", "2 8 1 33.33", "3 8 1 33.33"],
        "question_response_time": ["1 0.00 0.00", "2 0.00 0.00", "3 0.00 0.00"],
        "student_final_rank": [
            "dora 28 28 100.00 0.00 0.00 1",
            "jonas 28 12 42.86 0.00 0.00 2",
            "Yara 28 0 0.00 0.00 0.00 3",
        ],
        "student_accuracy_rank": [
            "dora 8 8 100.00 1",
            "jonas 8 4 50.00 2",
            "Yara 8 0 0.00 3",
        ],
        "student_speed_rank": [
            "dora 1 0.00 0.00 1",
            "jonas 1 0.00 0.00 2",
            "Yara 1 0.00 0.00 3",
        ],
    }


def test_orphan_answers_unanswered_questions_and_out_of_order_timestamps(
    spark, tmp_path
):
    answers = stored_answers(
        ("ana", 10, 1, "b", 0),
        ("ana", 10, 2, "a", 2),
        ("ana", 10, 4, "a", 3),
        ("ana", 20, 1, "b", 5),
        ("Bia", 10, 1, "a", 10),
        ("Bia", 10, 2, "A", 9),
        ("caio", 20, 1, "b", 0),
        ("davi", 99, 1, "a", 0),
        ("davi", 99, 2, "a", 5),
    )
    questions = stored_questions({10: "a", 20: "b", 30: "c"})
    data_dir = write_data_dir(tmp_path / "in", questions=questions, answers=answers)
    run_export_report_csv(spark, data_dir, str(tmp_path / "out"))
    assert read_saved_metrics(tmp_path / "out") == {
        "vote_distribution": [
            "10 a 3 60.00",
            "10 A 1 20.00",
            "10 b 1 20.00",
            "20 b 2 100.00",
        ],
        "question_accuracy": ["20 2 2 100.00", "10 5 3 60.00"],
        "question_participation": ["30 0 0 0.00", "20 2 2 50.00", "10 5 2 50.00"],
        "question_response_time": ["10 40.00 0.67"],
        "student_final_rank": [
            "ana 2 2 100.00 90.00 1.50 1",
            "Bia 1 0 0.00 -60.00 -1.00 2",
        ],
        "student_accuracy_rank": [
            "caio 1 1 100.00 1",
            "ana 4 3 75.00 2",
            "Bia 2 1 50.00 3",
        ],
        "student_speed_rank": [
            "Bia 1 -60.00 -1.00 1",
            "ana 1 90.00 1.50 2",
            "davi 1 300.00 5.00 3",
        ],
    }


def test_only_final_rank_derives_minutes_from_rounded_seconds(spark):
    questions = make_dataframe(spark, "questions", stored_questions({1: "a"}))
    attempts_spanning_one_minute = [
        ("ana", 1, attempt, "a", min(attempt, 1)) for attempt in range(202)
    ]
    answers = make_dataframe(
        spark, "answers", stored_answers(*attempts_spanning_one_minute)
    )
    avg_cols = ("tempo_medio_segundos", "tempo_medio_minutos")
    assert format_metrics(
        on_students.student_final_rank(questions, answers), *avg_cols
    ) == ["0.30 0.01"]
    assert format_metrics(on_students.student_speed_rank(answers), *avg_cols) == [
        "0.30 0.00"
    ]
    assert format_metrics(
        on_questions.question_response_time(questions, answers), *avg_cols
    ) == ["0.30 0.00"]


def test_accuracy_is_ranked_before_rounding(spark):
    questions = make_dataframe(spark, "questions", stored_questions({1: "a"}))
    attempts = [("ana", 1, n, "a" if n < 3333 else "b", 0) for n in range(10_000)]
    attempts += [("bia", 1, n, choice, 0) for n, choice in enumerate("abb")]
    answers = make_dataframe(spark, "answers", stored_answers(*attempts))
    ranking = on_students.student_accuracy_rank(questions, answers)
    assert format_metrics(ranking) == ["bia 3 1 33.33 1", "ana 10000 3333 33.33 2"]


def test_duplicate_attempts_are_counted_without_join_explosion(spark):
    copies = 200_000
    questions = make_dataframe(spark, "questions", stored_questions({1: "a"}))
    answer = make_dataframe(spark, "answers", stored_answers(("guest", 1, 1, "a", 0)))
    answers = answer.drop("id").selectExpr(
        "*", f"explode(sequence(1L, {copies})) AS id"
    )
    ranking = on_students.student_final_rank(questions, answers)
    assert rows(ranking, "total_respostas") == [(copies * (copies - 1),)]


def test_participation_is_null_without_students(spark):
    questions = make_dataframe(spark, "questions", stored_questions({1: "a"}))
    report = on_questions.question_participation(
        questions, make_dataframe(spark, "answers", [])
    )
    assert rows(report.drop(*DESCRIPTION_COLUMNS)) == [(1, 0, 0, None)]


def test_report_prunes_unused_answer_columns(spark, sample_dir):
    plan = get_final_plan(on_questions.run_question_accuracy(spark, sample_dir))
    assert "ReadSchema: struct<question_id:bigint,alternativa_escolhida:string>" in plan
    assert "usuario" not in plan


def test_vote_distribution_scans_answers_once(spark, sample_dir):
    plan = get_final_plan(on_questions.run_vote_distribution(spark, sample_dir))
    assert (
        plan.count(
            "ReadSchema: struct<question_id:bigint,alternativa_escolhida:string>"
        )
        == 1
    )


def test_csv_preserves_text_and_row_order_and_replaces_previous_export(spark, tmp_path):
    numbered = list(enumerate([*TEXTS, "\r", "\n", " ", "nul\x00byte", None]))
    report = spark.createDataFrame(numbered, "n int, text string").orderBy("n")
    save_csv(report.limit(2), str(tmp_path))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(rows(save_csv(report, str(tmp_path)))) == numbered
    assert [record["text"] for record in read_csv(tmp_path)] == [
        text or "" for _, text in numbered
    ]
