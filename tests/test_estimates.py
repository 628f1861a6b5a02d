"""Approximate aggregates stay within their documented error bounds."""

from datetime import timedelta

from pytest import approx

from quizmill.analytics import estimates
from quizmill.reports.sql import GAPS
from quizmill.sources.tables import read_quiz
from tests.support.tables import query, read_records, rows


def check_participation(questions, answers):
    exact_df = answers.groupBy("question_id").agg(
        {"*": "count", "usuario": "collect_set"}
    )
    counts = rows(exact_df, "question_id", "count(1)", "collect_set(usuario)")
    expected = {
        question: (num_answers, len(students))
        for question, num_answers, students in counts
    }
    total_students = len({student for *_, students in counts for student in students})
    result = estimates.approx_question_participation(questions, answers).collect()
    assert len(result) == questions.count()
    for row in result:
        num_answers, num_students = expected.get(row.question_id, (0, 0))
        assert row.total_respostas == num_answers
        assert row.students == approx(num_students, rel=0.05)
        assert row.all_students == approx(total_students, rel=0.05)
        expected_percent = 100 * row.students / row.all_students
        assert float(row.percentual_participacao) == approx(
            expected_percent, abs=0.0051
        )


def test_participation(spark, data_dir):
    check_participation(*read_quiz(spark, data_dir))


def test_participation_when_cardinality_exceeds_sketch_size(spark):
    answers = spark.range(300_000).selectExpr(
        "id % 3 question_id", "string(id DIV 4) usuario"
    )
    check_participation(spark.range(4).toDF("question_id"), answers)


def test_gap_percentiles(spark, data_dir):
    _, groups = query(
        data_dir,
        f"""SELECT assunto, dificuldade, list(segundos_resposta ORDER BY segundos_resposta)
        FROM ({GAPS}) JOIN questions USING (question_id) GROUP BY ALL""",
    )
    gaps_by_group = {
        (subject, difficulty): gaps for subject, difficulty, gaps in groups
    }
    result = estimates.run_approx_gap_percentiles(spark, data_dir).collect()
    assert len(result) == len(gaps_by_group)
    for row in result:
        gaps = gaps_by_group[row.assunto, row.dificuldade]
        assert row.gaps == len(gaps)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [rank for rank, gap in enumerate(gaps, start=1) if gap == estimate]
            assert (
                min(abs(rank - quantile * len(gaps)) for rank in ranks)
                <= 0.001 * len(gaps) + 1
            )


def test_rolling_active_students(spark, data_dir):
    students_by_day = {}
    for answer in read_records(data_dir, "answers"):
        if answer["usuario"] is not None and answer["datahora"] is not None:
            students_by_day.setdefault(answer["datahora"].date(), []).append(
                answer["usuario"]
            )
    result = estimates.run_approx_rolling_active_students(spark, data_dir).collect()
    assert sorted(row.answer_day for row in result) == sorted(students_by_day)
    for row in result:
        assert row.total_respostas == len(students_by_day[row.answer_day])
        for window_days in (1, 7, 30):
            days = (row.answer_day - timedelta(offset) for offset in range(window_days))
            active_students = {
                student for day in days for student in students_by_day.get(day, [])
            }
            assert row[f"active_{window_days}d"] == approx(
                len(active_students), rel=0.05
            )


def check_frequent_questions(answers):
    counts = dict(
        rows(answers.dropna(subset="question_id").groupBy("question_id").count())
    )
    total = sum(counts.values())
    result = estimates.approx_frequent_questions(answers).collect()
    reported = {row.question_id for row in result}
    assert {
        question for question, count in counts.items() if count >= 0.002 * total
    } <= reported
    for row in result:
        assert counts[row.question_id] >= 0.001 * total
        assert row.estimated_answers == approx(
            counts[row.question_id], abs=0.00025 * total
        )
        assert row.total_answers == total


def test_frequent_questions(spark, data_dir):
    check_frequent_questions(read_quiz(spark, data_dir)[1])


def test_frequent_questions_when_cardinality_exceeds_sketch_size(spark):
    long_tail_expr = "CAST(pow(1e9, rand(0)) AS BIGINT) AS question_id"
    check_frequent_questions(
        spark.range(300_000, numPartitions=4).selectExpr(long_tail_expr)
    )
