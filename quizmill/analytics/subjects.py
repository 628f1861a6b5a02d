"""Results by subject. Labels match exactly, so ``Álgebra`` and ``álgebra`` are distinct."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    grouping_id,
    lit,
    max_by,
    min_by,
    struct,
)

from quizmill.functions.keys import student_sort_keys
from quizmill.functions.ratios import percent
from quizmill.operators.attempts import RUN_KEY, attempt_order
from quizmill.operators.grading import matches_answer_key, score_answers
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.reports.measures import accuracy, answer_counts
from quizmill.sources.tables import read_quiz

_DIMENSION_COLUMNS = ("assunto", "dificuldade")
_GRAINS_BY_GROUPING_ID = ["both", "assunto", "dificuldade", "total"]


def subject_difficulty_rollup(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Aggregate accuracy, answered questions and students by subject, difficulty, both and overall.

    Answers are pre-aggregated by student, subject and difficulty before the cube expands the rows.
    """
    per_student = (
        score_answers(questions, answers, *_DIMENSION_COLUMNS)
        .groupBy(*_DIMENSION_COLUMNS, "usuario")
        .agg(*answer_counts())
    )
    answered_questions = questions.join(
        answers.select("question_id").distinct(), "question_id", "left_semi"
    )
    return (
        per_student.unionByName(
            answered_questions.select(*_DIMENSION_COLUMNS, "question_id"),
            allowMissingColumns=True,
        )
        .cube(*_DIMENSION_COLUMNS)
        .agg(
            get(lit(_GRAINS_BY_GROUPING_ID), grouping_id().cast("int")).alias("grain"),
            F.sum("total_respostas").alias("total_respostas"),
            F.sum("acertos").alias("acertos"),
            count("question_id").alias("total_questoes"),
            count_distinct("usuario").alias("students"),
        )
        .select(
            "grain",
            *_DIMENSION_COLUMNS,
            "total_respostas",
            "acertos",
            "total_questoes",
            "students"
        )
        .select("*", accuracy())
    )


def leaderboard_order() -> list[Column]:
    """Return the sort keys: most questions ``solved``, then fewest answers, then student name."""
    return [-col("solved"), col("total_respostas"), *student_sort_keys()]


def subject_leaderboards(
    questions: DataFrame, answers: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` students per subject, among those who solved any of its questions."""
    scored = score_answers(
        questions.filter("assunto IS NOT NULL"),
        answers.filter("usuario IS NOT NULL"),
        "assunto",
    )
    student_totals = scored.groupBy("assunto", "usuario").agg(
        expr("count(DISTINCT IF(correct, question_id, NULL)) AS solved"),
        count("*").alias("total_respostas"),
    )
    # Spark pushes the `row_number` limit down to each task before shuffling by subject.
    row_number = F.row_number().over(
        Window.partitionBy("assunto").orderBy(*leaderboard_order())
    )
    return (
        student_totals.filter("solved > 0")
        .withColumn("place", row_number)
        .filter(col("place") <= size)
    )


def student_report_cards(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each student's first- and last-attempt results and percentile rank per subject.

    ``score`` is the percentage of questions whose last attempt is correct, and ``standing`` is the
    percentage of the subject's students with a lower score.
    """
    sort_key = struct(*attempt_order())
    runs = (
        answers.filter("usuario IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(
            min_by("alternativa_escolhida", sort_key).alias("first_choice"),
            max_by("alternativa_escolhida", sort_key).alias("last_choice"),
        )
    )
    answer_keys = questions.select("question_id", "alternativa_correta", "assunto")
    report_cards = materialize(
        lookup_join(runs, answer_keys, ["question_id"], "inner")
        .groupBy("usuario", "assunto")
        .agg(
            count("*").alias("total_questoes"),
            count_if(matches_answer_key("first_choice")).alias("first_correct"),
            count_if(matches_answer_key("last_choice")).alias("last_correct"),
        )
        .withColumn("score", percent("last_correct", "total_questoes"))
    )

    # The window runs over a subject's distinct scores (at most 10,001) rather than its students.
    subject_window = Window.partitionBy("assunto")
    lower_score_count = F.sum("count").over(subject_window.orderBy("score")) - col(
        "count"
    )
    percentile_rank = percent(
        lower_score_count, F.sum("count").over(subject_window)
    ).alias("standing")
    score_ranks = (
        report_cards.groupBy("assunto", "score")
        .count()
        .select("assunto", "score", percentile_rank)
    )
    return lookup_join(report_cards, score_ranks, ["assunto", "score"])


def run_subject_difficulty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and reach by subject and difficulty, with subtotals and a grand total."""
    return subject_difficulty_rollup(*read_quiz(spark, data_dir))


def run_subject_leaderboards(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """List the students who solved the most questions in each subject."""
    return subject_leaderboards(*read_quiz(spark, data_dir), size)


def run_student_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each student's score and percentile rank in every subject they attempted."""
    return student_report_cards(*read_quiz(spark, data_dir))
