"""The three student rankings. Ranks start at 1 and have no ties, and rows are sorted by rank."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit

from quizmill.functions.keys import student_sort_keys
from quizmill.functions.ratios import ratio_sort_keys, rounded_ratio, to_wide_decimal
from quizmill.operators.attempts import add_attempt_gaps, group_attempt_runs
from quizmill.operators.grading import score_answers
from quizmill.plans.numbering import number_rows
from quizmill.reports.measures import accuracy, answer_counts, gap_totals, mean_gap
from quizmill.schemas import ANSWER_KEY
from quizmill.sources.tables import read_quiz, read_table


def student_final_rank(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Rank students by their rounded accuracy on retries, then by their rounded mean gap.

    An answer is counted once per gap with the same ``ANSWER_KEY``. First attempts are therefore
    normally excluded, and duplicate loads of an attempt fan out as in a many-to-many join.
    """
    scored = score_answers(questions, answers)
    return final_rank_from_gaps(add_attempt_gaps(scored, group_attempt_runs(answers)))


def final_rank_from_gaps(scored_gaps: DataFrame) -> DataFrame:
    """Compute :func:`student_final_rank` from ``add_attempt_gaps`` applied to scored answers."""
    attempts = (
        scored_gaps.dropna(subset=ANSWER_KEY)
        .groupBy(*ANSWER_KEY)
        .agg(*answer_counts(), *gap_totals())
        .filter("gaps > 0")
    )
    # Multiply the per-key totals to count answer-gap pairs without a many-to-many join.
    students = attempts.groupBy("usuario").agg(
        expr("sum(total_respostas * gaps) AS total_respostas"),
        expr("sum(acertos * gaps) AS acertos"),
        expr("sum(total_respostas * gap_seconds) AS gap_seconds"),
    )
    mean_seconds = rounded_ratio("gap_seconds", "total_respostas").alias(
        "tempo_medio_segundos"
    )
    minutes_of_rounded_seconds = rounded_ratio(
        col("tempo_medio_segundos") * 100, lit(60 * 100)
    )
    report = students.select(
        "usuario", "total_respostas", "acertos", accuracy(), mean_seconds
    )
    return number_rows(
        report.withColumn("tempo_medio_minutos", minutes_of_rounded_seconds),
        [-col("taxa_acerto"), "tempo_medio_segundos", *student_sort_keys()],
        "rank_final",
    )


def accuracy_order(correct_col: str, total_col: str) -> list[Column]:
    """Return sort keys that order by unrounded accuracy descending, then by student."""
    return [
        *ratio_sort_keys(-to_wide_decimal(correct_col), total_col),
        *student_sort_keys(),
    ]


def student_accuracy_rank(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Rank students by their accuracy over all attempts at known questions."""
    return accuracy_rank_from_scores(score_answers(questions, answers))


def accuracy_rank_from_scores(scored: DataFrame) -> DataFrame:
    """Compute :func:`student_accuracy_rank` from the output of ``score_answers``."""
    report = scored.groupBy("usuario").agg(*answer_counts()).select("*", accuracy())
    return number_rows(
        report, accuracy_order("acertos", "total_respostas"), "rank_acertos"
    )


def student_speed_rank(answers: DataFrame) -> DataFrame:
    """Rank students by their unrounded mean time between attempts, including unknown questions."""
    return speed_rank_from_gaps(add_attempt_gaps(answers))


def speed_rank_from_gaps(gaps: DataFrame) -> DataFrame:
    """Compute :func:`student_speed_rank` from the output of ``add_attempt_gaps``."""
    students = (
        gaps.filter("segundos_resposta IS NOT NULL")
        .groupBy("usuario")
        .agg(count_distinct("question_id").alias("total_questoes"), *gap_totals())
    )
    order = [*ratio_sort_keys("gap_seconds", "gaps"), *student_sort_keys()]
    ranked = number_rows(students, order, "rank_velocidade")
    return ranked.select("usuario", "total_questoes", *mean_gap(), "rank_velocidade")


def run_student_final_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by accuracy on retries and then by speed."""
    return student_final_rank(*read_quiz(spark, data_dir))


def run_student_accuracy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by their percentage of correct answers."""
    return student_accuracy_rank(*read_quiz(spark, data_dir))


def run_student_speed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by their mean time between attempts."""
    return student_speed_rank(read_table(spark, data_dir, "answers"))
