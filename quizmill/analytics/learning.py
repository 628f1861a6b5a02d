"""Learning curves, choice transitions and question discrimination."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    lag,
    stddev_pop,
    try_divide,
    when,
)

from quizmill.functions.ratios import percent
from quizmill.operators.attempts import (
    RUN_KEY,
    group_attempt_runs,
    deduplicate_attempts,
    get_first_attempts,
)
from quizmill.operators.grading import score_answers
from quizmill.plans.joins import lookup_join
from quizmill.plans.numbering import explode_range
from quizmill.plans.ordered import count_before, previous
from quizmill.plans.scratch import materialize
from quizmill.schemas import OPTIONS
from quizmill.sources.tables import read_quiz

_NEGLIGIBLE_CORRELATION = 1e-9


def _count_attempt_sequences_by_length(
    questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Count all runs (``ended``) and solved runs (``ended_solved``) by difficulty and length."""
    runs = group_attempt_runs(answers)
    attempts = deduplicate_attempts(
        score_answers(questions, answers, "dificuldade"), runs
    )
    return (
        runs.scan(attempts, earlier_successes=count_before(col("correct")))
        .filter("earlier_successes = 0")
        .groupBy(*RUN_KEY, "dificuldade")
        .agg(count("*").alias("length"), F.max("correct").alias("is_solved"))
        .groupBy("dificuldade", "length")
        .agg(count("*").alias("ended"), count_if("is_solved").alias("ended_solved"))
    )


def attempt_learning_curve(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count the runs that reach, are solved at or are abandoned at each attempt, by difficulty.

    A run is one student's distinct attempts at one question, up to the first correct one.
    ``solved_percent`` is cumulative across attempts.
    """
    difficulty_window = Window.partitionBy("dificuldade")
    length_window = difficulty_window.orderBy("length")
    total_runs = F.sum("ended").over(difficulty_window)
    length_stats = _count_attempt_sequences_by_length(questions, answers).withColumns(
        {
            "all_runs": total_runs,
            "reached": total_runs - F.sum("ended").over(length_window) + col("ended"),
            "solved_earlier": F.sum("ended_solved").over(length_window)
            - col("ended_solved"),
            "first_try": lag("length", default=0).over(length_window) + 1,
        }
    )
    # No run ends between two observed lengths, so backfill those attempts from the next length.
    attempt_stats = explode_range(
        length_stats, col("first_try"), col("length"), "try_no"
    ).withColumns(
        {
            "solved": expr("IF(try_no = length, ended_solved, 0)"),
            "gave_up": expr("IF(try_no = length, ended - ended_solved, 0)"),
        }
    )
    return attempt_stats.select(
        "dificuldade",
        col("try_no").cast("int"),
        "reached",
        "solved",
        "gave_up",
        percent(expr("solved_earlier + solved"), "all_runs").alias("solved_percent"),
    )


def choice_transitions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count transitions between students' consecutive choices for each known question.

    Any value outside the four options is mapped to ``other``.
    """
    runs = group_attempt_runs(answers)
    raw_choice = col("alternativa_escolhida")
    normalised_choice = when(raw_choice.isin(*OPTIONS), raw_choice).otherwise("other")
    choices = answers.withColumn("to_choice", normalised_choice)
    transitions = (
        runs.scan(
            deduplicate_attempts(choices, runs), from_choice=previous(col("to_choice"))
        )
        .filter("from_choice IS NOT NULL")
        .groupBy("question_id", "from_choice", "to_choice")
        .agg(count("*").alias("moves"))
        .join(questions, "question_id", "left_semi")
    )
    total_outgoing = F.sum("moves").over(
        Window.partitionBy("question_id", "from_choice")
    )
    return transitions.withColumn("move_percent", percent("moves", total_outgoing))


def question_discrimination(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each question's item-rest correlation from first attempts.

    ``discrimination`` correlates the score on the question with the student's mean score on their
    other questions. Values near or below 0 suggest an ambiguous question or a wrong answer key. It
    is null if either variable is constant. Students with only one question are excluded.
    """
    scores = materialize(
        get_first_attempts(questions, answers).selectExpr(
            *RUN_KEY, "CAST(correct AS DOUBLE) AS score"
        )
    )
    student_totals = scores.groupBy("usuario").agg(
        count("*").alias("answered"), F.sum("score").alias("total_score")
    )
    stddev_product = stddev_pop("score") * stddev_pop("rest_score")
    question_stats = (
        lookup_join(scores, student_totals.filter("answered > 1"), ["usuario"], "inner")
        .withColumn("rest_score", expr("(total_score - score) / (answered - 1)"))
        .groupBy("question_id")
        .agg(
            count("*").alias("students"),
            avg("score").alias("facility"),
            try_divide(covar_pop("score", "rest_score"), stddev_product).alias(
                "correlation"
            ),
            expr(
                "min(score) = max(score) OR min(rest_score) = max(rest_score) AS is_constant"
            ),
        )
    )
    discrimination = (
        when(col("is_constant"), None)
        .when(F.abs("correlation") < _NEGLIGIBLE_CORRELATION, 0.0)
        .otherwise(col("correlation"))
        .alias("discrimination")
    )
    return question_stats.select("question_id", "students", "facility", discrimination)


def run_attempt_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many attempts students need, and how many give up, at each difficulty."""
    return attempt_learning_curve(*read_quiz(spark, data_dir))


def run_choice_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which option students try next after each choice."""
    return choice_transitions(*read_quiz(spark, data_dir))


def run_question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each question discriminates between strong and weak students."""
    return question_discrimination(*read_quiz(spark, data_dir))
