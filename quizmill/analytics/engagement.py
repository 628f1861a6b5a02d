"""Study sessions and cohort retention. Client timestamps are not corrected for clock skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    make_dt_interval,
    when,
)

from quizmill.functions.ratios import percent
from quizmill.functions.times import start_of_week
from quizmill.operators.grading import matches_answer_key
from quizmill.plans.joins import lookup_join
from quizmill.plans.ordered import OrderedGroups, last_non_null, previous
from quizmill.sources.tables import read_quiz, read_table


def study_sessions(
    questions: DataFrame, answers: DataFrame, pause_minutes: int = 30
) -> DataFrame:
    """Return one row per study session. A gap longer than ``pause_minutes`` starts a new session.

    Unlike ``session_window``, this avoids shuffling all of a shared account's answers to one task.
    """
    valid_answers = answers.dropna(subset=["usuario", "datahora"])
    timelines = OrderedGroups(answers, ["usuario"], ["datahora", "id"])
    answer_keys = questions.select("question_id", "alternativa_correta")
    scored = lookup_join(valid_answers, answer_keys, ["question_id"]).withColumn(
        "correct", matches_answer_key()
    )

    event_time = col("datahora")
    is_same_session = event_time - col("time_before") <= make_dt_interval(
        mins=lit(pause_minutes)
    )
    session_start = when(is_same_session, None).otherwise(event_time)
    with_previous_time = timelines.scan(scored, time_before=previous(event_time))
    return (
        timelines.scan(with_previous_time, earlier_start=last_non_null(session_start))
        .groupBy("usuario", coalesce(session_start, "earlier_start").alias("started"))
        .agg(
            F.max(event_time).alias("ended"),
            count("*").alias("total_respostas"),
            count_distinct("question_id").alias("total_questoes"),
            count_if("correct").alias("acertos"),
        )
    )


def weekly_retention(answers: DataFrame) -> DataFrame:
    """Compute each cohort's retention ``week_no`` weeks after its first active week."""
    active_weeks = (
        answers.dropna(subset=["usuario", "datahora"])
        .select("usuario", start_of_week(col("datahora")).alias("week"))
        .distinct()
    )
    # Both windows hold one row per calendar week, regardless of the number of answers or students.
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("usuario"))
        )
        .withColumn("week_no", expr("CAST(datediff(week, cohort_week) DIV 7 AS INT)"))
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retained_percent", percent("active", "cohort_size"))
    )


def run_study_sessions(
    spark: SparkSession, data_dir: str, *, pause_minutes: int = 30
) -> DataFrame:
    """Split each student's answers into study sessions and summarise them."""
    return study_sessions(*read_quiz(spark, data_dir), pause_minutes)


def run_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new students."""
    return weekly_retention(read_table(spark, data_dir, "answers"))
