"""Predict dropout (churn) risk for active students."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from quizmill.functions.logistic import smoothed_log_odds
from quizmill.models.classifier import classify
from quizmill.models.holdout import DEFAULT_CUTOFF
from quizmill.operators.grading import matches_answer_key
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.sources.tables import read_quiz

HORIZON_DAYS = 28

# Training snapshots are taken this many days before the cutoff. Each lead is at least the horizon,
# so every training label was known at the cutoff.
_TRAINING_LEAD_DAYS = [HORIZON_DAYS, HORIZON_DAYS + 14, HORIZON_DAYS + 28]


def _daily_activity(
    questions: DataFrame, answers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count total and correct answers per student and ``day``, where day 0 starts at the cutoff."""
    time_of_day = lit(cutoff - datetime.combine(cutoff.date(), time.min))
    day = datediff((col("datahora") - time_of_day).cast("date"), lit(cutoff.date()))
    answer_keys = questions.select("question_id", "alternativa_correta")
    return (
        lookup_join(
            answers.dropna(subset=["usuario", "datahora"]), answer_keys, ["question_id"]
        )
        .groupBy("usuario", day.alias("day"))
        .agg(
            count("*").alias("answers"), count_if(matches_answer_key()).alias("acertos")
        )
    )


def _build_features_and_labels(activity: DataFrame) -> DataFrame:
    """Build activity features and a dropout label per ``lead`` and student active at that time."""
    days_ago = -(col("day") + col("lead"))
    is_past = days_ago > 0
    is_recent = days_ago.between(1, HORIZON_DAYS)
    return (
        activity.withColumn("lead", explode(lit([0, *_TRAINING_LEAD_DAYS])))
        .groupBy("usuario", "lead")
        .agg(
            F.sum(when(is_recent, col("answers"))).alias("recent_answers"),
            count_if(is_recent).alias("recent_days"),
            F.sum(when(is_past, col("answers"))).alias("past_answers"),
            F.sum(when(is_past, col("acertos"))).alias("past_acertos"),
            count_if(is_past).alias("past_days"),
            F.min(when(is_past, days_ago)).alias("idle_days"),
            (count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("dropped_out"),
        )
        .filter("recent_days > 0")
    )


def predict_student_dropout(
    questions: DataFrame, answers: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict dropout for each student active in the 28 days before ``cutoff``.

    ``risk`` is the probability of no activity in the next 28 days. ``dropped_out`` is the actual
    outcome, included for evaluation and never seen in training.
    """
    snapshots = materialize(
        _build_features_and_labels(_daily_activity(questions, answers, cutoff))
    )
    features = [
        col("idle_days"),
        *map(log1p, ["recent_answers", "recent_days", "past_answers", "past_days"]),
        smoothed_log_odds("past_acertos", "past_answers"),
    ]
    labelled = snapshots.withColumn("label", col("dropped_out").cast("int"))
    return (
        classify(labelled, col("lead") > 0, features, classes=2)
        .filter("lead = 0")
        .selectExpr("usuario", "recent_answers", "dropped_out", "chances[1] AS risk")
    )


def run_predict_student_dropout(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate each active student's risk of not answering in the four weeks after a cutoff."""
    return predict_student_dropout(*read_quiz(spark, data_dir), cutoff)
