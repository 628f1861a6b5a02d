"""Predict the probability that a student answers a question correctly on the first attempt."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quizmill.functions.logistic import clamp, sigmoid
from quizmill.functions.times import timestamp_or_now
from quizmill.models.holdout import DEFAULT_CUTOFF
from quizmill.operators.attempts import RUN_KEY, get_first_attempts
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.sources.tables import read_quiz

_EFFECT_COLUMNS = ("dificuldade", "question_id", "usuario")
_MAX_EFFECT = 3.0


def predict_first_attempt(
    questions: DataFrame, answers: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score first attempts at or after ``cutoff`` with a model trained on the earlier ones.

    The log-odds of success are the sum of difficulty label, question and student effects. Each is
    fitted with one regularised Newton step on the residuals of the preceding effects. An unseen
    question thus falls back to its difficulty label, and an unseen student is treated as average.
    """
    attempts = materialize(
        get_first_attempts(questions, answers, "dificuldade", dated=True)
        .withColumn("is_past", col("datahora") < timestamp_or_now(cutoff))
        .select("id", *_EFFECT_COLUMNS, "correct", "is_past")
    ).withColumn("log_odds", lit(0.0))

    prob = sigmoid(col("log_odds"))
    newton_step = F.sum(col("correct").cast("double") - prob) / (
        F.sum(prob * (1 - prob)) + 1
    )
    effect = clamp(newton_step, _MAX_EFFECT).alias("effect")
    for key in _EFFECT_COLUMNS:
        effects = attempts.filter("is_past").groupBy(key).agg(effect)
        attempts = (
            lookup_join(attempts, materialize(effects), [key])
            .withColumn("log_odds", expr("log_odds + coalesce(effect, 0)"))
            .drop("effect")
        )
    return attempts.filter("NOT is_past").select(
        "id", *RUN_KEY, col("correct").alias("is_correct"), prob.alias("probability")
    )


def run_predict_first_attempt(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which first attempts after a cutoff are correct, alongside the actual outcomes."""
    return predict_first_attempt(*read_quiz(spark, data_dir), cutoff)
