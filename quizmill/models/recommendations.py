"""Popularity-based question recommendations, weighted by each student's subject activity.

The model assumes a student picks a *candidate pool*, then a question from it in proportion to its
popularity. There is one pool per subject, weighted by the student's activity in it, and a general
pool with a fixed weight. The best candidates are the top unanswered questions in each of a
student's pools, so only those are scored and the cost is linear in the size of the history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from quizmill.functions.times import timestamp_or_now
from quizmill.models.holdout import DEFAULT_CUTOFF
from quizmill.plans.joins import lookup_join
from quizmill.plans.numbering import explode_range, number_rows
from quizmill.plans.scratch import materialize
from quizmill.sources.tables import read_quiz

_CANDIDATE_POOL_KEY = ["is_general", "assunto"]
_GENERAL_POOL_WEIGHT = 20


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Assign each question a ``slot`` in its subject pool and another in the general pool.

    Slots are contiguous within a pool and ordered by descending popularity.
    """
    pool_entries = (
        history.groupBy("question_id", "assunto")
        .agg(count("*").alias("students"))
        .withColumn("is_general", explode(lit([True, False])))
        .withColumn("assunto", expr("IF(is_general, NULL, assunto)"))
    )
    ranked = number_rows(
        pool_entries, [*_CANDIDATE_POOL_KEY, -col("students"), "question_id"], "slot"
    )
    pool_stats = ranked.groupBy(*_CANDIDATE_POOL_KEY).agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("students").alias("picks"),
    )
    return lookup_join(ranked, pool_stats, _CANDIDATE_POOL_KEY).selectExpr(
        "question_id",
        "slot",
        "first_slot",
        "last_slot",
        "is_general",
        "students / picks AS share",
    )


def _generate_candidates(history: DataFrame, ranked: DataFrame, size: int) -> DataFrame:
    """Score enough top questions per student and pool to include ``size`` unanswered ones."""
    head_size = 3 * size
    student_pools = (
        history.join(ranked, "question_id")
        .groupBy("usuario", "first_slot", "last_slot", "is_general")
        .agg(
            count("*").alias("answered"),
            count_if(col("slot") < col("first_slot") + head_size).alias(
                "answered_near"
            ),
        )
        .selectExpr(
            "usuario",
            "first_slot",
            "last_slot",
            f"IF(is_general, {_GENERAL_POOL_WEIGHT}, answered) AS weight",
            f"{size} + IF(answered_near + {size} <= {head_size}, answered_near, answered) AS depth",
        )
    )
    end_slot = expr("least(first_slot + depth - 1, last_slot)")
    candidates = explode_range(student_pools, col("first_slot"), end_slot, "slot")
    return lookup_join(
        candidates, ranked.select("slot", "question_id", "share"), ["slot"]
    ).selectExpr("usuario", "question_id", "weight * share AS score")


def recommend_questions(
    questions: DataFrame,
    answers: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Return each student's top ``size`` questions that only others answered before ``cutoff``."""
    interactions = answers.filter(col("datahora") < timestamp_or_now(cutoff)).select(
        "usuario", "question_id"
    )
    subjects = questions.select("question_id", "assunto")
    history = materialize(
        lookup_join(
            interactions.dropna().distinct(), subjects, ["question_id"], "inner"
        )
    )
    unanswered = (
        _generate_candidates(history, materialize(_rank_by_popularity(history)), size)
        .groupBy("usuario", "question_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["usuario", "question_id"], "left_anti")
    )
    rank_window = Window.partitionBy("usuario").orderBy(desc("score"), "question_id")
    rank = row_number().over(rank_window).alias("place")
    return unanswered.select("usuario", rank, "question_id").filter(
        col("place") <= size
    )


def run_recommend_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Recommend unanswered questions to each student from the answer history before a cutoff."""
    return recommend_questions(*read_quiz(spark, data_dir), cutoff, size)
