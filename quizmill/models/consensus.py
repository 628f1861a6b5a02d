"""Infer an answer key from student consensus to detect questions whose stored key is wrong."""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quizmill.operators.attempts import get_first_attempts
from quizmill.operators.grading import score_answers
from quizmill.plans.bipartite import Block, bipartite
from quizmill.schemas import OPTIONS
from quizmill.sources.tables import read_quiz

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPTION_KEY = ["question_id", "alternativa_escolhida"]


def _uniform_weight(_degree: Column, _total: Column) -> Column:
    return lit(1.0)


def _compute_support(options: Block) -> list[np.ndarray]:
    """Compute each option's share of the total voter weight for its question."""
    weight = options.sum(options.neighbours)
    return [weight / np.bincount(options.group, weight)[options.group]]


def _compute_reliability(students: Block) -> list[np.ndarray]:
    """Compute the mean support of the options that each student chose."""
    return [students.sum(students.neighbours) / students.degree]


def consensus_answer_key(
    questions: DataFrame, answers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each option's ``support`` among first attempts, weighted by voter reliability.

    All students start with equal weight. Each iteration sets a student's weight to the mean support
    of the options they chose, then recomputes support. The stored answer key is only used to
    populate the ``is_key`` column.
    """
    choices = get_first_attempts(questions, answers).select("usuario", *_OPTION_KEY)
    votes = choices.filter(col("alternativa_escolhida").isin(*OPTIONS))
    with bipartite(votes, ["usuario"], _OPTION_KEY) as (students, options):
        weights = students.start(_uniform_weight)
        support = options.update(
            options.start(_uniform_weight), students.send(weights), _compute_support
        )
        for _ in range(iterations - 1):
            weights = students.update(
                weights, options.send(support), _compute_reliability
            )
            support = options.update(support, students.send(weights), _compute_support)
        tally = options.table(support).selectExpr(
            *_OPTION_KEY, "degree AS votes", "value AS support"
        )
    return score_answers(questions, tally).withColumnRenamed("correct", "is_key")


def run_consensus_answer_key(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Infer each question's likely correct option from reliability-weighted student votes."""
    return consensus_answer_key(*read_quiz(spark, data_dir), iterations)
