"""Student ability and question difficulty on one scale: a Rasch model with normal priors.

A first attempt is correct with log-odds ``ability - difficulty``. The fit minimises the negative
log-likelihood plus half the sum of all squared parameters. There is a parameter per student and per
question, too many for one machine, so both sets are partitioned into blocks and updated with
alternating Newton steps. Internally, a question has an *easiness*, its negated difficulty, so that
the two updates are symmetric.
"""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, inline, log, transform

from quizmill.operators.attempts import RUN_KEY, get_first_attempts
from quizmill.plans.bipartite import Block, VertexSet, bipartite
from quizmill.sources.tables import read_quiz

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Beyond this step size, the quadratic approximation of the logistic loss is unreliable.
_MAX_STEP = 1.0
# The over-relaxation factor grows with each iteration and reaches 1.5 at this one. Cohorts that
# share few questions would otherwise take hundreds of iterations to converge to a common scale.
_OVERRELAXATION_HALF_SATURATION = 12

_NEWTON_STEP_COLUMNS = ("value", "slope", "curvature", "step")


def _initial_log_odds(attempts: Column, acertos: Column) -> Column:
    return log((acertos + 2) / (attempts - acertos + 2))


def _newton_step(block: Block, stretch: float) -> list[np.ndarray]:
    probs = 1 / (1 + np.exp(-np.repeat(block.value, block.degree) - block.neighbours))
    gradient = block.total - block.sum(probs) - block.value
    curvature = block.sum(probs * (1 - probs)) + 1
    step = np.clip(gradient / curvature * stretch, -_MAX_STEP, _MAX_STEP)
    return [block.value + step, gradient, curvature, step]


def _explode_steps(state: DataFrame) -> DataFrame:
    return state.select(inline(arrays_zip(*_NEWTON_STEP_COLUMNS)))


def _shift_values(state: DataFrame, offset: float) -> DataFrame:
    return state.withColumn("value", transform("value", lambda value: value + offset))


def _extract_estimates(vertices: VertexSet, state: DataFrame, key: str) -> DataFrame:
    return vertices.table(state).selectExpr(
        key, "degree attempts", "bigint(total) acertos", "value"
    )


def fit_rasch(
    attempts: DataFrame, tolerance: float = 0.005, max_iterations: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Fit ``(usuario, question_id, score)`` rows and return the ability and easiness estimates.

    The loss's Hessian is diagonally dominant by a margin of 1, so the largest absolute gradient
    bounds each parameter's distance from the optimum. The fit stops once it is below ``tolerance``.

    Raises:
        RuntimeError: If the fit has not converged after ``max_iterations``.
    """
    with bipartite(attempts, ["usuario"], ["question_id"], "score") as (
        students,
        questions,
    ):
        ability, easiness = students.start(_initial_log_odds), questions.start(
            _initial_log_odds
        )
        for iteration in range(max_iterations):
            step = partial(
                _newton_step,
                stretch=1 + iteration / (iteration + _OVERRELAXATION_HALF_SATURATION),
            )
            easiness = questions.update(
                easiness, students.send(ability), step, _NEWTON_STEP_COLUMNS
            )
            ability = students.update(
                ability, questions.send(easiness), step, _NEWTON_STEP_COLUMNS
            )
            # Student gradients were computed after the question update. This expression bounds the
            # question gradients that remain after that update.
            gradient_bound = "abs(slope - curvature * step) + curvature * step * step"
            max_gradient, offset = (
                _explode_steps(ability)
                .select("slope", "value")
                .union(_explode_steps(easiness).selectExpr(gradient_bound, "-value"))
                .agg(F.max(F.abs("slope")), avg("value"))
                .first()
            )
            if max_gradient is None or max_gradient < tolerance:
                abilities = _extract_estimates(students, ability, "usuario")
                return abilities, _extract_estimates(questions, easiness, "question_id")
            # Recentre explicitly: opposite shifts in ability and easiness change only the penalty,
            # so alternating steps converge very slowly in that direction.
            ability, easiness = _shift_values(ability, -offset), _shift_values(
                easiness, offset
            )
    raise RuntimeError(f"abilities did not converge in {max_iterations} iterations")


def estimate_ability_and_difficulty(
    questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return a row per student and per question; ``odds`` is exp(ability) or exp(difficulty)."""
    attempts = get_first_attempts(questions, answers).selectExpr(
        *RUN_KEY, "CAST(correct AS INT) score"
    )
    abilities, easinesses = fit_rasch(attempts)
    counts = ["attempts", "acertos"]
    students = abilities.selectExpr(
        "'student' kind", "usuario entity", *counts, "exp(value) odds"
    )
    items = easinesses.selectExpr(
        "'question'", "string(question_id)", *counts, "exp(-value)"
    )
    return students.union(items)


def run_ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ability and difficulty so that students given different questions are comparable."""
    return estimate_ability_and_difficulty(*read_quiz(spark, data_dir))
