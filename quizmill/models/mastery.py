"""Bayesian knowledge tracing: the probability that a student has mastered a subject.

Each answer updates the probability, so answers must be processed in order. An update multiplies the
state vector (*mastered*, *not mastered*) by a 2x2 matrix. Matrix multiplication is associative, so
a long history is reduced to one product per block, and the block products are then combined.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, size, sort_array, struct

from quizmill.operators.attempts import get_first_attempts
from quizmill.plans.joins import lookup_join
from quizmill.plans.ordered import OrderedGroups, count_before
from quizmill.sources.store import OutputFolder, StoredTable
from quizmill.sources.tables import read_quiz

BLOCK_SIZE = 4096

# A matrix (a, b, c, d) maps the state vector (mastered, unmastered) to (a * mastered +
# b * unmastered, c * mastered + d * unmastered). Products are rescaled to prevent underflow.
_MATRIX_PRODUCT_SQL = """
    aggregate(
        steps,
        named_struct('a', 1D, 'b', 0D, 'c', 0D, 'd', 1D),
        (m, step) -> named_struct(
            'a', (step.a * m.a + step.b * m.c) / (m.a + m.b + m.c + m.d),
            'b', (step.a * m.b + step.b * m.d) / (m.a + m.b + m.c + m.d),
            'c', (step.c * m.a + step.d * m.c) / (m.a + m.b + m.c + m.d),
            'd', (step.c * m.b + step.d * m.d) / (m.a + m.b + m.c + m.d)
        )
    )
"""
_STEP_MATRICES_SQL = """
    transform(outcomes, correct -> named_struct(
        'a', (1 - forget) * IF(correct, 1 - slip, slip),
        'b', learn * IF(correct, guess, 1 - guess),
        'c', forget * IF(correct, 1 - slip, slip),
        'd', (1 - learn) * IF(correct, guess, 1 - guess)
    ))
"""
_MASTERY_SQL = "(m.a * prior + m.b * (1 - prior)) / ((m.a + m.c) * prior + (m.b + m.d) * (1 - prior))"


@dataclass(frozen=True)
class MasteryRates:
    """Parameters of the knowledge-tracing model.

    Attributes:
        prior: Probability of mastery before the first answer.
        learn: Probability of moving from not mastered to mastered after an answer.
        forget: Probability of moving from mastered to not mastered after an answer.
        guess: Probability of a correct answer without mastery.
        slip: Probability of an incorrect answer despite mastery.
    """

    prior: float = 0.3
    learn: float = 0.1
    forget: float = 0.02
    guess: float = 0.25
    slip: float = 0.1


DEFAULT_RATES = MasteryRates()
RATE_NAMES = tuple(asdict(DEFAULT_RATES))


def rates_table(folder: OutputFolder) -> StoredTable:
    """Return the table that stores the fitted rates, one row per subject."""
    rate_columns = ", ".join(f"{name} double" for name in RATE_NAMES)
    return folder.table("mastery_rates", f"assunto string, {rate_columns}")


def build_outcome_blocks(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Collect first-attempt ``outcomes`` in time order per student, subject and ``block``.

    Attempts without a timestamp are dropped. A block covers at most ``BLOCK_SIZE`` of a student's
    attempts, and most students have only one block.
    """
    attempts = get_first_attempts(questions, answers, "assunto", dated=True).dropna(
        subset="assunto"
    )
    timelines = OrderedGroups(answers, ["usuario"], ["datahora", "id"])
    sorted_attempts = sort_array(collect_list(struct("position", "correct")))
    return (
        timelines.scan(attempts, position=count_before(lit(True)))
        .groupBy("usuario", "assunto", expr(f"position DIV {BLOCK_SIZE} AS block"))
        .agg(sorted_attempts["correct"].alias("outcomes"))
    )


def _merge_blocks(blocks: DataFrame, parent_expr: str) -> DataFrame:
    """Group each sequence's blocks by ``parent_expr`` and multiply their matrices in order."""
    sorted_blocks = sort_array(collect_list(struct("block", "m")))
    return (
        blocks.withColumn("parent", expr(parent_expr))
        .groupBy("usuario", "assunto", "prior", "parent")
        .agg(F.sum("attempts").alias("attempts"), sorted_blocks["m"].alias("steps"))
        .withColumns({"block": col("parent"), "m": expr(_MATRIX_PRODUCT_SQL)})
    )


def estimate_subject_mastery(
    questions: DataFrame,
    answers: DataFrame,
    rates: MasteryRates = DEFAULT_RATES,
    fitted: DataFrame | None = None,
) -> DataFrame:
    """Estimate the ``mastery`` probability per student and subject after the latest first attempt.

    Each subject uses its row in ``fitted`` (from ``fit_mastery_model``), falling back to ``rates``.
    """
    outcomes = build_outcome_blocks(questions, answers)
    if fitted is None:
        with_rates = outcomes.withColumns(
            {name: lit(rate) for name, rate in asdict(rates).items()}
        )
    else:
        subject_rates = fitted.select("assunto", *RATE_NAMES)
        with_rates = lookup_join(outcomes, subject_rates, ["assunto"]).fillna(
            asdict(rates)
        )
    blocks = with_rates.withColumn("steps", expr(_STEP_MATRICES_SQL)).withColumns(
        {"m": expr(_MATRIX_PRODUCT_SQL), "attempts": size("outcomes")}
    )
    sequence_products = _merge_blocks(
        _merge_blocks(blocks, f"block DIV {BLOCK_SIZE}"), "0"
    )
    return sequence_products.selectExpr(
        "usuario", "assunto", "attempts", f"{_MASTERY_SQL} AS mastery"
    )


def run_subject_mastery(
    spark: SparkSession, data_dir: str, *, rates_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that each student has mastered each subject.

    ``rates_dir`` is the output folder of a fit; without it all subjects use the default rates.
    """
    fitted = (
        None
        if rates_dir is None
        else rates_table(OutputFolder(spark, rates_dir)).read()
    )
    return estimate_subject_mastery(*read_quiz(spark, data_dir), fitted=fitted)
