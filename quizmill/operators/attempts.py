"""Operators on a student's successive attempts at a question.

Attempts are ordered by the client-supplied attempt number, since timestamps may be unreliable.
Null attempt numbers sort last, and ties are broken by load order (``id``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from quizmill.functions.times import seconds_between
from quizmill.operators.grading import score_answers
from quizmill.plans.ordered import OrderedGroups, previous
from quizmill.schemas import ANSWER_KEY
from quizmill.sources.tables import read_table

RUN_KEY = ("usuario", "question_id")

_ATTEMPT_SORT_SENTINEL = 2**31


def attempt_order() -> list[Column]:
    """Return the sort keys for one student's answers to one question."""
    attempt_number = coalesce(
        col("nro_tentativa").cast("bigint"), lit(_ATTEMPT_SORT_SENTINEL)
    )
    return [attempt_number, col("id")]


def group_attempt_runs(answers: DataFrame) -> OrderedGroups:
    """Group ``answers`` into *runs*, one per student and question, in attempt order."""
    return OrderedGroups(answers, RUN_KEY, attempt_order())


def add_attempt_gaps(
    answers: DataFrame, runs: OrderedGroups | None = None
) -> DataFrame:
    """Add the previous attempt's timestamp (``tempo_inicio``) and the gap (``segundos_resposta``).

    The gap is null for the first row of a run or if either timestamp is null; it may be zero or
    negative. If ``answers`` is expensive to compute, pass the ``runs`` of its source table.
    """
    runs = runs or group_attempt_runs(answers)
    lagged = runs.scan(answers, tempo_inicio=previous(col("datahora")))
    gap = seconds_between(col("tempo_inicio"), col("datahora"))
    return lagged.select(
        *answers.columns, "tempo_inicio", gap.alias("segundos_resposta")
    )


def deduplicate_attempts(answers: DataFrame, runs: OrderedGroups) -> DataFrame:
    """Keep the first row per answer key, dropping rows with a null key column.

    The result stays partitioned for another scan of ``runs``.
    """
    valid_answers = answers.dropna(subset=ANSWER_KEY)
    lagged = runs.scan(valid_answers, number_before=previous(col("nro_tentativa")))
    return lagged.filter("number_before IS DISTINCT FROM nro_tentativa").drop(
        "number_before"
    )


def get_first_attempts(
    questions: DataFrame, answers: DataFrame, *question_cols: str, dated: bool = False
) -> DataFrame:
    """Return each student's first answer to each known question, scored by ``score_answers``.

    Models use first attempts because retries reflect elimination more than knowledge. Null students
    are excluded. Each row includes the answer's ``id`` and choice. If ``dated`` is set, ``datahora``
    is also included and rows where it is null are dropped.
    """
    attempt_number, answer_id = attempt_order()
    time_cols = ["datahora"] if dated else []
    first = F.min(
        struct(
            attempt_number.alias("number"),
            answer_id,
            "alternativa_escolhida",
            *time_cols
        )
    )
    runs = (
        answers.filter("usuario IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(first.alias("first"))
    )
    first_attempts = (
        runs.select(*RUN_KEY, "first.*").drop("number").dropna(subset=time_cols)
    )
    return score_answers(questions, first_attempts, *question_cols)


def run_attempt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every answer with the seconds since the student's previous attempt at that question."""
    answers = read_table(spark, data_dir, "answers")
    return add_attempt_gaps(answers.select("id", *ANSWER_KEY, "datahora"))
