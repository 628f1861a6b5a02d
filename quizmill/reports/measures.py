"""Measures shared by several reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from quizmill.functions.ratios import percent, rounded_ratio, to_wide_decimal


def count_votes(answers: DataFrame) -> DataFrame:
    """Count answers per question and choice as ``total_votos``.

    Question reports use this pre-aggregation to join the counts instead of the raw answers.
    """
    grouped = answers.groupBy("question_id", "alternativa_escolhida")
    return grouped.agg(count("*").alias("total_votos"))


def answer_counts() -> list[Column]:
    """Return aggregates counting all (``total_respostas``) and correct (``acertos``) answers."""
    return [count("*").alias("total_respostas"), count_if("correct").alias("acertos")]


def accuracy() -> Column:
    """Return ``taxa_acerto``: ``acertos`` as a percentage of ``total_respostas``."""
    return percent("acertos", "total_respostas").alias("taxa_acerto")


def gap_totals() -> list[Column]:
    """Return aggregates for the count (``gaps``) and sum (``gap_seconds``) of attempt gaps."""
    return [
        count("segundos_resposta").alias("gaps"),
        F.sum(to_wide_decimal("segundos_resposta")).alias("gap_seconds"),
    ]


def mean_gap() -> list[Column]:
    """Return the mean gap from :func:`gap_totals` in seconds and minutes, each rounded once."""
    return [
        rounded_ratio("gap_seconds", "gaps").alias("tempo_medio_segundos"),
        rounded_ratio("gap_seconds", to_wide_decimal("gaps") * 60).alias(
            "tempo_medio_minutos"
        ),
    ]
