"""The four question reports. Retries and duplicate loads of an answer are all counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from quizmill.functions.ratios import percent
from quizmill.operators.attempts import add_attempt_gaps
from quizmill.operators.grading import score_answers
from quizmill.plans.joins import lookup_join
from quizmill.reports.measures import accuracy, count_votes, gap_totals, mean_gap
from quizmill.sources.tables import read_quiz

_DESCRIPTION_COLUMNS = ("question_id", "question_text", "dificuldade", "assunto")


def vote_distribution(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the vote count and percentage of each submitted choice for each known question."""
    return vote_distribution_from_counts(questions, count_votes(answers))


def vote_distribution_from_counts(questions: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute :func:`vote_distribution` from the output of ``count_votes``."""
    # Apply the same filter to both uses of `votes` so that Spark computes the counts only once.
    votes = votes.filter("question_id IS NOT NULL")
    # Choices are free text, so one question can have too many for a single window partition.
    totals = votes.groupBy("question_id").agg(
        F.sum("total_votos").alias("question_votes")
    )
    known_totals = totals.join(
        questions.select("question_id", "question_text"), "question_id"
    )
    return (
        lookup_join(votes, known_totals, ["question_id"], "inner")
        .select(
            "question_id",
            "question_text",
            "alternativa_escolhida",
            "total_votos",
            percent("total_votos", "question_votes").alias("percentual_votos"),
        )
        .orderBy("question_id", desc("total_votos"), "alternativa_escolhida")
    )


def question_accuracy(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the percentage of correct answers for each answered question, highest first."""
    return question_accuracy_from_counts(questions, count_votes(answers))


def question_accuracy_from_counts(questions: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute :func:`question_accuracy` from one ``count_votes`` output or a union of several."""
    totals = (
        score_answers(questions, votes)
        .groupBy("question_id")
        .agg(
            F.sum("total_votos").alias("total_respostas"),
            F.sum(when(col("correct"), col("total_votos")).otherwise(0)).alias(
                "acertos"
            ),
        )
    )
    return (
        questions.join(totals, "question_id")
        .select(*_DESCRIPTION_COLUMNS, "total_respostas", "acertos", accuracy())
        .orderBy(desc("taxa_acerto"), "question_id")
    )


def question_participation(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return answer and student counts and participation rate per question, least answered first.

    Unanswered questions are included. Students who answered only unknown questions still count
    towards the denominator, and the rate is null if there are no students.
    """
    totals = answers.groupBy("question_id").agg(
        count("*").alias("total_respostas"),
        count_distinct("usuario").alias("usuarios_responderam"),
    )
    return (
        questions.join(totals, "question_id", "left")
        .fillna(0, ["total_respostas", "usuarios_responderam"])
        .withColumn("all_students", answers.agg(count_distinct("usuario")).scalar())
        .select(
            *_DESCRIPTION_COLUMNS,
            "total_respostas",
            "usuarios_responderam",
            percent("usuarios_responderam", "all_students").alias(
                "percentual_participacao"
            ),
        )
        .orderBy("total_respostas", "question_id")
    )


def question_response_time(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the mean time between attempts for each known question with retries, fastest first."""
    return response_time_from_gaps(questions, add_attempt_gaps(answers))


def response_time_from_gaps(questions: DataFrame, gaps: DataFrame) -> DataFrame:
    """Compute :func:`question_response_time` from the output of ``add_attempt_gaps``."""
    totals = (
        gaps.filter("segundos_resposta IS NOT NULL")
        .groupBy("question_id")
        .agg(*gap_totals())
    )
    return (
        questions.join(totals, "question_id")
        .select("question_id", "question_text", "dificuldade", *mean_gap())
        .orderBy("tempo_medio_segundos", "question_id")
    )


def run_vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of votes across each question's options."""
    return vote_distribution(*read_quiz(spark, data_dir))


def run_question_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each question is answered correctly."""
    return question_accuracy(*read_quiz(spark, data_dir))


def run_question_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many students have attempted each question."""
    return question_participation(*read_quiz(spark, data_dir))


def run_question_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long students take between attempts at each question."""
    return question_response_time(*read_quiz(spark, data_dir))
