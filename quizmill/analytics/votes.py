"""Most-voted options and vote validity per question."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    when,
)

from quizmill.functions.ratios import percent
from quizmill.operators.grading import score_answers
from quizmill.plans.joins import lookup_join
from quizmill.reports.measures import count_votes
from quizmill.schemas import OPTIONS
from quizmill.sources.tables import read_quiz


def most_voted_options(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each known question's top choices, their ``margin`` and whether they are correct.

    All choices tied for first are returned, with a margin of 0. Null choices are ignored.
    """
    votes = count_votes(answers.filter("alternativa_escolhida IS NOT NULL"))
    # A question can have any number of free-text choices but only a few distinct vote counts.
    vote_histogram = votes.groupBy("question_id", "total_votos").agg(
        count("*").alias("choices")
    )
    rank_window = Window.partitionBy("question_id").orderBy(desc("total_votos"))
    margin = col("total_votos") - lead("total_votos", default=0).over(rank_window)
    top_counts = vote_histogram.select(
        "question_id",
        "total_votos",
        when(col("choices") > 1, 0).otherwise(margin).alias("margin"),
        row_number().over(rank_window).alias("level"),
    ).filter("level = 1")
    top_choices = lookup_join(
        votes, top_counts, ["question_id", "total_votos"], "inner"
    )
    return score_answers(questions, top_choices).selectExpr(
        "question_id",
        "alternativa_escolhida",
        "total_votos",
        "margin",
        "correct AS is_key",
    )


def valid_vote_shares(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count each question's valid, blank and spoiled votes, sorted by ascending valid votes.

    A vote is valid if it exactly matches one of the four options, and blank if it is null or empty.
    """
    choice = coalesce("alternativa_escolhida", lit(""))
    conditions: dict[str, Column] = {
        "valid_votes": choice.isin(*OPTIONS),
        "blank_votes": choice == "",
        "spoiled_votes": ~choice.isin("", *OPTIONS),
    }
    counts = answers.groupBy("question_id").agg(
        count("*").alias("votes"),
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return (
        questions.join(counts, "question_id", "left")
        .fillna(0, list(conditions))
        .select(
            "question_id",
            *conditions,
            percent("valid_votes", "votes").alias("valid_percent")
        )
        .orderBy("valid_votes", "question_id")
    )


def run_most_voted_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each question's most-voted option and whether it matches the answer key."""
    return most_voted_options(*read_quiz(spark, data_dir))


def run_valid_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions with the fewest valid votes."""
    return valid_vote_shares(*read_quiz(spark, data_dir))
