"""Export all seven reports to CSV concurrently."""

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when, zeroifnull
from pyspark.sql.types import DecimalType

from quizmill.operators.attempts import add_attempt_gaps, group_attempt_runs
from quizmill.operators.grading import matches_answer_key
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.reports import questions as on_questions
from quizmill.reports import students as on_students
from quizmill.reports.measures import count_votes
from quizmill.schemas import ANSWER_KEY
from quizmill.sources.store import OutputFolder, StoredTable
from quizmill.sources.tables import read_quiz

# RFC 4180 quoting that preserves leading and trailing whitespace and all embedded line breaks.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and an empty string as "". Spark reads both back as null unless
# `nullValue` is a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex}


def save_csv(report: DataFrame, path: str) -> DataFrame:
    """Save a report as a CSV table, overwriting any previous export, and read it back.

    Each file has a header. Reading the files in filename order preserves the report's row order.
    """
    table = StoredTable(
        report.sparkSession,
        path,
        report.schema,
        file_format="csv",
        write_options=CSV_OPTIONS,
        read_options=_CSV_READ_OPTIONS,
    )
    return table.replace(report)


def _scored_gaps(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Score all answers and add attempt gaps; ``correct`` is null for unknown questions."""
    lookup_df = questions.select(
        "question_id", "alternativa_correta", lit(True).alias("known")
    )
    scored = lookup_join(answers, lookup_df, ["question_id"]).withColumn(
        "correct", when(col("known"), matches_answer_key())
    )
    gaps = add_attempt_gaps(scored, group_attempt_runs(answers))
    return gaps.select(*ANSWER_KEY, "correct", "segundos_resposta")


def export_reports(
    questions: DataFrame, answers: DataFrame, path: str
) -> dict[str, DataFrame]:
    """Save each report to a subdirectory of ``path`` and return the re-read reports by name.

    Vote counts and attempt gaps are computed once and shared by the reports that need them.
    """
    votes, gaps = run_concurrently(
        answers.sparkSession,
        lambda: materialize(count_votes(answers)),
        lambda: materialize(_scored_gaps(questions, answers)),
    )
    scored = gaps.filter("correct IS NOT NULL")
    builders: dict[str, Callable[[], DataFrame]] = {
        "vote_distribution": lambda: on_questions.vote_distribution_from_counts(
            questions, votes
        ),
        "question_accuracy": lambda: on_questions.question_accuracy_from_counts(
            questions, votes
        ),
        "question_participation": lambda: on_questions.question_participation(
            questions, gaps
        ),
        "question_response_time": lambda: on_questions.response_time_from_gaps(
            questions, gaps
        ),
        "student_final_rank": lambda: on_students.final_rank_from_gaps(scored),
        "student_accuracy_rank": lambda: on_students.accuracy_rank_from_scores(scored),
        "student_speed_rank": lambda: on_students.speed_rank_from_gaps(gaps),
    }

    def export(name: str) -> DataFrame:
        return save_csv(builders[name](), f"{path}/{name}")

    saved = run_concurrently(
        answers.sparkSession, *(partial(export, name) for name in builders)
    )
    return dict(zip(builders, saved))


def compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    """Return one row with a report's header and three control totals for reconciliation.

    The totals are the row count, the sum of the first decimal column, and the combined length of
    all question texts or student names.
    """
    value_col = next(
        c.name for c in report.schema if isinstance(c.dataType, DecimalType)
    )
    text_col = "question_text" if "question_text" in report.columns else "usuario"
    return report.agg(
        lit(name).alias("report"),
        lit(",".join(report.columns)).alias("header"),
        count("*").alias("row_count"),
        zeroifnull(F.sum(value_col)).cast("decimal(38,2)").alias("value_sum"),
        zeroifnull(F.sum(length(text_col))).alias("text_length"),
    )


def run_export_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the seven reports as CSV and return the control totals of the saved files."""
    saved = export_reports(
        *read_quiz(spark, data_dir), OutputFolder(spark, output_dir).path
    )
    totals = [compute_control_totals(name, report) for name, report in saved.items()]
    return reduce(DataFrame.unionByName, totals)
