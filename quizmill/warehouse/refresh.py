"""Incremental refresh of the accuracy report without rescanning historical answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from quizmill.operators.staging import decode_answers, decode_questions, filter_loadable
from quizmill.plans.concurrent import run_concurrently
from quizmill.reports.measures import count_votes
from quizmill.reports.questions import question_accuracy_from_counts
from quizmill.schemas import QUESTION
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_quiz, read_table
from quizmill.warehouse.drain import filter_new_records
from quizmill.warehouse.tables import merge_questions


class AccuracyTotals:
    """Persisted vote counts used to rebuild the accuracy report after each load.

    Votes are aggregated by choice rather than by correctness and include unknown questions, so
    historical answers are regraded when an answer key changes or their question arrives late.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._folder = OutputFolder(spark, path)
        vote_ddl = "question_id bigint, alternativa_escolhida string"
        self._totals = self._folder.table(
            "vote_totals", f"{vote_ddl}, total_votos bigint"
        )
        self._counted = self._folder.table("counted_records", f"seq bigint, {vote_ddl}")
        self._edits = self._folder.table(
            "question_edits",
            StructType([StructField("seq", LongType()), *QUESTION.schema]),
        )

    def build(self, answers: DataFrame) -> None:
        """Initialize the vote totals from ``answers`` if the table does not exist."""
        self._totals.create(count_votes(answers))

    def refresh(self, questions: DataFrame, staged: DataFrame) -> DataFrame:
        """Add unprocessed staged answers to the totals, then save and return the report.

        The edits from all loads so far are applied to ``questions``. ``added`` is the number of
        answers contributed by this load. Idempotent: rerunning a load returns the same report.
        """
        row_count, fingerprint = staged.agg(
            count("*"), F.hex(bit_xor(xxhash64("seq")))
        ).first()
        load_id = f"{row_count}_{fingerprint}"
        new_votes, _ = run_concurrently(
            staged.sparkSession,
            lambda: self._count_answers(staged, load_id),
            lambda: self._edits.append(
                filter_loadable(decode_questions(staged)), load_id
            ),
        )
        current_questions = merge_questions(questions, self._edits.read())
        accuracy = question_accuracy_from_counts(
            current_questions, self._totals.read()
        ).drop("question_text")
        added_counts = new_votes.groupBy("question_id").agg(
            F.sum("total_votos").alias("added")
        )
        report = accuracy.join(added_counts, "question_id", "left").fillna(0, ["added"])
        return self._folder.save("accuracy_report", report)

    def _count_answers(self, staged: DataFrame, load_id: str) -> DataFrame:
        new_answers = filter_new_records(
            self._counted, filter_loadable(decode_answers(staged)), staged
        )
        return self._totals.append(
            count_votes(self._counted.append(new_answers, load_id)), load_id
        )


def run_refresh_question_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored accuracy report from staged records; only the first run scans answers."""
    questions, answers = read_quiz(spark, data_dir)
    totals = AccuracyTotals(spark, output_dir)
    totals.build(answers)
    return totals.refresh(questions, read_table(spark, data_dir, "staged_records"))
