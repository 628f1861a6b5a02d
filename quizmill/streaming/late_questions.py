"""Streaming job that grades answers to late-arriving questions."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators.grading import is_graded_correct
from quizmill.operators.staging import decode_answers, decode_questions, filter_loadable
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import first_per_key, lookup_join
from quizmill.schemas import QUESTION
from quizmill.sources.tables import read_table
from quizmill.streaming.history import IndexedHistoryTable
from quizmill.streaming.job import StreamJob


class LateQuestionGrader(StreamJob):
    """Buffer staged answers to unknown questions and grade them once the question is staged.

    Grading uses the question version with the lowest ``seq``. If an earlier version arrives out of
    order, the answers are regraded. Answers are buffered in a table and never expire.
    """

    name = "late_grades"

    def __init__(self, questions: DataFrame, output_dir: str | None = None):
        super().__init__(questions.sparkSession, output_dir)
        self._known = questions.select("question_id")
        answer_schema = "seq bigint, question_id bigint, alternativa_escolhida string"
        question_schema = (
            "question_id bigint, question_seq bigint, alternativa_correta string"
        )
        self._answers = IndexedHistoryTable(
            self.output, "early_answers", answer_schema, QUESTION.key
        )
        self._arrivals = IndexedHistoryTable(
            self.output, "late_questions", question_schema, QUESTION.key
        )
        self._grades = self.output.table(
            self.name,
            "seq bigint, question_seq bigint, is_correct boolean",
            key=["seq"],
        )

    def _unknown(self, decoded: DataFrame) -> DataFrame:
        return lookup_join(
            filter_loadable(decoded), self._known, QUESTION.key, "left_anti"
        )

    def store(self, batch: DataFrame, load_id: str) -> None:
        versions = self._unknown(decode_questions(batch)).withColumnRenamed(
            "seq", "question_seq"
        )
        new_answers, new_versions = run_concurrently(
            self.spark,
            lambda: self._answers.append(self._unknown(decode_answers(batch)), load_id),
            lambda: self._arrivals.append(_get_earliest_versions(versions), load_id),
        )

        affected_keys = new_answers.select(*QUESTION.key).union(
            new_versions.select(*QUESTION.key)
        )
        earliest = _get_earliest_versions(self._arrivals.touched_by(affected_keys))
        changed = earliest.join(
            new_versions.select("question_seq"), "question_seq", "left_semi"
        )
        to_regrade = self._answers.touched_by(changed, without=load_id)
        graded = lookup_join(
            new_answers.unionByName(to_regrade), earliest, QUESTION.key, "inner"
        )
        self._grades.append(
            graded.withColumn("is_correct", is_graded_correct()), load_id
        )

    def result(self) -> DataFrame:
        answers = self._answers.table.read().join(self._grades.read(), "seq", "left")
        status = "IF(question_seq IS NULL, 'waiting', 'graded') AS status"
        return answers.selectExpr(
            "seq", "question_id", status, "question_seq", "is_correct"
        )


def _get_earliest_versions(versions: DataFrame) -> DataFrame:
    correct_options = versions.select(
        "question_id", "question_seq", "alternativa_correta"
    )
    return first_per_key(correct_options, QUESTION.key, ["question_seq"])


def run_stream_grade_late_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False
) -> DataFrame:
    """Grade answers to questions missing from the warehouse as soon as the question is staged."""
    job = LateQuestionGrader(read_table(spark, data_dir, "questions"), output_dir)
    return job.follow(data_dir, "staged_records", continuous=continuous)
