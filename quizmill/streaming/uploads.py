"""Streaming deduplication of uploaded answers."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators.submission import ELEMENT_KEY, answer_outcomes_per_poll
from quizmill.operators.uploads import filter_accepted_elements, parse_uploads
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import first_per_key
from quizmill.plans.scratch import cached
from quizmill.schemas import ANSWER, ANSWER_KEY
from quizmill.streaming.history import IndexedHistoryTable
from quizmill.streaming.job import StreamJob


class AnswerDeduplication(StreamJob):
    """Record whether each uploaded answer is ``loaded``, ``held`` or ``already_exists``.

    Applies the same rule as ``stage_answers_per_poll``. Only the first element per key and poll can
    be staged, so only those are kept as state. An out-of-order request may precede one of them; the
    stored elements for its keys are then re-evaluated and their outcomes updated.
    """

    name = "answer_outcomes"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        element_schema = (
            "seq bigint, pos int, usuario string, question_id bigint, nro_tentativa int"
        )
        self._firsts = IndexedHistoryTable(
            self.output,
            "first_in_poll",
            f"{element_schema}, poll_no int, datahora string",
            ANSWER_KEY,
        )
        self._outcomes = self.output.table(
            self.name, f"{element_schema}, status string", key=ELEMENT_KEY
        )

    def store(self, batch: DataFrame, load_id: str) -> None:
        with cached(parse_uploads(batch, ANSWER)) as parsed:
            elements = filter_accepted_elements(parsed).select(*self._firsts.columns)
            first_per_poll = first_per_key(
                elements, [*ANSWER_KEY, "poll_no"], ELEMENT_KEY
            )
            matching_history = self._firsts.touched_by(elements, without=load_id)
            outcomes = answer_outcomes_per_poll(elements.unionByName(matching_history))
            run_concurrently(
                self.spark,
                lambda: self._firsts.append(first_per_poll, load_id),
                lambda: self._outcomes.append(outcomes, load_id),
            )

    def result(self) -> DataFrame:
        return self._outcomes.read()


def run_stream_dedup_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Reject uploaded answers that duplicate an earlier answer still pending in staging."""
    job = AnswerDeduplication(spark, output_dir)
    return job.follow(data_dir, "answer_posts", continuous=continuous)
