"""Streaming ingestion of staged records into the warehouse."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, percentile_approx

from quizmill.operators.staging import decode_answers, decode_questions, triage
from quizmill.plans.concurrent import run_concurrently
from quizmill.schemas import ANSWER, QUESTION, TABLE_SCHEMAS, RecordKind
from quizmill.sources.tables import LandingFolder, read_table
from quizmill.streaming.job import StreamJob
from quizmill.warehouse.tables import Warehouse


class DrainJob(StreamJob):
    """Append answers, then upsert questions in each micro-batch, quarantining invalid records.

    Args:
        spark: The Spark session.
        output_dir: The warehouse directory.
        kinds: The record kinds to load; all others are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        kinds: Collection[RecordKind] = (ANSWER, QUESTION),
    ):
        super().__init__(spark, output_dir)
        self._kinds = kinds
        self.name = "_".join(["drain", *sorted(kind.name for kind in kinds)])
        self.warehouse = Warehouse(spark, self.output.path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.warehouse.create_tables(self._kinds)
        return stream

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if ANSWER in self._kinds:
            # Ids only need to increase across batches, so skip sorting within a batch.
            append_answers = partial(self.warehouse.append_answers, order=())
            self._drain(decode_answers(batch_df), append_answers, f"a-{load_id}")
        if QUESTION in self._kinds:
            self._drain(
                decode_questions(batch_df),
                self.warehouse.upsert_questions,
                f"q-{load_id}",
            )

    def _drain(
        self, decoded_df: DataFrame, load_fn: Callable[..., None], load_id: str
    ) -> None:
        with triage(decoded_df) as (valid_df, invalid_df):
            run_concurrently(
                self.spark,
                lambda: load_fn(valid_df, load_id=load_id),
                lambda: self.warehouse.quarantine.append(invalid_df, load_id),
            )

    def result(self) -> DataFrame:
        """Count loaded answers, current questions and quarantined records per poll."""
        tables = {
            "answers_loaded": self.warehouse.answers,
            "questions_current": self.warehouse.questions,
            "held": self.warehouse.quarantine,
        }
        answers, questions, quarantine = (
            table.read().select("poll_no", lit(name).alias("source"))
            for name, table in tables.items()
        )
        count_exprs = (count_if(col("source") == name).alias(name) for name in tables)
        records = (
            answers.union(questions).union(quarantine).filter("poll_no IS NOT NULL")
        )
        return records.groupBy("poll_no").agg(*count_exprs)


class _InterruptedDrain(DrainJob):
    """Inject a failure after a batch is written but before Spark commits it to the checkpoint."""

    stopped_as_planned = False

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        super().store(batch_df, load_id)
        self.stopped_as_planned = True
        raise InterruptedError("planned stop of the restart drill")


def simulate_drain_restart(
    staged_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Load ``staged_df`` with a failure injected halfway, and return row counts per poll.

    The restart replays the last batch. The result matches that of an uninterrupted
    :class:`DrainJob` only if recovery works on the storage backing ``output_dir``. If the
    simulation itself is interrupted, it can be rerun on the same directory.
    """
    spark = staged_df.sparkSession
    failing_job = _InterruptedDrain(spark, output_dir)
    landing = LandingFolder(
        spark, f"{failing_job.output.path}/landing", "staged_records"
    )
    median_seq = staged_df.agg(percentile_approx("seq", 0.5)).first()[0] or 0

    landing.land_missing(staged_df.filter(col("seq") <= median_seq))
    try:
        failing_job.run(landing.stream())
    except StreamingQueryException:
        if not failing_job.stopped_as_planned:
            raise
    landing.land_missing(staged_df.filter(col("seq") > median_seq))
    return DrainJob(spark, failing_job.output.path).run(landing.stream())


def run_stream_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Append staged answers to the warehouse as they arrive, and return the answers table."""
    job = DrainJob(spark, output_dir, [ANSWER])
    job.follow(data_dir, "staged_records", continuous=continuous)
    return job.warehouse.answers.read().select("seq", *TABLE_SCHEMAS["answers"].names)


def run_stream_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Upsert staged questions into a copy of ``questions`` as they arrive, and return it."""
    job = DrainJob(spark, output_dir, [QUESTION])
    job.warehouse.create_questions(read_table(spark, data_dir, "questions"))
    job.follow(data_dir, "staged_records", continuous=continuous)
    questions = job.warehouse.questions.read()
    return questions.selectExpr(*TABLE_SCHEMAS["questions"].names, "seq AS source_seq")


def run_stream_drain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Load staged answers and questions as they arrive, and count the stored rows per poll."""
    return DrainJob(spark, output_dir).follow(
        data_dir, "staged_records", continuous=continuous
    )


def run_stream_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure and restart of :class:`DrainJob`."""
    return simulate_drain_restart(
        read_table(spark, data_dir, "staged_records"), output_dir
    )
