"""Streaming views of student activity.

A late answer can change results that depend on adjacent answers, so these jobs need full history
rather than running totals. A shared account's history would not fit in a single state store entry,
so history is stored in a table and each batch recomputes only the affected results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit, max_by

from quizmill.functions.times import start_of_hour, start_of_minute
from quizmill.operators.attempts import (
    RUN_KEY,
    add_attempt_gaps,
    group_attempt_runs,
    deduplicate_attempts,
)
from quizmill.plans.joins import first_per_key, lookup_join
from quizmill.plans.scratch import cached
from quizmill.schemas import ANSWER_KEY
from quizmill.streaming.history import IndexedHistoryTable
from quizmill.streaming.job import StreamJob

_STUDENT_MINUTE_KEY = ("hour", "usuario", "minute")


def _summarise_runs(attempts: DataFrame) -> DataFrame:
    runs = group_attempt_runs(attempts)
    return (
        add_attempt_gaps(deduplicate_attempts(attempts, runs), runs)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("attempts"),
            F.max("nro_tentativa").alias("last_attempt"),
            max_by("alternativa_escolhida", "nro_tentativa").alias("last_choice"),
            F.min("segundos_resposta").alias("shortest_gap"),
            F.max("segundos_resposta").alias("longest_gap"),
        )
    )


class AttemptProgress(StreamJob):
    """Track distinct attempts and the time between them for each student and question.

    Rows with a null key column or timestamp are dropped. Deduplication keeps the lowest id.
    """

    name = "attempt_progress"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._attempts = IndexedHistoryTable(
            self.output,
            "seen_attempts",
            "usuario string, question_id bigint, nro_tentativa int, id bigint, "
            "alternativa_escolhida string, datahora timestamp_ntz",
            RUN_KEY,
        )
        self._progress = self.output.table(
            self.name,
            "usuario string, question_id bigint, attempts bigint, last_attempt int, "
            "last_choice string, shortest_gap bigint, longest_gap bigint",
            key=RUN_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=[*ANSWER_KEY, "datahora"]).drop("criado_em")

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        new_attempts = self._attempts.append(
            first_per_key(batch_df, ANSWER_KEY, ["id"]), load_id
        )
        history = self._attempts.touched_by(new_attempts, without=load_id)
        # Repartition because Spark does not optimize a skewed join directly before a cache.
        with cached(history.repartition("id")) as cached_history:
            self._progress.append(
                _summarise_runs(new_attempts.unionByName(cached_history)), load_id
            )

    def result(self) -> DataFrame:
        return self._progress.read()


def _truncate_to_hour(timestamp_col: str) -> Column:
    return start_of_hour(col(timestamp_col)).alias("hour")


def _explode_minute_range(before: int, after: int) -> Column:
    return explode(
        expr(
            f"sequence(minute - INTERVAL {before} MINUTES, minute + INTERVAL {after} MINUTES,"
            " INTERVAL 1 MINUTE)"
        )
    )


class AnswerBursts(StreamJob):
    """Emit an alert for each sliding window in which a student answers many distinct questions.

    Args:
        spark: The Spark session.
        output_dir: The output directory for alerts.
        window_minutes: The window duration. Windows slide by one minute.
        min_questions: The minimum number of distinct questions in a window to trigger an alert.
    """

    name = "answer_bursts"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        window_minutes: int = 5,
        min_questions: int = 10,
    ):
        super().__init__(spark, output_dir)
        self._window_minutes = window_minutes
        self._min_questions = min_questions
        self._activity = IndexedHistoryTable(
            self.output,
            "minute_activity",
            "usuario string, hour timestamp_ntz, minute timestamp_ntz, question_id bigint",
            ["usuario", "hour"],
        )
        self._alerts = self.output.table(
            self.name,
            "usuario string, window_start timestamp_ntz, total_questoes bigint, "
            "total_respostas bigint",
            key=["usuario", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute = start_of_minute(col("datahora")).alias("minute")
        return stream.select(
            "usuario", _truncate_to_hour("datahora"), minute, "question_id"
        ).dropna()

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        new_activity = self._activity.append(batch_df, load_id)
        affected_minutes = self._nearby(new_activity).distinct()
        history = self._activity.touched_by(affected_minutes, without=load_id)
        affected_history = lookup_join(
            history, affected_minutes, _STUDENT_MINUTE_KEY, "left_semi"
        )
        activity = new_activity.withColumn("is_new", lit(True)).unionByName(
            affected_history.withColumn("is_new", lit(False))
        )
        self._alerts.append(self._changed_alerts(activity), load_id)

    def _nearby(self, activity: DataFrame) -> DataFrame:
        """Expand each student-minute in ``activity`` to all minutes that share a window with it."""
        offset = self._window_minutes - 1
        minutes = activity.select(
            "usuario", _explode_minute_range(offset, offset).alias("minute")
        )
        return minutes.select(_truncate_to_hour("minute"), "usuario", "minute")

    def _busy_minutes(self, activity: DataFrame) -> DataFrame:
        """Return student-minutes that start a window whose total answer count meets the threshold.

        Every burst starts at such a minute, so this cheap prefilter excludes nearly all activity.
        The window function sees at most one row per student-minute, even for a shared account.
        """
        rolling_count = expr(
            "sum(count) OVER (PARTITION BY usuario ORDER BY minute RANGE BETWEEN CURRENT ROW"
            f" AND INTERVAL {self._window_minutes - 1} MINUTES FOLLOWING)"
        )
        counts = (
            activity.groupBy("usuario", "minute")
            .count()
            .withColumn("in_span", rolling_count)
        )
        return counts.filter(col("in_span") >= self._min_questions)

    def _changed_alerts(self, activity: DataFrame) -> DataFrame:
        candidate_minutes = self._nearby(self._busy_minutes(activity)).distinct()
        return (
            lookup_join(activity, candidate_minutes, _STUDENT_MINUTE_KEY, "left_semi")
            .withColumn(
                "window_start", _explode_minute_range(self._window_minutes - 1, 0)
            )
            .groupBy("usuario", "window_start")
            .agg(
                count_distinct("question_id").alias("total_questoes"),
                count("*").alias("total_respostas"),
                F.max("is_new").alias("changed"),
            )
            .filter(col("changed") & (col("total_questoes") >= self._min_questions))
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def run_stream_attempt_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Track progress per student and question, handling out-of-order attempts."""
    return AttemptProgress(spark, output_dir).follow(
        data_dir, "answers", continuous=continuous
    )


def run_stream_answer_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_minutes: int = 5,
    min_questions: int = 10,
    continuous: bool = False,
) -> DataFrame:
    """Flag students who answer many questions quickly, which may indicate guessing or scripting."""
    job = AnswerBursts(spark, output_dir, window_minutes, min_questions)
    return job.follow(data_dir, "answers", continuous=continuous)
