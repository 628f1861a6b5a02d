"""Results must not depend on arrival order, batch boundaries, failures or restarts."""

import random
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from quizmill.session import scoped_settings
from quizmill.sources import store
from quizmill.sources.files import Folder
from quizmill.sources.tables import read_stream, read_table
from quizmill.streaming import history, hot_keys, sql
from quizmill.streaming.attempts import AnswerBursts, AttemptProgress
from quizmill.streaming.changes import (
    ChangeHistory,
    KeyChangeList,
    LatestKeyValues,
    run_change_history,
)
from quizmill.streaming.drain import (
    DrainJob,
    run_stream_answers,
    run_stream_questions,
    run_stream_resume,
)
from quizmill.streaming.late_questions import LateQuestionGrader
from quizmill.streaming.tallies import HourlyActivity, Leaderboard, VoteTally
from quizmill.streaming.uploads import AnswerDeduplication
from tests.support.tables import (
    make_arrow_table,
    assert_matches_sql,
    read_records,
    rows,
    count_scanned_rows,
)

QUESTION_DEPENDENT_JOBS = (Leaderboard, HourlyActivity, LateQuestionGrader)


class Feed:
    """File source that replays a table's rows in random order, one file per micro-batch."""

    def __init__(
        self, spark, data_dir: str, name: str, landing_dir: Path, batches: int = 3
    ):
        records = read_records(data_dir, name)
        random.Random(1).shuffle(records)
        self._portions = [
            make_arrow_table(name, records[start::batches]) for start in range(batches)
        ]
        self._folder = landing_dir / f"{name}.parquet"
        self._folder.mkdir(parents=True)
        self.stream = read_stream(spark, str(landing_dir), name, files_per_batch=1)

    def land(self) -> None:
        pq.write_table(
            self._portions.pop(), self._folder / f"{len(self._portions)}.parquet"
        )


def run_until_injected_failure(job, source: Feed, monkeypatch) -> None:
    """Run a job and inject a failure right after the first write of its next batch commits."""
    original_create_text = Folder.create_text

    def commit_then_fail(*args):
        original_create_text(*args)
        raise InterruptedError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Folder, "create_text", commit_then_fail)
        job.run(source.stream)


def run_with_failure_and_restart(make_job, source: Feed, monkeypatch):
    """Run the first batch, fail during the second, then restart to replay it and run the third."""
    monkeypatch.setattr(store, "MAX_APPENDS", 1)
    source.land()
    make_job().run(source.stream)
    source.land()
    run_until_injected_failure(make_job(), source, monkeypatch)
    source.land()
    return make_job().run(source.stream)


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in [
            (KeyChangeList, "key_changes", sql.STREAM_KEY_CHANGES),
            (LatestKeyValues, "key_changes", sql.STREAM_LATEST_KEY_VALUES),
            (AnswerDeduplication, "answer_posts", sql.STREAM_DEDUP_ANSWERS),
            (VoteTally, "answers", sql.STREAM_VOTE_TALLY),
            (Leaderboard, "answers", sql.STREAM_LEADERBOARD),
            (HourlyActivity, "answers", sql.STREAM_HOURLY_ACTIVITY),
            (AttemptProgress, "answers", sql.STREAM_ATTEMPT_PROGRESS),
            (AnswerBursts, "answers", sql.STREAM_ANSWER_BURSTS),
            (LateQuestionGrader, "staged_records", sql.STREAM_GRADE_LATE_QUESTIONS),
        ]
    ],
)
def test_results_match_sql_after_out_of_order_batches_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, table, statement
):
    context = (
        read_table(spark, awkward_dir, "questions")
        if job_type in QUESTION_DEPENDENT_JOBS
        else spark
    )
    source = Feed(spark, awkward_dir, table, tmp_path / "in")
    result = run_with_failure_and_restart(
        lambda: job_type(context, str(tmp_path / "out")), source, monkeypatch
    )
    assert_matches_sql(result, awkward_dir, statement)


def test_drain_assigns_ids_and_timestamps_once_despite_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def make_job():
        return DrainJob(spark, str(tmp_path / "out"))

    warehouse = make_job().warehouse
    existing = read_table(spark, awkward_dir, "questions")
    warehouse.create_questions(existing)
    source = Feed(spark, awkward_dir, "staged_records", tmp_path / "in")
    poll_counts = run_with_failure_and_restart(make_job, source, monkeypatch)
    assert_matches_sql(poll_counts, awkward_dir, sql.STORED_ROWS_PER_POLL)

    audit_values = sorted(rows(warehouse.read_answers(), "criado_em", "id"))
    assert [answer_id for _, answer_id in audit_values] == list(
        range(1, len(audit_values) + 1)
    )
    questions = warehouse.questions.read().withColumnRenamed("seq", "source_seq")
    assert_matches_sql(
        questions,
        awkward_dir,
        sql.STREAM_QUESTIONS,
        ignore=["id", "criado_em", "poll_no"],
    )
    immutable_cols = ("id", "question_id", "criado_em")
    assert set(rows(existing, *immutable_cols)) < set(rows(questions, *immutable_cols))
    assert questions.select("id").distinct().count() == questions.count()


def test_answer_and_question_streams_can_share_warehouse(spark, awkward_dir, tmp_path):
    run_stream_answers(spark, awkward_dir, str(tmp_path))
    questions = run_stream_questions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        questions, awkward_dir, sql.STREAM_QUESTIONS, ignore=["id", "criado_em"]
    )


def test_batch_replay_does_not_restore_cleared_history(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = ChangeHistory(spark, str(tmp_path / "out"))
    job.table.create()
    source = Feed(spark, awkward_dir, "key_changes", tmp_path / "in")
    source.land()
    run_until_injected_failure(job, source, monkeypatch)
    assert job.result().filter("criado_em IS NOT NULL").count() > 0
    job.clear()
    assert job.run(source.stream).isEmpty()


def test_continuous_job_processes_new_files_and_applies_transform(
    spark, awkward_dir, tmp_path
):
    def mask_values(events):
        return events.withColumn("record_value", lit("hidden"))

    job = KeyChangeList(spark, str(tmp_path / "out"), prefix="", transform=mask_values)
    source = Feed(spark, awkward_dir, "key_changes", tmp_path / "in", batches=1)
    query = job.start(source.stream, continuous=True)
    try:
        query.processAllAvailable()
        source.land()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    event_count = len(read_records(awkward_dir, "key_changes"))
    assert rows(job.result(), "record_value") == [("hidden",)] * event_count


@pytest.mark.parametrize(("limit", "is_pushed"), [(21, True), (20, False)])
def test_small_batch_prunes_history_scan_with_predicate_pushdown(
    spark, monkeypatch, limit, is_pushed
):
    monkeypatch.setattr(history, "MAX_PUSHED_VALUES", limit)
    monkeypatch.setattr(store, "MAX_APPENDS", 1)
    history_table = history.IndexedHistoryTable(
        store.OutputFolder(spark), "seen", "id bigint", ["id"]
    )
    batch = spark.range(0, 100_001, 5000)
    for load_index in range(3):
        history_table.append(
            spark.range(100_000, numPartitions=1), f"poll-{load_index}"
        )
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched = history_table.touched_by(batch)
            assert (
                count_scanned_rows(matched) < 0.1 * 100_000 * (load_index + 1)
            ) is is_pushed
        assert sorted(rows(matched)) == sorted(rows(batch)[:20] * (load_index + 1))
    assert len(list(history_table.table.read_writes())) == 2


def test_leaderboard_tracks_new_leaders_without_scanning_all_students(
    spark, awkward_dir
):
    job = Leaderboard(read_table(spark, awkward_dir, "questions"), size=2)

    def apply_batch(batch_id, *totals):
        job.store(spark.createDataFrame(list(totals), job.columns), f"poll-{batch_id}")
        contenders = job.output.table("contenders", job.columns).read()
        leaders = [row.usuario for row in job.result().orderBy("place").collect()]
        return leaders, contenders.count()

    initial_totals = [("ana", 5, 5), ("bia", 3, 3), ("caio", 3, 4), ("davi", 1, 1)]
    assert apply_batch(0, *initial_totals) == (["ana", "bia"], 3)
    assert apply_batch(1, ("bia", 3, 9)) == (["ana", "caio"], 3)
    assert apply_batch(2, ("davi", 6, 6)) == (["davi", "ana"], 2)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (run_change_history, sql.CHANGE_HISTORY),
        (run_stream_resume, sql.STORED_ROWS_PER_POLL),
    ],
    ids=["change_history", "stream_resume"],
)
def test_multi_phase_job_resumes_after_failure_at_every_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job, statement
):
    original_create_text = Folder.create_text
    failures = []

    def commit_then_fail(*args):
        failures.append(original_create_text(*args))
        raise InterruptedError("made-up failure")

    monkeypatch.setattr(Folder, "create_text", commit_then_fail)
    result = None
    while result is None and len(failures) < 20:
        previous_failure_count = len(failures)
        with suppress(InterruptedError, StreamingQueryException):
            result = job(spark, awkward_dir, str(tmp_path))
        assert result is not None or len(failures) > previous_failure_count
    assert len(failures) >= 5
    assert_matches_sql(result, awkward_dir, statement, ignore=["criado_em"])


def test_stream_rejects_missing_or_stored_table_input(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_stream_answers(spark, str(tmp_path))
    assert read_stream(spark, str(tmp_path), "answers", continuous=True).isStreaming
    store.OutputFolder(spark, str(tmp_path)).save(
        "answers", read_table(spark, awkward_dir, "answers")
    )
    with pytest.raises(ValueError, match="stored table"):
        read_stream(spark, str(tmp_path), "answers", continuous=True)


def test_questions_too_large_to_broadcast_use_salted_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", 0)
    job = HourlyActivity(read_table(spark, awkward_dir, "questions"))
    result = job.run(read_stream(spark, awkward_dir, "answers"))
    assert_matches_sql(result, awkward_dir, sql.STREAM_HOURLY_ACTIVITY)
