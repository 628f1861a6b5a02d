"""Tests for repeated, interrupted and chained warehouse loads."""

from datetime import datetime

import pytest

from quizmill.reports.questions import run_question_accuracy
from quizmill.sources.store import StoredTable
from quizmill.warehouse import drain, edits, quality, sql
from quizmill.warehouse.refresh import AccuracyTotals
from quizmill.warehouse.tables import Warehouse
from tests.support.records import (
    BASE_TIME,
    sent_answer,
    sent_question,
    staged,
    stored_answers,
    stored_questions,
)
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    query,
    rows,
    write_data_dir,
)

MONDAY = datetime(2025, 7, 7)
TUESDAY = datetime(2025, 7, 8)

STAGED_ANSWERS = [
    staged(20, sent_answer("bia", 7, 1)),
    staged(10, sent_answer("ana", 7, 1)),
    staged(30, sent_answer("caio", 7, 1, time="31/02/2025 10:00")),
    staged(40, sent_answer("a:b", 7, 2), without="question_id"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def feed(spark, *records):
    return make_dataframe(spark, "staged_records", records)


def test_repeated_drain_loads_only_newly_staged_records(spark, warehouse):
    drain.drain_answers(feed(spark, *STAGED_ANSWERS), warehouse, MONDAY)
    drain.drain_answers(feed(spark, *STAGED_ANSWERS), warehouse, TUESDAY)
    late_duplicate = staged(5, sent_answer("ana", 7, 1))
    drain.drain_answers(
        feed(spark, *STAGED_ANSWERS, late_duplicate), warehouse, TUESDAY
    )
    assert sorted(rows(warehouse.read_answers(), "id", "usuario", "criado_em")) == [
        (1, "ana", MONDAY),
        (2, "bia", MONDAY),
        (3, "ana", TUESDAY),
    ]
    assert sorted(
        rows(warehouse.quarantine.read(), "seq", "reason", "record_fields")
    ) == [
        (30, "bad_date", STAGED_ANSWERS[2]["record_fields"]),
        (40, "missing_field", STAGED_ANSWERS[3]["record_fields"]),
    ]


@pytest.mark.parametrize("failing_table", ["answers", "quarantine", "drained_records"])
def test_drain_can_be_rerun_after_any_write_fails(
    spark, warehouse, monkeypatch, failing_table
):
    original_append = StoredTable.append

    def append_or_fail(table, *args):
        if table.path.endswith(f"/{failing_table}"):
            raise InterruptedError
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_or_fail)
        drain.drain_answers(feed(spark, *STAGED_ANSWERS), warehouse)
    drain.drain_answers(feed(spark, *STAGED_ANSWERS), warehouse)
    assert sorted(rows(warehouse.answers.read(), "id", "seq")) == [(1, 10), (2, 20)]
    assert sorted(rows(warehouse.quarantine.read(), "seq")) == [(30,), (40,)]


def test_upsert_preserves_id_and_load_time_and_ignores_stale_updates(spark, warehouse):
    warehouse.create_questions(
        make_dataframe(spark, "questions", stored_questions({7: "a", 8: "a"}))
    )
    first_batch = [staged(20, sent_question(7, "b")), staged(21, sent_question(9, "b"))]
    drain.drain_questions(feed(spark, *first_batch), warehouse, MONDAY)
    second_batch = [
        *first_batch,
        staged(10, sent_question(8, "c")),
        staged(30, sent_question(9, "d")),
    ]
    drain.drain_questions(feed(spark, *second_batch), warehouse, TUESDAY)
    drain.drain_questions(
        feed(spark, staged(11, sent_question(7, "c"))), warehouse, TUESDAY
    )
    questions = warehouse.read_questions()
    stored = rows(questions, "question_id", "id", "alternativa_correta", "criado_em")
    assert sorted(stored) == [
        (7, 1, "b", BASE_TIME),
        (8, 2, "c", BASE_TIME),
        (9, 3, "d", MONDAY),
    ]


def test_interrupted_retry_loads_repaired_answer_exactly_once(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    drain.quarantine_records(feed(spark, *STAGED_ANSWERS), warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", raise_interrupted)
        drain.retry_quarantined(warehouse)
    drain.retry_quarantined(warehouse)
    drain.quarantine_records(feed(spark, *STAGED_ANSWERS), warehouse)

    assert rows(drain.retry_quarantined(warehouse), "seq", "status") == [(30, "held")]
    assert rows(warehouse.read_answers(), "usuario", "question_id") == [("a:b", 7)]


def test_reports_read_warehouse_written_by_drain_jobs(spark, awkward_dir, tmp_path):
    drain.run_drain_answers(spark, awkward_dir, str(tmp_path))
    drain.run_drain_questions(spark, awkward_dir, str(tmp_path))
    _, expected = query(awkward_dir, sql.REFRESH_QUESTION_ACCURACY)
    report = run_question_accuracy(spark, str(tmp_path)).drop("question_text")
    assert_same_rows(rows(report), [row[:-1] for row in expected])


def test_chained_edits_persist_after_drain_rerun(spark, warehouse, tmp_path):
    calls = [
        {
            "seq": 1,
            "verb": "update",
            "path_key": "ana:7:1",
            "payload": sent_answer("x", 1, 1, "d"),
        },
        {"seq": 2, "verb": "delete", "path_key": "bia:7:1"},
    ]
    data_dir = write_data_dir(
        tmp_path / "in",
        answers=stored_answers(("ana", 7, 1, "b", 0)),
        staged_records=STAGED_ANSWERS,
        answer_calls=calls,
    )
    for job in (
        drain.run_drain_answers,
        edits.run_update_answer_choice,
        edits.run_delete_answers,
        quality.run_compact_answers,
        drain.run_drain_answers,
    ):
        job(spark, data_dir, warehouse.folder.path)
    answers = warehouse.read_answers()
    assert rows(answers, "id", "usuario", "alternativa_escolhida") == [(1, "ana", "d")]


def test_refresh_regrades_existing_answers_without_double_counting(spark, tmp_path):
    questions = make_dataframe(spark, "questions", stored_questions({7: "a"}))
    totals = AccuracyTotals(spark, str(tmp_path))
    existing_answers = stored_answers(("ana", 7, 1, "b", 0), ("ana", 8, 1, "c", 0))
    totals.build(make_dataframe(spark, "answers", existing_answers))

    def refresh(*records):
        report = totals.refresh(questions, feed(spark, *records))
        return sorted(
            rows(report, "question_id", "total_respostas", "acertos", "added")
        )

    first_batch = [
        staged(1, sent_answer("bia", 7, 1, "a")),
        staged(2, sent_question(8, "c")),
    ]
    assert refresh(*first_batch) == [(7, 2, 1, 1), (8, 1, 1, 0)]
    assert refresh(*first_batch) == [(7, 2, 1, 1), (8, 1, 1, 0)]
    second_batch = [
        staged(3, sent_answer("bia", 7, 2, "b")),
        staged(4, sent_question(7, "b")),
    ]
    assert refresh(first_batch[0], *second_batch) == [(7, 3, 2, 1), (8, 1, 1, 0)]
