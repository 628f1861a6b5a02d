"""Test chained jobs and reruns that share an output directory."""

import json
from datetime import datetime

import pytest

from quizmill import cli
from quizmill.operators import staging, submission
from quizmill.schemas import ANSWER, QUESTION
from quizmill.sources.files import Folder
from quizmill.streaming.drain import run_stream_drain
from quizmill.warehouse import drain, edits, end_to_end, held, sql
from quizmill.warehouse.tables import Warehouse
from tests.support.records import (
    post,
    sent_answer,
    sent_question,
    staged,
    stored_answers,
    stored_questions,
)
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    query,
    read_records,
    rows,
    write_data_dir,
)

INVALID_TIME_ANSWER = sent_answer("ana", 7, 1, time="soon")


def create(seq, payload):
    return {"seq": seq, "verb": "create", "payload": payload}


def delete(seq, path_key):
    return {"seq": seq, "verb": "delete", "path_key": path_key}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_drain_after_retry_preserves_existing_answers(spark, tmp_path, output):
    records = [
        staged(1, sent_answer("bia", 7, 1)),
        staged(2, sent_answer("caio", 7, 1), "question_id"),
    ]
    answers = stored_answers(("ana", 7, 1, "a", 0))
    data_dir = write_data_dir(tmp_path / "in", answers=answers, staged_records=records)
    drain.run_retry_quarantined(spark, data_dir, output)
    result_df = drain.run_drain_answers(spark, data_dir, output)
    assert sorted(rows(result_df, "id", "usuario")) == [
        (1, "ana"),
        (2, "caio"),
        (3, "bia"),
    ]


def test_successive_inserts_reject_duplicate_keys_and_preserve_rows(
    spark, tmp_path, output
):
    def insert_answers(*students):
        calls = [
            create(seq, sent_answer(student, 7, 1))
            for seq, student in enumerate(students)
        ]
        data_dir = write_data_dir(tmp_path / "-".join(students), answer_calls=calls)
        return dict(
            rows(edits.run_insert_answers(spark, data_dir, output), "usuario", "status")
        )

    feed_dir = write_data_dir(
        tmp_path / "in", staged_records=[staged(1, sent_answer("caio", 7, 1))]
    )
    drain.run_drain_answers(spark, feed_dir, output)
    assert insert_answers("ana") == {"ana": "created"}
    assert insert_answers("ana", "bia", "caio") == {
        "ana": "already_exists",
        "bia": "created",
        "caio": "already_exists",
    }
    inserted_df = (
        Warehouse(spark, output).folder.table("created_answers", ANSWER.schema).read()
    )
    assert sorted(rows(inserted_df, "usuario")) == [("ana",), ("bia",)]


def test_resets_are_cumulative_and_idempotent(spark, tmp_path, output):
    records = [
        staged(1, sent_question(7)),
        staged(2, INVALID_TIME_ANSWER),
        staged(3, sent_answer("bia", 7, 1)),
    ]
    data_dir = write_data_dir(tmp_path / "in", staged_records=records)
    for job, question_counts, answer_counts in [
        (staging.run_delete_all_questions, (1, 0), (0, 2)),
        (staging.run_delete_all_answers, (0, 0), (2, 0)),
        (staging.run_delete_all_records, (0, 0), (0, 0)),
    ]:
        counts = rows(job(spark, data_dir, output), "deleted", "remaining")
        assert counts[:2] == [question_counts, answer_counts]


def test_batch_and_streaming_drains_load_submitted_records(spark, tmp_path, output):
    posts = [
        post(
            5, [sent_answer("ana", 7, 2), sent_answer("bia", 7, 1), INVALID_TIME_ANSWER]
        )
    ]
    first_dir = write_data_dir(
        tmp_path / "a", answer_posts=posts, question_posts=[post(5, [sent_question(7)])]
    )
    second_dir = write_data_dir(
        tmp_path / "b", answer_posts=[*posts, post(6, [sent_answer("caio", 7, 1)])]
    )
    stream_warehouse = Warehouse(spark)
    batch_warehouse = Warehouse(spark)
    submission.run_submit_questions(spark, first_dir, output)
    for data_dir in (first_dir, second_dir):
        submission.run_submit_answers(spark, data_dir, output)
        run_stream_drain(spark, output, stream_warehouse.folder.path)
    drain.run_drain_answers(spark, output, batch_warehouse.folder.path)
    drain.run_drain_questions(spark, output, batch_warehouse.folder.path)
    for warehouse in (stream_warehouse, batch_warehouse):
        assert sorted(rows(warehouse.read_answers(), "usuario")) == [
            ("ana",),
            ("bia",),
            ("caio",),
        ]
        assert rows(warehouse.read_questions(), "question_id") == [(7,)]
        assert rows(warehouse.quarantine.read(), "reason") == [("bad_date",)]


def test_submit_and_drain_is_idempotent(spark, awkward_dir, output):
    end_to_end.run_submit_and_drain(spark, awkward_dir, output)
    answers = Warehouse(spark, output).read_answers()
    rerun_df = end_to_end.run_submit_and_drain(
        spark, awkward_dir, output, load_time=datetime(2030, 1, 1)
    )
    assert_matches_sql(rerun_df, awkward_dir, sql.SUBMIT_AND_DRAIN)
    assert_same_rows(rows(Warehouse(spark, output).read_answers()), rows(answers))


def test_cli_seeds_warehouse_from_json_files(spark, tmp_path, output):
    argv = [
        "submit_and_drain",
        str(tmp_path),
        "--output-dir",
        output,
        "--first-seq",
        "1",
    ]
    for kind, record in [
        ("question", sent_question(7)),
        ("answer", sent_answer("ana", 7, 1)),
    ]:
        (tmp_path / f"{kind}.json").write_text(json.dumps([record]))
        argv += [f"--{kind}-files", str(tmp_path / f"{kind}.json")]
    cli.main(argv)
    assert rows(Warehouse(spark, output).read_answers(), "id", "usuario") == [
        (1, "ana")
    ]
    assert rows(Warehouse(spark, output).read_questions(), "question_id") == [(7,)]


def is_date(text):
    try:
        return bool(datetime.strptime(text, "%d/%m/%Y %H:%M"))
    except ValueError:
        return False


def resolve_sequentially(data_dir):
    """Apply the calls in order and return their outcomes and the keys still in quarantine."""
    quarantined_seqs = {seq for seq, *_ in query(data_dir, sql.QUARANTINE_RECORDS)[1]}
    quarantine, outcomes = {}, []
    for record in read_records(data_dir, "staged_records"):
        if record["seq"] in quarantined_seqs:
            quarantine.setdefault(record["record_key"], []).append(
                record["record_fields"]
            )

    def apply_call(kind, verb, path_key, payload):
        if verb == "delete":
            key = None if path_key is None else kind.prefix + path_key
            num_deleted = len(quarantine.pop(key, []))
            return key, "deleted" if num_deleted else "not_found", num_deleted
        if payload is None or None in payload.values():
            return None, "invalid", 0
        key = staged(0, payload)["record_key"]
        if any(
            fields.get(kind.editable_field) is not None
            for fields in quarantine.get(key, [])
        ):
            return key, "already_exists", 0
        num_deleted = len(quarantine.pop(key, []))
        if kind is QUESTION or is_date(payload["datahora"]):
            return key, "loaded", num_deleted
        quarantine[key] = [payload]
        return key, "held", num_deleted

    for kind in (QUESTION, ANSWER):
        calls = sorted(
            tuple(call.values())
            for call in read_records(data_dir, f"{kind.name}_calls")
        )
        for seq, verb, *call_args in calls:
            if verb in ("create", "delete"):
                outcomes.append((kind.name, seq, *apply_call(kind, verb, *call_args)))
    return outcomes, [(key,) for key, records in quarantine.items() for _ in records]


def test_quarantine_resolution_matches_sequential_reference(spark, data_dir, output):
    outcomes, remaining_keys = resolve_sequentially(data_dir)
    assert_same_rows(
        rows(held.run_resolve_held_records(spark, data_dir, output)), outcomes
    )
    assert_same_rows(
        rows(Warehouse(spark, output).quarantine.read(), "record_key"), remaining_keys
    )


def test_resubmitted_quarantined_record_loads_exactly_once_after_interruption(
    spark, tmp_path, output, monkeypatch
):
    valid_answer = sent_answer("ana", 7, 1, "c")
    data_dir = write_data_dir(
        tmp_path / "in",
        questions=stored_questions({7: "a"}),
        answers=stored_answers(("ana", 7, 1, "b", 0)),
        staged_records=[
            staged(1, INVALID_TIME_ANSWER),
            staged(2, INVALID_TIME_ANSWER),
            staged(3, sent_question(7), "question_text"),
        ],
        answer_calls=[
            create(1, valid_answer),
            delete(2, "ana:7:1"),
            create(3, valid_answer),
            create(4, INVALID_TIME_ANSWER),
        ],
        question_calls=[create(1, sent_question(7, "d")), delete(2, "7")],
    )
    original_create_text = Folder.create_text

    def fail_before_quarantine_commit(folder, name, text):
        if "resolved-" in text and "/quarantine/" in folder.address:
            raise InterruptedError
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_before_quarantine_commit)
        held.run_resolve_held_records(spark, data_dir, output)
    outcomes = held.run_resolve_held_records(spark, data_dir, output)
    assert sorted(rows(outcomes.drop("record_key"))) == [
        ("answer", 1, "already_exists", 0),
        ("answer", 2, "deleted", 2),
        ("answer", 3, "loaded", 0),
        ("answer", 4, "held", 0),
        ("question", 1, "loaded", 1),
        ("question", 2, "not_found", 0),
    ]
    warehouse = Warehouse(spark, output)
    choices = rows(warehouse.read_answers(), "id", "alternativa_escolhida")
    assert sorted(choices) == [(1, "b"), (2, "c")]
    assert rows(warehouse.read_questions(), "id", "alternativa_correta") == [(1, "d")]
    assert rows(warehouse.quarantine.read(), "record_fields", "reason") == [
        (staged(0, INVALID_TIME_ANSWER)["record_fields"], "bad_date")
    ]
