"""Test keyed operators and log replay against a sequential, in-memory reference implementation."""

from collections import Counter

import pytest

from quizmill.operators import keyed, replay
from quizmill.schemas import ANSWER, QUESTION
from quizmill.sources.tables import read_table
from tests.support.records import sent_answer, stored_answers
from tests.support.tables import make_dataframe, read_records, rows

parametrize_kinds = pytest.mark.parametrize(
    "kind", [QUESTION, ANSWER], ids=lambda kind: kind.name
)


def get_path_key(record, kind):
    parts = [record[name] for name in kind.key]
    return None if None in parts else ":".join(map(str, parts))


def is_complete(payload):
    return payload is not None and None not in payload.values()


def read_sorted_calls(data_dir, kind):
    return sorted(
        read_records(data_dir, f"{kind.name}_calls"), key=lambda call: call["seq"]
    )


def to_multiset(records):
    return Counter(frozenset(record.items()) for record in records)


def collect_multiset(df):
    return to_multiset(row.asDict() for row in df.collect())


def apply_call(store, call, kind):
    """Apply ``call`` to ``store`` in place and return (status, fetched record, deleted count)."""
    verb = call["verb"]
    key = call["path_key"]
    payload = call["payload"]
    if verb == "delete_all":
        num_deleted = len(store)
        store.clear()
        return "cleared", None, num_deleted
    is_valid_write = verb in ("create", "update") and is_complete(payload)
    if not is_valid_write and verb not in ("get", "delete"):
        return "invalid", None, None
    if verb == "create":
        is_new = store.setdefault(get_path_key(payload, kind), payload) is payload
        return "created" if is_new else "already_exists", None, None
    if key not in store:
        return "not_found", None, None
    if verb == "get":
        return "found", tuple(store[key].values()), None
    if verb == "update":
        store[key][kind.editable_field] = payload[kind.editable_field]
        return "updated", None, None
    del store[key]
    return "deleted", None, None


def check_replay(spark, data_dir, kind):
    store = {}
    calls = read_sorted_calls(data_dir, kind)
    expected = [(call["seq"], *apply_call(store, call, kind)) for call in calls]
    result = replay.replay_calls(
        read_table(spark, data_dir, f"{kind.name}_calls"), kind
    )
    assert sorted(rows(result.replies)) == expected
    assert collect_multiset(result.store) == to_multiset(store.values())


@parametrize_kinds
def test_replay_matches_sequential_reference(spark, data_dir, kind):
    check_replay(spark, data_dir, kind)


def test_replay_with_too_many_resets_to_inline(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(replay, "MAX_INLINED_RESETS", 2)
    check_replay(spark, awkward_dir, ANSWER)


def test_replay_jobs_save_final_state(spark, awkward_dir, tmp_path):
    jobs = {
        QUESTION: replay.run_replay_question_calls,
        ANSWER: replay.run_replay_answer_calls,
    }
    for kind, job in jobs.items():
        store = {}
        statuses = [
            apply_call(store, call, kind)[:1]
            for call in read_sorted_calls(awkward_dir, kind)
        ]
        assert (
            rows(job(spark, awkward_dir, str(tmp_path)).orderBy("seq"), "status")
            == statuses
        )
        saved_df = spark.read.parquet(str(tmp_path / f"{kind.name}_store")).drop("part")
        assert collect_multiset(saved_df) == to_multiset(store.values())


def read_table_and_calls(spark, data_dir, kind):
    table_df = read_table(spark, data_dir, kind.table)
    return table_df, kind, read_table(spark, data_dir, f"{kind.name}_calls")


@parametrize_kinds
def test_delete_removes_only_matching_rows(spark, awkward_dir, kind):
    calls = read_sorted_calls(awkward_dir, kind)
    delete_keys = {call["path_key"] for call in calls if call["verb"] == "delete"} - {
        None
    }
    records = read_records(awkward_dir, kind.table)
    remaining_df = keyed.delete_records(
        *read_table_and_calls(spark, awkward_dir, kind)
    ).rows
    assert collect_multiset(remaining_df) == to_multiset(
        row for row in records if get_path_key(row, kind) not in delete_keys
    )


@parametrize_kinds
def test_update_returns_outcome_for_every_call(spark, awkward_dir, kind):
    paths = {
        get_path_key(row, kind) for row in read_records(awkward_dir, kind.table)
    } - {None}
    expected = [
        (call["seq"], apply_call({path: {} for path in paths}, call, kind)[0])
        for call in read_sorted_calls(awkward_dir, kind)
        if call["verb"] == "update"
    ]
    outcomes = keyed.update_records(
        *read_table_and_calls(spark, awkward_dir, kind)
    ).outcomes
    assert sorted(rows(outcomes, "seq", "status")) == expected


@parametrize_kinds
def test_insert_returns_first_payload_per_new_key(spark, awkward_dir, kind):
    store = {
        get_path_key(row, kind): row for row in read_records(awkward_dir, kind.table)
    }
    expected = [
        {"seq": call["seq"], **call["payload"]}
        for call in read_sorted_calls(awkward_dir, kind)
        if call["verb"] == "create" and apply_call(store, call, kind)[0] == "created"
    ]
    inserted_df = keyed.insert_records(
        *read_table_and_calls(spark, awkward_dir, kind)
    ).rows
    assert collect_multiset(inserted_df) == to_multiset(expected)


@pytest.mark.parametrize(("attempt", "status"), [(1, "already_exists"), (2, "created")])
def test_insert_single_answer(spark, attempt, status):
    answers = make_dataframe(spark, "answers", stored_answers(("ana", 7, 1, "a", 0)))
    call = keyed.build_single_call_log(
        spark, ANSWER, "create", payload=sent_answer("ana", 7, attempt)
    )
    outcomes = keyed.insert_records(answers, ANSWER, call).outcomes
    assert rows(outcomes) == [(0, "ana", 7, attempt, status)]
