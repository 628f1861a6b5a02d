"""Delete quarantined records so that they can be resubmitted and loaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from quizmill.functions.parsing import parse_answer_time
from quizmill.operators.keyed import has_valid_payload
from quizmill.operators.staging import (
    decode_answers,
    decode_questions,
    encode_records,
    get_staged_field,
    held,
    filter_loadable,
)
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import latest_per_key, lookup_join
from quizmill.plans.ordered import OrderedGroups, count_before, last_non_null
from quizmill.plans.scratch import materialize
from quizmill.schemas import ANSWER, QUESTION, RecordKind
from quizmill.sources.tables import read_table
from quizmill.warehouse.drain import quarantine_records
from quizmill.warehouse.tables import Warehouse, with_null_lineage

_CALL_KEY = ["kind", "call_seq"]
_DECISIONS_SCHEMA = """kind string, call_seq bigint, record_key string, record_fields map<string, string>,
    status string, removed bigint, batch int"""


def _extract_requests(calls: DataFrame, kind: RecordKind) -> DataFrame:
    """Return create and delete calls with their record key, if any, and each create's fields."""
    calls = calls.withColumn("kind", lit(kind.name)).withColumnRenamed(
        "seq", "call_seq"
    )
    payload = when(has_valid_payload(kind), col("payload"))
    creates = calls.filter("verb = 'create'").withColumn("payload", payload)
    deletes = calls.filter("verb = 'delete'").select(
        *_CALL_KEY, "verb", concat(lit(kind.prefix), "path_key").alias("record_key")
    )
    encoded = encode_records(creates.select(*_CALL_KEY, "verb", "payload.*"), kind)
    return encoded.unionByName(deletes, allowMissingColumns=True)


def _resolve_request_statuses(requests: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Compute each request's ``status`` and ``removed`` count as if applied sequentially.

    A key exists initially if one of its quarantined records has a non-null editable field, which
    acts as the existence marker. A create with an invalid date also adds its key. In both cases the
    key exists until its next delete.
    """
    existence_marker = when(
        col("kind") == ANSWER.name, get_staged_field(ANSWER.editable_field)
    )
    initial_state = quarantine.groupBy("record_key").agg(
        count("*").alias("held_at_first"),
        F.max(
            existence_marker.otherwise(
                get_staged_field(QUESTION.editable_field)
            ).isNotNull()
        ).alias("taken_at_first"),
    )
    is_delete = col("verb") == "delete"
    has_invalid_date = (col("kind") == ANSWER.name) & parse_answer_time(
        get_staged_field("datahora")
    ).isNull()
    keyed_requests = requests.filter("record_key IS NOT NULL")
    running_state = OrderedGroups(keyed_requests, ["record_key"], ["call_seq"]).scan(
        keyed_requests,
        earlier_calls=count_before(lit(True)),
        earlier_deletes=count_before(is_delete),
        taken_since=last_non_null(when(is_delete, False).when(has_invalid_date, True)),
    )
    states = lookup_join(running_state, initial_state, ["record_key"]).unionByName(
        requests.filter("record_key IS NULL"), allowMissingColumns=True
    )

    key_still_exists = col("taken_at_first") & (col("earlier_deletes") == 0)
    is_unchanged = key_still_exists | (col("earlier_calls") == 0)
    quarantined_count = when(is_unchanged, col("held_at_first")).when(
        col("taken_since"), 1
    )
    status = (
        when(is_delete, when(quarantined_count > 0, "deleted").otherwise("not_found"))
        .when(col("record_key").isNull(), "invalid")
        .when(key_still_exists | col("taken_since"), "already_exists")
        .when(has_invalid_date, "held")
        .otherwise("loaded")
    )
    removed_count = coalesce(
        when(col("status") != "already_exists", quarantined_count), lit(0)
    )
    return states.withColumn("status", status).withColumn("removed", removed_count)


def _apply_decisions(
    decisions: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    load_time: datetime | None,
) -> None:
    load_id = f"resolved-{batch_id}"
    changes = with_null_lineage(
        decisions.filter(col("batch") == batch_id).filter(
            "status IN ('deleted', 'held', 'loaded')"
        )
    )
    to_load = changes.filter("status = 'loaded'")
    latest_changes = latest_per_key(changes, ["record_key"], "call_seq")
    unchanged = lookup_join(
        warehouse.quarantine.read(),
        latest_changes.select("record_key"),
        ["record_key"],
        "left_anti",
    )
    still_quarantined = unchanged.unionByName(
        held(decode_answers(latest_changes.filter("status = 'held'")))
    )
    answers = filter_loadable(decode_answers(to_load))
    questions = filter_loadable(decode_questions(to_load))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_answers(
            answers, load_time, load_id, order=["call_seq"]
        ),
        lambda: warehouse.upsert_questions(
            questions, load_time, load_id, version="call_seq"
        ),
        lambda: warehouse.quarantine.replace(still_quarantined, load_id),
    )


def resolve_held_records(
    question_calls: DataFrame,
    answer_calls: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
) -> DataFrame:
    """Apply delete and create calls from both logs to the quarantine and return one row per call.

    A delete frees its key and is ``deleted`` or ``not_found``. A create is ``invalid`` if a field
    is missing, and ``already_exists`` if its key is in use by a quarantined record. Otherwise it
    replaces the quarantined records for that key and is ``loaded`` into the warehouse, or ``held``
    if its date is invalid.

    Decisions are saved to a write-ahead log before any is applied. A rerun first replays the last
    logged batch to complete an interrupted run, then resolves only the new calls.
    """
    journal = warehouse.folder.table("resolved_calls", _DECISIONS_SCHEMA)
    last_batch_id = journal.read().agg(F.max("batch")).first()[0] or 0
    if last_batch_id:
        _apply_decisions(journal.read(), last_batch_id, warehouse, load_time)

    requests = _extract_requests(question_calls, QUESTION).unionByName(
        _extract_requests(answer_calls, ANSWER)
    )
    new_requests = materialize(requests.join(journal.read(), _CALL_KEY, "left_anti"))
    decisions = _resolve_request_statuses(
        new_requests, warehouse.quarantine.read()
    ).withColumn("batch", lit(last_batch_id + 1))
    _apply_decisions(journal.append(decisions), last_batch_id + 1, warehouse, load_time)
    outcomes = journal.read().join(requests, _CALL_KEY, "left_semi")
    return outcomes.selectExpr(
        "kind", "call_seq AS seq", "record_key", "status", "removed"
    )


def run_resolve_held_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply delete calls to the quarantine and load the resubmitted records."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.start_from(data_dir)
    quarantine_records(read_table(spark, data_dir, "staged_records"), warehouse)
    calls = (
        read_table(spark, data_dir, name) for name in ("question_calls", "answer_calls")
    )
    return resolve_held_records(*calls, warehouse)
