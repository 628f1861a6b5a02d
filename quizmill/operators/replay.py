"""Replay an ordered log of create, read, update, delete and reset calls without iteration.

Resets split the log into *epochs*, and within an epoch each key is processed independently. A key
exists if and only if the last create or delete before the call was a create, whether or not it
succeeded. One scan derives key existence and each call's status; a second derives the stored record.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from quizmill.functions.keys import path_key
from quizmill.operators.keyed import has_valid_payload
from quizmill.plans.joins import latest_per_key
from quizmill.plans.ordered import (
    OrderedGroups,
    count_before,
    last_non_null,
    with_count_below,
)
from quizmill.plans.scratch import materialize
from quizmill.schemas import ANSWER, QUESTION, RecordKind
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_table

MAX_INLINED_RESETS = 1000

_STATUS_SQL = """
    CASE
        WHEN verb IS NULL THEN 'invalid'
        WHEN verb = 'delete_all' THEN 'cleared'
        WHEN verb = 'create' THEN IF(present, 'already_exists', 'created')
        WHEN present IS NOT TRUE THEN 'not_found'
        WHEN verb = 'get' THEN 'found'
        WHEN verb = 'update' THEN 'updated'
        ELSE 'deleted'
    END
"""


class ReplayResult(NamedTuple):
    """The result of :func:`replay_calls`.

    Attributes:
        replies: One row per call with its ``seq`` and ``status``, the ``record`` returned by a
            successful read, and the number of records ``removed`` by a reset.
        store: The records remaining after the last call.
    """

    replies: DataFrame
    store: DataFrame


def _validate_calls(calls: DataFrame, kind: RecordKind) -> DataFrame:
    """Add each call's target ``key`` and set ``verb`` to null for invalid calls."""
    verb = col("verb")
    is_valid_write = verb.isin("create", "update") & has_valid_payload(kind)
    key = when(verb == "create", path_key(kind, col("payload"))).otherwise(
        col("path_key")
    )
    is_valid = is_valid_write | verb.isin("get", "delete", "delete_all")
    return calls.withColumns({"key": key, "verb": when(is_valid, verb)})


def _with_epochs(calls: DataFrame) -> tuple[DataFrame, int]:
    """Add ``epoch``, the number of resets before each call; also return the total reset count.

    A short list of resets is inlined as an array literal to avoid shuffling the whole log.
    """
    is_reset = col("verb") == "delete_all"
    resets = calls.filter(is_reset).select("seq")
    reset_seqs = sorted(row.seq for row in resets.take(MAX_INLINED_RESETS + 1))
    if len(reset_seqs) <= MAX_INLINED_RESETS:
        reset_array = lit(reset_seqs).cast("array<bigint>")
        return with_count_below(
            calls, "epoch", reset_array, len(reset_seqs), col("seq")
        ), len(reset_seqs)
    log = calls.withColumn("log", lit(0))
    calls_with_epoch = OrderedGroups(log, ["log"], ["seq"]).scan(
        log, epoch=count_before(is_reset)
    )
    return materialize(calls_with_epoch.select(*calls.columns, "epoch")), resets.count()


def _apply_calls(calls: DataFrame, kind: RecordKind) -> DataFrame:
    """Compute each call's ``status`` and, if it read or wrote one, the resulting ``record``."""
    key_groups = OrderedGroups(calls, ["epoch", "key"], ["seq"])
    exists_after_call = expr(
        "CASE verb WHEN 'create' THEN true WHEN 'delete' THEN false END"
    )
    with_status = key_groups.scan(calls, present=last_non_null(exists_after_call))
    with_status = with_status.withColumn("status", expr(_STATUS_SQL))

    creation = expr("IF(status = 'created', payload, NULL)")
    edit = expr(
        f"IF(status IN ('created', 'updated'), payload.{kind.editable_field}, NULL)"
    )
    forward_filled = key_groups.scan(
        with_status,
        last_creation=last_non_null(creation),
        last_edit=last_non_null(edit),
    )
    record = coalesce(creation, "last_creation").withField(
        kind.editable_field, coalesce(edit, "last_edit")
    )
    has_record = col("status").isin("created", "updated", "found")
    return forward_filled.select(
        "seq", "epoch", "key", "status", when(has_record, record).alias("record")
    )


def replay_calls(calls: DataFrame, kind: RecordKind) -> ReplayResult:
    """Apply a call log in ``seq`` order to an empty store."""
    calls_with_epoch, last_epoch = _with_epochs(calls)
    validated = _validate_calls(calls_with_epoch, kind)
    applied = materialize(_apply_calls(validated, kind))

    resets = applied.groupBy("epoch").agg(
        expr("max(IF(status = 'cleared', seq, NULL)) AS seq"),
        expr("count_if(status = 'created') - count_if(status = 'deleted') AS removed"),
    )
    reset_replies = resets.dropna().selectExpr("seq", "'cleared' AS status", "removed")
    other_replies = applied.filter("status != 'cleared'").selectExpr(
        "seq", "status", "IF(status = 'found', record, NULL) AS record"
    )

    changes = applied.filter(col("epoch") == last_epoch).filter(
        "status IN ('created', 'updated', 'deleted')"
    )
    store = (
        latest_per_key(changes, ["key"])
        .filter("status != 'deleted'")
        .select("record.*")
    )
    return ReplayResult(
        other_replies.unionByName(reset_replies, allowMissingColumns=True), store
    )


def run_replay_question_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the reply to every question call and save the final question store."""
    replay = replay_calls(read_table(spark, data_dir, "question_calls"), QUESTION)
    OutputFolder(spark, output_dir).save("question_store", replay.store)
    return replay.replies.select(
        "seq", "status", "record.question_text", "record.alternativa_correta", "removed"
    )


def run_replay_answer_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the reply to every answer call and save the final answer store."""
    replay = replay_calls(read_table(spark, data_dir, "answer_calls"), ANSWER)
    OutputFolder(spark, output_dir).save("answer_store", replay.store)
    return replay.replies.select(
        "seq", "status", "record.alternativa_escolhida", "record.datahora", "removed"
    )
