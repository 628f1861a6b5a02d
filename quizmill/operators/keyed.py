"""Batch CRUD operations on records by key.

Each operator takes a table of questions or answers and a call log with the columns ``seq``,
``verb``, ``path_key`` and ``payload``. It processes only the calls for its verb, with the same
result as applying them sequentially in ``seq`` order.

Calls are reduced to one row per key before joining to the table, and matches to one row per key
before joining back to the calls, so a key that is hot on both sides never causes join fan-out. Only
candidate rows for the requested keys are joined; the rest of the table is never shuffled.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct

from quizmill.functions.keys import all_not_null, split_path_key
from quizmill.plans.joins import lookup_join, split_by_keys
from quizmill.plans.scratch import materialize
from quizmill.schemas import TABLE_SCHEMAS, RecordKind


class WriteResult(NamedTuple):
    """The ``rows`` to store after a batch of calls, and the ``outcomes`` of the calls."""

    rows: DataFrame
    outcomes: DataFrame


def has_valid_payload(kind: RecordKind) -> Column:
    """Check whether every field of ``kind`` is non-null in a call's payload."""
    return all_not_null(f"payload.{name}" for name in kind.fields)


def build_single_call_log(
    spark: SparkSession,
    kind: RecordKind,
    verb: str,
    path_key: str | None = None,
    payload: Mapping[str, object] | None = None,
) -> DataFrame:
    """Build a one-row call log for applying any operator in this module to a single record."""
    return spark.createDataFrame(
        [(0, verb, path_key, payload)], TABLE_SCHEMAS[f"{kind.name}_calls"]
    )


def _parse_call_keys(calls: DataFrame, kind: RecordKind, verb: str) -> DataFrame:
    """Filter calls by ``verb`` and parse ``path_key`` into key columns (null if malformed)."""
    parsed = calls.withColumn("key", split_path_key(kind, col("path_key")))
    return parsed.filter(col("verb") == verb).select(*calls.columns, "key.*")


def _aggregate_key_matches(
    table: DataFrame, kind: RecordKind, calls: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute the table's row count (``copies``) and ``agg_exprs`` for each key in both inputs."""
    requested_keys = calls.select(*kind.key).dropna()
    candidates, _ = split_by_keys(table, requested_keys, kind.key)
    matches = lookup_join(candidates, requested_keys.distinct(), kind.key, "left_semi")
    return matches.groupBy(*kind.key).agg(count("*").alias("copies"), *agg_exprs)


def get_records(table: DataFrame, kind: RecordKind, calls: DataFrame) -> DataFrame:
    """Return the oldest matching record and the match count (``copies``) for each ``get``.

    Each call's status is ``found`` or ``not_found``.
    """
    gets = _parse_call_keys(calls, kind, "get")
    non_key_fields = struct(*(name for name in table.columns if name not in kind.key))
    matches = _aggregate_key_matches(
        table, kind, gets, min_by(non_key_fields, "id").alias("record")
    )
    return lookup_join(gets, matches, kind.key).selectExpr(
        "seq",
        "path_key",
        "IF(copies IS NULL, 'not_found', 'found') AS status",
        "coalesce(copies, 0) AS copies",
        "record.*",
    )


def insert_records(table: DataFrame, kind: RecordKind, calls: DataFrame) -> WriteResult:
    """Apply the first valid ``create`` for each key that is not already in the table.

    ``rows`` holds only the created records, with their ``seq``. Each call's status is ``created``,
    ``already_exists`` or ``invalid``.
    """
    creates = calls.filter("verb = 'create'").select(
        "seq", "payload.*", has_valid_payload(kind).alias("valid")
    )
    first_creates = (
        creates.filter("valid").groupBy(*kind.key).agg(F.min("seq").alias("seq"))
    )
    new_keys = lookup_join(
        first_creates,
        _aggregate_key_matches(table, kind, first_creates),
        kind.key,
        "left_anti",
    )
    accepted_calls = materialize(new_keys.selectExpr("seq", "true AS wins"))
    outcomes = creates.join(accepted_calls, "seq", "left").selectExpr(
        "seq",
        *kind.key,
        "CASE WHEN wins THEN 'created' WHEN valid THEN 'already_exists' ELSE 'invalid' END status",
    )
    return WriteResult(
        creates.join(accepted_calls, "seq", "left_semi").drop("valid"), outcomes
    )


def update_records(table: DataFrame, kind: RecordKind, calls: DataFrame) -> WriteResult:
    """Set the editable field of every matching row from the last valid ``update`` for its key.

    Other payload fields are ignored. ``rows`` is the full table, with the number of ``updates``
    that matched each row. Each call's status is ``updated``, ``not_found`` or ``invalid``.
    """
    updates = _parse_call_keys(calls, kind, "update").withColumn(
        "valid", has_valid_payload(kind)
    )
    latest_updates = (
        updates.filter("valid")
        .dropna(subset=kind.key)
        .groupBy(*kind.key)
        .agg(
            max_by(f"payload.{kind.editable_field}", "seq").alias("new_value"),
            count("*").alias("updates"),
        )
    )
    candidates, unchanged = split_by_keys(table, latest_updates, kind.key)
    patched = (
        lookup_join(candidates, latest_updates, kind.key)
        .withColumn(kind.editable_field, coalesce("new_value", kind.editable_field))
        .selectExpr(*table.columns, "coalesce(updates, 0) AS updates")
    )
    rows = unchanged.withColumn("updates", lit(0).cast("bigint")).unionByName(patched)
    outcomes = lookup_join(
        updates, _aggregate_key_matches(table, kind, updates), kind.key
    ).selectExpr(
        "seq",
        "path_key",
        "CASE WHEN NOT valid THEN 'invalid' WHEN copies > 0 THEN 'updated' ELSE 'not_found' END"
        " AS status",
    )
    return WriteResult(rows, outcomes)


def delete_records(table: DataFrame, kind: RecordKind, calls: DataFrame) -> WriteResult:
    """Apply the first ``delete`` for each key, removing all matching rows.

    ``rows`` holds the remaining rows. Each call's status is ``deleted``, with the key columns and
    the number of rows ``removed``, or ``not_found``, with null keys and a count of 0.
    """
    deletes = _parse_call_keys(calls, kind, "delete")
    first_deletes = (
        deletes.dropna(subset=kind.key)
        .groupBy(*kind.key)
        .agg(F.min("seq").alias("seq"))
    )
    matched_deletes = first_deletes.join(
        _aggregate_key_matches(table, kind, first_deletes), list(kind.key)
    )
    outcomes = (
        deletes.select("seq", "path_key")
        .join(matched_deletes, "seq", "left")
        .selectExpr(
            "seq",
            "path_key",
            "IF(copies IS NULL, 'not_found', 'deleted') AS status",
            *kind.key,
            "coalesce(copies, 0) AS removed",
        )
    )
    candidates, unchanged = split_by_keys(table, first_deletes, kind.key)
    unmatched = lookup_join(
        candidates, first_deletes.drop("seq"), kind.key, "left_anti"
    )
    return WriteResult(unchanged.unionByName(unmatched), outcomes)
