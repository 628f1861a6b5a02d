"""The staging store: records pending load, each with a string key and a map of string fields."""

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    size,
    split,
    struct,
    trim,
    try_element_at,
    when,
)

from quizmill.functions.keys import record_key
from quizmill.functions.parsing import parse_answer_time, parse_integer
from quizmill.operators.keyed import has_valid_payload
from quizmill.plans.joins import latest_per_key
from quizmill.plans.projection import compute_once
from quizmill.plans.scratch import cached
from quizmill.schemas import (
    ANSWER,
    ANSWER_FIELDS,
    QUESTION,
    QUESTION_ATTRIBUTES,
    TABLE_SCHEMAS,
    RecordKind,
)
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_table

_STAGED_COLUMNS = ("record_key", "record_fields")


def get_staged_field(name: str) -> Column:
    """Return a field of a staged record, or null if it is missing."""
    return col("record_fields")[name]


def scan_keyspace(records: DataFrame, prefix: str) -> DataFrame:
    """Keep rows whose ``record_key`` starts with ``prefix``. The filter is pushed down to Parquet."""
    return records.filter(col("record_key").startswith(prefix))


def encode_records(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Replace the typed fields with ``record_key`` and ``record_fields``; keep other columns."""
    entries = ", ".join(
        f"'{name}', CAST({name} AS STRING)" for name in kind.staged_fields
    )
    staged_columns = {
        "record_key": record_key(kind),
        "record_fields": expr(f"map({entries})"),
    }
    return records.withColumns(staged_columns).drop(*kind.fields)


def _decode(
    staged: DataFrame,
    kind: RecordKind,
    raw_fields: dict[str, Column],
    parsed_fields: dict[str, Column],
    parse_error_sql: str,
) -> DataFrame:
    records = scan_keyspace(staged, kind.prefix).filter("size(record_fields) > 0")
    is_complete = reduce(
        operator.and_, (column.isNotNull() for column in raw_fields.values())
    )
    reason = when(is_complete, expr(parse_error_sql)).otherwise("missing_field")
    string_fields = {
        name: column for name, column in raw_fields.items() if name not in parsed_fields
    }
    return (
        compute_once(records, parsed_fields)
        .withColumns({**string_fields, "kind": lit(kind.name), "reason": reason})
        .select(*staged.drop("kind", "reason").columns, *kind.fields, "kind", "reason")
    )


def decode_answers(staged: DataFrame, *, repair: bool = False) -> DataFrame:
    """Decode the non-empty staged answers, adding their typed fields, ``kind`` and ``reason``.

    ``reason`` is null if the record can be loaded; otherwise it is the first applicable error among
    ``missing_field``, ``bad_integer`` and ``bad_date``. With ``repair``, a missing question id is
    extracted from the key, indexing from the right because usernames may contain ``:``.
    """
    raw_fields = {name: get_staged_field(name) for name in ANSWER_FIELDS}
    if repair:
        segments = split("record_key", ":")
        id_from_key = when(size(segments) >= 4, try_element_at(segments, lit(-2)))
        raw_fields["question_id"] = coalesce(raw_fields["question_id"], id_from_key)
    parsed_fields = {
        "question_id": parse_integer(trim(raw_fields["question_id"]), "bigint"),
        "nro_tentativa": parse_integer(trim(raw_fields["nro_tentativa"]), "int"),
        "datahora": parse_answer_time(raw_fields["datahora"]),
    }
    parse_error_sql = """CASE
        WHEN question_id IS NULL OR nro_tentativa IS NULL THEN 'bad_integer'
        WHEN datahora IS NULL THEN 'bad_date'
    END"""
    return _decode(staged, ANSWER, raw_fields, parsed_fields, parse_error_sql)


def decode_questions(staged: DataFrame) -> DataFrame:
    """Decode questions as in :func:`decode_answers`, taking the id from the second key segment."""
    raw_fields = {name: get_staged_field(name) for name in QUESTION_ATTRIBUTES}
    question_id = parse_integer(expr("trim(split_part(record_key, ':', 2))"), "bigint")
    parse_error_sql = "IF(question_id IS NULL, 'bad_integer', NULL)"
    return _decode(
        staged, QUESTION, raw_fields, {"question_id": question_id}, parse_error_sql
    )


def filter_loadable(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded records without their raw staging columns."""
    return decoded.filter("reason IS NULL").drop(*_STAGED_COLUMNS, "kind", "reason")


def held(decoded: DataFrame) -> DataFrame:
    """Return the records that failed decoding, in their staged form and with the failure reason."""
    failed = decoded.filter("reason IS NOT NULL")
    return failed.select("seq", "poll_no", *_STAGED_COLUMNS, "kind", "reason")


@contextmanager
def triage(decoded: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the :func:`filter_loadable` and :func:`held` records, cached so decoding runs once."""
    raw_if_invalid = {
        name: expr(f"IF(reason IS NULL, NULL, {name})") for name in _STAGED_COLUMNS
    }
    with cached(decoded.withColumns(raw_if_invalid)) as cached_records:
        yield filter_loadable(cached_records), held(cached_records)


def get_current_records(staged: DataFrame) -> DataFrame:
    """Return the latest write per key, dropping keys whose latest write has no fields."""
    return latest_per_key(staged, ["record_key"]).filter("size(record_fields) > 0")


def list_records(staged: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the key and unvalidated string fields of every current record of the given kind."""
    records = get_current_records(scan_keyspace(staged, kind.prefix))
    return records.select(
        "record_key",
        *(get_staged_field(name).alias(name) for name in kind.staged_fields),
    )


def delete_all(staged: DataFrame, *kinds: RecordKind) -> DataFrame:
    """Return the current records, excluding all keys of the given kinds, even malformed ones."""
    for kind in kinds:
        staged = staged.filter(~col("record_key").startswith(kind.prefix))
    return get_current_records(staged)


def reset_store(
    staged: DataFrame, output: OutputFolder, *kinds: RecordKind
) -> DataFrame:
    """Write the result of :func:`delete_all`; count ``deleted`` and ``remaining`` keys per kind.

    The store in ``output`` is initialized from ``staged``. Later resets read the existing store.
    """
    store = output.table("staged_records", TABLE_SCHEMAS["staged_records"])
    if store.exists():
        staged = store.read()
    after = store.replace(delete_all(staged, *kinds))
    before = (
        staged.groupBy("record_key")
        .agg(expr("max_by(size(record_fields), seq) AS field_count"))
        .filter("field_count > 0")
    )
    keys = before.selectExpr("record_key", "false AS is_after").unionByName(
        after.selectExpr("record_key", "true AS is_after")
    )
    is_question = col("record_key").startswith(QUESTION.prefix)
    is_answer = col("record_key").startswith(ANSWER.prefix)

    def count_keys(kind_name: str, is_kind: Column) -> Column:
        remaining = count_if(is_kind & col("is_after"))
        deleted = count_if(is_kind & ~col("is_after")) - remaining
        return struct(
            lit(kind_name).alias("kind"),
            deleted.alias("deleted"),
            remaining.alias("remaining"),
        )

    counts_per_kind = array(
        count_keys(QUESTION.name, is_question),
        count_keys(ANSWER.name, is_answer),
        count_keys("other", ~is_question & ~is_answer),
    )
    return keys.agg(counts_per_kind.alias("counts")).select(inline("counts"))


def run_encode_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payload of every valid create call as a staged record, and list their fields."""

    def encode_creates(kind: RecordKind) -> DataFrame:
        calls = read_table(spark, data_dir, f"{kind.name}_calls")
        creates = calls.filter("verb = 'create'").filter(has_valid_payload(kind))
        records = creates.select(lit(kind.name).alias("kind"), "seq", "payload.*")
        return encode_records(records, kind)

    encoded = encode_creates(QUESTION).unionByName(encode_creates(ANSWER))
    stored = OutputFolder(spark, output_dir).save("encoded_records", encoded)
    fields = explode("record_fields").alias("field_name", "field_value")
    return stored.select("kind", "seq", "record_key", fields)


def run_scan_keyspace(
    spark: SparkSession, data_dir: str, *, prefix: str = "answer:"
) -> DataFrame:
    """List the fields of every record that is currently staged under a key prefix."""
    records = get_current_records(
        scan_keyspace(read_table(spark, data_dir, "staged_records"), prefix)
    )
    fields = explode("record_fields").alias("field_name", "field_value")
    return records.select("record_key", "seq", fields)


def run_decode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the typed answers that would be loaded from staging."""
    return filter_loadable(
        decode_answers(read_table(spark, data_dir, "staged_records"))
    )


def run_decode_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the typed question updates that would be applied from staging."""
    return filter_loadable(
        decode_questions(read_table(spark, data_dir, "staged_records"))
    )


def run_parse_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and parsed timestamp of each staged answer; invalid text parses to null."""
    return (
        scan_keyspace(read_table(spark, data_dir, "staged_records"), ANSWER.prefix)
        .select("seq", get_staged_field("datahora").alias("raw_text"))
        .filter("raw_text IS NOT NULL")
        .withColumn("datahora", parse_answer_time(col("raw_text")))
        .withColumn("iso_text", col("datahora").cast("string"))
    )


def run_list_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every question that is currently staged, with its key."""
    return list_records(read_table(spark, data_dir, "staged_records"), QUESTION)


def run_delete_all_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete all staged questions and answers, keep other keys, and return the counts."""
    staged = read_table(spark, data_dir, "staged_records")
    return reset_store(staged, OutputFolder(spark, output_dir), QUESTION, ANSWER)


def run_delete_all_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete all staged questions, keep their answers, and return the counts."""
    staged = read_table(spark, data_dir, "staged_records")
    return reset_store(staged, OutputFolder(spark, output_dir), QUESTION)


def run_delete_all_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete all staged answers, keep the questions, and return the counts."""
    staged = read_table(spark, data_dir, "staged_records")
    return reset_store(staged, OutputFolder(spark, output_dir), ANSWER)
