"""Ingest bulk uploads into the staging area, deduplicating to the first record per key."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when
from pyspark.sql.types import StructType

from quizmill.functions.parsing import parse_answer_time
from quizmill.operators.grading import grade_answers
from quizmill.operators.staging import (
    decode_answers,
    decode_questions,
    encode_records,
    get_staged_field,
    scan_keyspace,
)
from quizmill.operators.uploads import (
    filter_accepted_elements,
    list_validation_errors,
    parse_uploads,
)
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import first_per_key, lookup_join
from quizmill.plans.numbering import number_rows
from quizmill.plans.scratch import materialize
from quizmill.schemas import ANSWER, ANSWER_KEY, QUESTION, TABLE_SCHEMAS, RecordKind
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import LandingFolder, read_table

ELEMENT_KEY = ("seq", "pos")


class SubmissionResult(NamedTuple):
    """The ``elements`` of accepted requests, ``staged`` records and validation errors (``faults``)."""

    elements: DataFrame
    staged: DataFrame
    faults: DataFrame


def _stage_new_elements(
    created: DataFrame, kind: RecordKind, output: OutputFolder
) -> DataFrame:
    """Append the ``created`` elements not yet staged; return all staged records of this kind."""
    lineage_schema = StructType.fromDDL("request_seq bigint, pos int")
    schema = StructType([*TABLE_SCHEMAS["staged_records"], *lineage_schema])
    staging = LandingFolder(output.spark, output.path, "staged_records", schema)
    existing = staging.read()
    records = encode_records(created.withColumnRenamed("seq", "request_seq"), kind)
    new_records = records.join(
        scan_keyspace(existing, kind.prefix), lineage_schema.names, "left_anti"
    )
    last_seq = existing.agg(F.max("seq")).first()[0] or 0
    staging.land(
        number_rows(new_records, lineage_schema.names, "seq", start=last_seq + 1)
    )
    return scan_keyspace(staging.read(), kind.prefix)


def stage_uploads(
    posts: DataFrame, kind: RecordKind, output: OutputFolder
) -> SubmissionResult:
    """Stage the first element per key in ``posts`` for batch or streaming loads.

    Records are appended to ``staged_records.parquet``. Each gets a new ``seq`` in arrival order and
    references its source element by ``request_seq`` and ``pos``, so no element is staged twice.
    Validation errors are saved as ``refused_answer_posts`` or ``refused_question_posts``.
    """
    parsed = materialize(parse_uploads(posts, kind))
    elements = filter_accepted_elements(parsed)
    staged, errors = run_concurrently(
        output.spark,
        lambda: _stage_new_elements(
            first_per_key(elements, kind.key, ELEMENT_KEY), kind, output
        ),
        lambda: output.save(
            f"refused_{kind.name}_posts", list_validation_errors(parsed)
        ),
    )
    return SubmissionResult(elements, staged, errors)


def build_request_replies(
    accepted: DataFrame, outcomes: DataFrame, kind: RecordKind
) -> DataFrame:
    """Collect the ``created`` and ``rejected`` keys of each accepted request, in element order.

    The collected arrays are bounded by the size of the request, which already fit in a single row.
    """

    def collect_keys(status: str) -> Column:
        entry = struct("pos", struct(*kind.key).alias("key"))
        return sort_array(collect_list(when(col("status") == status, entry)))["key"]

    return (
        accepted.join(outcomes, "seq", "left")
        .groupBy("seq")
        .agg(
            collect_keys("created").alias("created"),
            collect_keys("already_exists").alias("rejected"),
        )
    )


def submit(posts: DataFrame, kind: RecordKind, output: OutputFolder) -> DataFrame:
    """Run :func:`stage_uploads`, write the replies and return the ``status`` of every element.

    An element is ``created`` if it is the first for its key and ``already_exists`` otherwise. A
    request with any validation error produces a single ``invalid`` row at ``pos`` 0.
    """
    elements, staged, errors = stage_uploads(posts, kind, output)
    statuses = staged.selectExpr("request_seq AS seq", "pos", "'created' AS status")
    outcomes = _with_status(elements.select(*ELEMENT_KEY, *kind.key), statuses)
    accepted = posts.select("seq").join(errors, "seq", "left_anti")
    output.save(f"{kind.name}_replies", build_request_replies(accepted, outcomes, kind))

    invalid_requests = errors.selectExpr(
        "seq", "0 AS pos", "'invalid' AS status"
    ).distinct()
    return outcomes.unionByName(invalid_requests, allowMissingColumns=True)


def _with_status(elements: DataFrame, statuses: DataFrame) -> DataFrame:
    # Join on the element key rather than the record key to avoid skew from hot keys.
    return elements.join(statuses, list(ELEMENT_KEY), "left").fillna(
        "already_exists", ["status"]
    )


def stage_answers_per_poll(elements: DataFrame) -> DataFrame:
    """Return the answers that get staged when the staging area is drained after every poll.

    Each poll keeps the first element per key. If its timestamp parses, its ``status`` is ``loaded``
    and the key can be staged again later. Otherwise it is ``held`` and blocks the key permanently.
    """
    deduplicated = first_per_key(
        elements, [*ANSWER_KEY, "poll_no"], ELEMENT_KEY
    ).withColumn(
        "status",
        when(parse_answer_time(col("datahora")).isNull(), "held").otherwise("loaded"),
    )
    held_by_key = deduplicated.filter("status = 'held'").groupBy(*ANSWER_KEY)
    with_held_poll = lookup_join(
        deduplicated, held_by_key.agg(F.min("poll_no").alias("held_in")), ANSWER_KEY
    )
    return with_held_poll.filter("held_in IS NULL OR poll_no <= held_in").drop(
        "held_in"
    )


def answer_outcomes_per_poll(elements: DataFrame) -> DataFrame:
    """Add the ``status`` from :func:`stage_answers_per_poll`, defaulting to ``already_exists``."""
    return _with_status(
        elements, stage_answers_per_poll(elements).select(*ELEMENT_KEY, "status")
    )


def run_submit_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and stage the uploaded questions, and return the status of every element."""
    posts = read_table(spark, data_dir, "question_posts")
    return submit(posts, QUESTION, OutputFolder(spark, output_dir))


def run_submit_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and stage the uploaded attempts, and return the status of every element."""
    posts = read_table(spark, data_dir, "answer_posts")
    return submit(posts, ANSWER, OutputFolder(spark, output_dir))


def run_submit_and_grade_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage both kinds of upload, then grade the staged answers against the staged questions."""
    output = OutputFolder(spark, output_dir)
    questions = stage_uploads(
        read_table(spark, data_dir, "question_posts"), QUESTION, output
    )
    answers = stage_uploads(read_table(spark, data_dir, "answer_posts"), ANSWER, output)
    graded = grade_answers(
        decode_questions(questions.staged), decode_answers(answers.staged)
    )
    raw_timestamp = get_staged_field("datahora").alias("datahora")
    return graded.select(
        "record_key", *ANSWER_KEY, "alternativa_escolhida", raw_timestamp, "is_correct"
    )
