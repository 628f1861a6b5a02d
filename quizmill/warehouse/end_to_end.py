"""End-to-end pipelines that load raw uploads into the warehouse and export reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quizmill.operators.staging import decode_questions, encode_records
from quizmill.operators.submission import (
    ELEMENT_KEY,
    stage_answers_per_poll,
    stage_uploads,
)
from quizmill.operators.uploads import (
    filter_accepted_elements,
    list_validation_errors,
    parse_uploads,
)
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import first_per_key, lookup_join
from quizmill.plans.scratch import materialize
from quizmill.reports.export import export_reports
from quizmill.schemas import ANSWER, QUESTION, RecordKind
from quizmill.sources.json_files import read_posts
from quizmill.warehouse.drain import (
    DEFAULT_LOAD_TIME,
    drain_answers,
    drain_questions,
    filter_new_records,
)
from quizmill.warehouse.tables import Warehouse


def _parse_accepted_elements(
    posts: DataFrame, kind: RecordKind, warehouse: Warehouse
) -> DataFrame:
    parsed = materialize(parse_uploads(posts, kind))
    warehouse.folder.save(f"refused_{kind.name}_posts", list_validation_errors(parsed))
    return filter_accepted_elements(parsed)


def load_question_posts(
    posts: DataFrame, warehouse: Warehouse, load_time: datetime | None = None
) -> None:
    """Load uploaded questions as if staging were drained after every poll.

    The first version of a question within a poll is kept, and later polls overwrite earlier ones.
    """
    elements = _parse_accepted_elements(posts, QUESTION, warehouse)
    latest_poll_first = -col("poll_no").cast("bigint")
    final_versions = first_per_key(
        elements, QUESTION.key, [latest_poll_first, *ELEMENT_KEY]
    )
    warehouse.upsert_questions(final_versions, load_time)


def load_answer_posts(
    posts: DataFrame, warehouse: Warehouse, load_time: datetime | None = None
) -> None:
    """Load uploaded answers as if staging were drained after every poll.

    An attempt resubmitted in a later poll is therefore loaded as a duplicate.
    """
    deduplicated = stage_answers_per_poll(
        _parse_accepted_elements(posts, ANSWER, warehouse)
    )
    staged = materialize(encode_records(deduplicated.drop("status"), ANSWER))
    drain_answers(staged, warehouse, load_time, order=["poll_no", *ELEMENT_KEY])


def _get_question_statuses(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify each staged question as ``inserted`` or ``overwritten``.

    Statuses are persisted because they can only be determined before the question is drained.
    """
    status_table = warehouse.folder.table(
        "question_statuses", "seq bigint, question_id bigint, status string"
    )
    existing = warehouse.questions.read().selectExpr(
        "question_id", "'overwritten' AS status"
    )
    pending = filter_new_records(status_table, decode_questions(staged), staged)
    status_table.append(
        pending.join(existing, "question_id", "left").fillna("inserted", ["status"])
    )
    return status_table.read()


def submit_and_drain(
    question_posts: DataFrame,
    answer_posts: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
) -> DataFrame:
    """Stage uploads in the warehouse directory, drain them, and return each record's load status.

    A question is ``inserted`` or ``overwritten``, and an answer ``appended`` or ``held``. ``seq``
    and ``pos`` identify the upload element; the other columns are read from the warehouse.
    """
    questions = stage_uploads(question_posts, QUESTION, warehouse.folder).staged
    answers = stage_uploads(answer_posts, ANSWER, warehouse.folder).staged
    statuses = _get_question_statuses(questions, warehouse)
    drain_answers(answers, warehouse, load_time)
    drain_questions(questions, warehouse, load_time)

    stored_questions = lookup_join(
        statuses, warehouse.read_questions().drop("id"), QUESTION.key
    )
    stored_answers = warehouse.answers.read().withColumn("status", lit("appended"))
    stored = stored_questions.unionByName(stored_answers, allowMissingColumns=True)
    return (
        questions.union(answers)
        .join(stored, "seq", "left")
        .selectExpr(
            "record_key",
            "request_seq AS seq",
            "pos",
            "coalesce(status, 'held') AS status",
            "id AS answer_id",
            "alternativa_escolhida",
            "datahora",
            "question_text",
            "alternativa_correta",
            "criado_em",
        )
    )


def run_submit_and_drain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
    question_files: str | None = None,
    answer_files: str | None = None,
    first_seq: int | None = None,
) -> DataFrame:
    """Stage uploads, drain them into a copy of the warehouse, and return each record's load status.

    Either upload table can be replaced by JSON array files, read as requests numbered from
    ``first_seq``.
    """
    question_posts = read_posts(spark, data_dir, QUESTION, question_files, first_seq)
    answer_posts = read_posts(spark, data_dir, ANSWER, answer_files, first_seq)
    warehouse = Warehouse(spark, output_dir)
    warehouse.start_from(data_dir)
    return submit_and_drain(question_posts, answer_posts, warehouse, load_time)


def run_posts_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    question_files: str | None = None,
    answer_files: str | None = None,
    first_seq: int | None = None,
) -> DataFrame:
    """Load all uploads into a warehouse, export the seven reports and return the final ranking.

    Either upload table can be replaced by JSON array files, read as requests numbered from
    ``first_seq``.
    """
    question_posts = read_posts(spark, data_dir, QUESTION, question_files, first_seq)
    answer_posts = read_posts(spark, data_dir, ANSWER, answer_files, first_seq)
    warehouse = Warehouse(spark, output_dir)
    warehouse.create_tables()
    run_concurrently(
        spark,
        lambda: load_question_posts(question_posts, warehouse),
        lambda: load_answer_posts(answer_posts, warehouse),
    )
    reports = export_reports(
        warehouse.read_questions(),
        warehouse.read_answers(),
        f"{warehouse.folder.path}/reports",
    )
    return reports["student_final_rank"].orderBy("rank_final")
