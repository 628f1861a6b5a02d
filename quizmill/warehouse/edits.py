"""Batch CRUD operations by key on the warehouse tables.

Jobs that modify a table write to the warehouse in their output directory, which is seeded from the
input table. The input is never modified.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quizmill.operators.keyed import (
    delete_records,
    get_records,
    insert_records,
    update_records,
)
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import lookup_join
from quizmill.schemas import ANSWER, QUESTION, QUESTION_ATTRIBUTES, RecordKind
from quizmill.sources.tables import read_table
from quizmill.warehouse.tables import Warehouse, add_id_and_load_time, with_null_lineage


def _read_calls(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    return read_table(spark, data_dir, f"{kind.name}_calls")


def run_get_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the question requested by each read call."""
    questions = read_table(spark, data_dir, "questions")
    results = get_records(questions, QUESTION, _read_calls(spark, data_dir, QUESTION))
    return results.select("seq", "path_key", "status", *QUESTION_ATTRIBUTES)


def run_get_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the answer requested by each read call and count the rows matching its key."""
    answers = read_table(spark, data_dir, "answers").drop("criado_em")
    return get_records(answers, ANSWER, _read_calls(spark, data_dir, ANSWER))


def run_insert_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert questions from create calls with a new id; return each outcome and the stored text."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create_questions(read_table(spark, data_dir, "questions"))
    questions = warehouse.read_questions()
    created, outcomes = insert_records(
        questions, QUESTION, _read_calls(spark, data_dir, QUESTION)
    )
    max_id = questions.agg(F.max("id")).first()[0] or 0
    warehouse.questions.append(
        with_null_lineage(add_id_and_load_time(created, ["seq"], max_id))
    )

    question_texts = warehouse.read_questions().select("question_id", "question_text")
    return lookup_join(outcomes, question_texts, QUESTION.key).selectExpr(
        *outcomes.columns, "IF(status = 'invalid', NULL, question_text) AS stored_text"
    )


def run_insert_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert answers from create calls with a new key, so that no attempt is loaded twice.

    Rows are appended to ``created_answers``. A key is new if it is absent from that table, from
    ``answers`` and from the warehouse in the output directory.
    """
    warehouse = Warehouse(spark, output_dir)
    schema = StructType([StructField("seq", LongType()), *ANSWER.schema])
    target_table = warehouse.folder.table("created_answers", schema)
    tables = (
        read_table(spark, data_dir, "answers"),
        warehouse.answers.read(),
        target_table.read(),
    )
    existing_keys = reduce(
        DataFrame.union, (table.select(*ANSWER.key) for table in tables)
    )
    created, outcomes = insert_records(
        existing_keys, ANSWER, _read_calls(spark, data_dir, ANSWER)
    )
    target_table.append(created)
    return outcomes


def _update(warehouse: Warehouse, data_dir: str, kind: RecordKind) -> DataFrame:
    calls = _read_calls(warehouse.spark, data_dir, kind)
    updated_rows, outcomes = update_records(
        warehouse.rows_to_rewrite(kind, data_dir), kind, calls
    )
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.rewrite(kind, updated_rows),
        lambda: warehouse.folder.save(f"{kind.name}_update_outcomes", outcomes),
    )
    return stored


def run_update_question_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply update calls to the question text and return the updated table."""
    return _update(Warehouse(spark, output_dir), data_dir, QUESTION)


def run_update_answer_choice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply update calls to the answer choices and return the updated table."""
    return _update(Warehouse(spark, output_dir), data_dir, ANSWER)


def _delete(warehouse: Warehouse, data_dir: str, kind: RecordKind) -> DataFrame:
    calls = _read_calls(warehouse.spark, data_dir, kind)
    remaining_rows, outcomes = delete_records(
        warehouse.rows_to_rewrite(kind, data_dir), kind, calls
    )
    warehouse.rewrite(kind, remaining_rows)
    return outcomes


def run_delete_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the questions matching the delete calls, without cascading to their answers."""
    return _delete(Warehouse(spark, output_dir), data_dir, QUESTION).drop("removed")


def run_delete_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the answers matching the delete calls, including duplicates."""
    return _delete(Warehouse(spark, output_dir), data_dir, ANSWER).drop(*ANSWER.key)
