"""Load staged records into the warehouse and quarantine invalid ones.

The staged input is never modified. Instead, a drain finishes by recording each processed ``seq`` in
``drained_records``, and later drains skip those records. If a drain fails before that step, the
next one identifies the rows already written by their ``seq``. Drains are therefore idempotent and
safe to rerun, even after more records are staged or loaded rows are deleted.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quizmill.operators.staging import (
    decode_answers,
    decode_questions,
    held,
    filter_loadable,
    triage,
)
from quizmill.plans.concurrent import run_concurrently
from quizmill.schemas import ANSWER, ANSWER_FIELDS, QUESTION
from quizmill.sources.store import StoredTable
from quizmill.sources.tables import read_table
from quizmill.warehouse.tables import Warehouse

# Job entry points default to a fixed load time so that their output is reproducible.
DEFAULT_LOAD_TIME = datetime(2025, 7, 8)


def filter_new_records(
    table: StoredTable, records: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the ``records`` (a subset of ``staged``) whose ``seq`` is not yet in ``table``.

    The lower bound on ``seq`` is pushed down to the Parquet scan to skip files from older loads.
    """
    existing = table.read().filter(col("seq") >= staged.agg(F.min("seq")).scalar())
    return records.join(existing.select("seq"), "seq", "left_anti")


def _get_pending_records(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    return filter_new_records(warehouse.drained_records, staged, staged)


def _drain(
    staged: DataFrame,
    warehouse: Warehouse,
    decode: Callable[[DataFrame], DataFrame],
    load: Callable[[DataFrame], None],
) -> None:
    with triage(decode(_get_pending_records(staged, warehouse))) as (valid, invalid):
        run_concurrently(
            warehouse.spark,
            lambda: load(valid),
            lambda: warehouse.quarantine.append(
                filter_new_records(warehouse.quarantine, invalid, staged)
            ),
        )
        warehouse.drained_records.append(
            valid.select("seq").union(invalid.select("seq"))
        )


def drain_answers(
    staged: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    order: Sequence[str] = ("seq",),
) -> None:
    """Append the loadable staged answers, assigning ids by ``order``, and quarantine the rest."""

    def append_new_answers(answers: DataFrame) -> None:
        new_answers = filter_new_records(warehouse.answers, answers, staged)
        warehouse.append_answers(new_answers, load_time, order=order)

    warehouse.answers.create()
    _drain(staged, warehouse, decode_answers, append_new_answers)


def drain_questions(
    staged: DataFrame, warehouse: Warehouse, load_time: datetime | None = None
) -> None:
    """Upsert the loadable staged questions and quarantine the rest."""
    warehouse.questions.create()
    upsert = partial(warehouse.upsert_questions, load_time=load_time)
    _drain(staged, warehouse, decode_questions, upsert)


def quarantine_records(staged: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine invalid answers and questions and mark them drained; valid ones stay pending."""
    pending = _get_pending_records(staged, warehouse)
    invalid = held(decode_answers(pending)).unionByName(held(decode_questions(pending)))
    quarantined = warehouse.quarantine.append(
        filter_new_records(warehouse.quarantine, invalid, staged)
    )
    warehouse.drained_records.append(quarantined)


def retry_quarantined(
    warehouse: Warehouse, load_time: datetime | None = None
) -> DataFrame:
    """Load quarantined answers that are valid after filling a missing question id from their key.

    Returns one row per retried record: ``loaded`` with the typed answer, or ``held`` with the
    remaining failure reason. Answers are appended before they are removed from quarantine, so an
    interrupted run loses no data.
    """
    quarantined = warehouse.quarantine.read()
    repaired = decode_answers(quarantined, repair=True)
    recovered = filter_loadable(repaired)
    warehouse.append_answers(
        filter_new_records(warehouse.answers, recovered, quarantined), load_time
    )
    still_invalid = held(repaired).unionByName(held(decode_questions(quarantined)))
    still_quarantined = warehouse.quarantine.replace(still_invalid)
    return still_quarantined.selectExpr(
        "seq", "'held' AS status", "reason"
    ).unionByName(
        recovered.selectExpr("seq", "'loaded' AS status", *ANSWER_FIELDS),
        allowMissingColumns=True,
    )


def run_drain_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append the staged answers to a warehouse seeded from ``answers``."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.start_from(data_dir, [ANSWER])
    drain_answers(read_table(spark, data_dir, "staged_records"), warehouse, load_time)
    return warehouse.read_answers()


def run_drain_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Upsert the staged questions into a warehouse seeded from ``questions``."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.start_from(data_dir, [QUESTION])
    drain_questions(read_table(spark, data_dir, "staged_records"), warehouse, load_time)
    return warehouse.read_questions()


def run_quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged records and return each with its failure reason."""
    warehouse = Warehouse(spark, output_dir)
    quarantine_records(read_table(spark, data_dir, "staged_records"), warehouse)
    return warehouse.quarantine.read().select("seq", "record_key", "kind", "reason")


def run_retry_quarantined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine any new invalid records, then load the quarantined ones that can be repaired."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.start_from(data_dir, [ANSWER])
    quarantine_records(read_table(spark, data_dir, "staged_records"), warehouse)
    return retry_quarantined(warehouse)
