"""Warehouse tables: all loaded answers, each question's latest version, and quarantined records."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quizmill.functions.times import timestamp_or_now
from quizmill.plans.joins import latest_per_key
from quizmill.plans.numbering import number_rows
from quizmill.schemas import ANSWER, QUESTION, TABLE_SCHEMAS, RecordKind
from quizmill.sources.store import OutputFolder, StoredTable
from quizmill.sources.tables import has_table, read_table

# A row's position in the staging feed. Both fields are null for rows from other sources.
_LINEAGE_FIELDS = [
    StructField("seq", LongType()),
    StructField("poll_no", IntegerType()),
]
_REJECTION_FIELDS = [
    StructField("kind", StringType()),
    StructField("reason", StringType()),
]

_ANSWERS_SCHEMA = StructType([*TABLE_SCHEMAS["answers"], *_LINEAGE_FIELDS])
_QUESTIONS_SCHEMA = StructType([*TABLE_SCHEMAS["questions"], *_LINEAGE_FIELDS])
_QUARANTINE_SCHEMA = StructType([*TABLE_SCHEMAS["staged_records"], *_REJECTION_FIELDS])


def with_null_lineage(df: DataFrame) -> DataFrame:
    """Set the lineage columns to null to mark ``df`` as not sourced from the staging feed."""
    return df.withColumns({c.name: lit(None).cast(c.dataType) for c in _LINEAGE_FIELDS})


def merge_questions(questions: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the question ids and attributes after upserting ``edits``, without writing."""
    latest_edits = latest_per_key(edits, QUESTION.key).select(*QUESTION.fields)
    unchanged = questions.select(*QUESTION.fields).join(
        latest_edits, "question_id", "left_anti"
    )
    return unchanged.unionByName(latest_edits)


class Warehouse:
    """The ``answers``, ``questions`` and ``quarantine`` tables, stored under one directory.

    Load methods take a ``load_time`` for ``criado_em`` (the current time by default) and an
    optional ``load_id`` that makes the call idempotent.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = OutputFolder(spark, path)
        self.answers = self.folder.table("answers", _ANSWERS_SCHEMA)
        self.questions = self.folder.table("questions", _QUESTIONS_SCHEMA, QUESTION.key)
        self.quarantine = self.folder.table("quarantine", _QUARANTINE_SCHEMA)
        self.drained_records = self.folder.table("drained_records", "seq bigint")

    def table_of(self, kind: RecordKind) -> StoredTable:
        """Return the table that stores records of ``kind``."""
        return self.questions if kind is QUESTION else self.answers

    def create_tables(self, kinds: Collection[RecordKind] = (QUESTION, ANSWER)) -> None:
        """Create empty tables for ``kinds`` and the quarantine if they do not exist."""
        for table in (*map(self.table_of, kinds), self.quarantine):
            table.create()

    def create_questions(self, questions: DataFrame) -> None:
        """Create the questions table from ``questions`` if it does not exist."""
        self.questions.create(with_null_lineage(questions))

    def create_answers(self, answers: DataFrame) -> None:
        """Create the answers table from ``answers`` if it does not exist."""
        self.answers.create(with_null_lineage(answers))

    def start_from(
        self, data_dir: str, kinds: Collection[RecordKind] = (QUESTION, ANSWER)
    ) -> None:
        """Bootstrap missing tables for ``kinds`` from those available in ``data_dir``."""
        for kind in kinds:
            if has_table(self.spark, data_dir, kind.table):
                source_df = read_table(self.spark, data_dir, kind.table)
                self.table_of(kind).create(with_null_lineage(source_df))

    def read_questions(self) -> DataFrame:
        """Read the questions table without lineage columns."""
        return self.questions.read().select(*TABLE_SCHEMAS["questions"].names)

    def read_answers(self) -> DataFrame:
        """Read the answers table without lineage columns."""
        return self.answers.read().select(*TABLE_SCHEMAS["answers"].names)

    def rows_to_rewrite(self, kind: RecordKind, data_dir: str) -> DataFrame:
        """Read the table for ``kind``, falling back to ``data_dir`` if it does not exist yet.

        This lets jobs that overwrite the whole table skip the initial copy.
        """
        table = self.table_of(kind)
        if table.exists():
            return table.read()
        return with_null_lineage(read_table(self.spark, data_dir, kind.table))

    def rewrite(self, kind: RecordKind, df: DataFrame) -> DataFrame:
        """Overwrite the table for ``kind`` and return the stored rows without lineage columns.

        Extra columns in ``df`` are written and returned, but are not added to the table schema.
        """
        return self.folder.save(kind.table, df).drop(
            *(column.name for column in _LINEAGE_FIELDS)
        )

    def append_answers(
        self,
        answers: DataFrame,
        load_time: datetime | None = None,
        load_id: str | None = None,
        order: Sequence[str] = ("seq",),
    ) -> None:
        """Append typed answers without deduplicating, assigning consecutive ids in ``order``."""
        if not self.answers.has_load(load_id):
            answers_with_ids = add_id_and_load_time(
                answers, order, self._last_answer_id(), load_time
            )
            self.answers.append(answers_with_ids, load_id)

    def upsert_questions(
        self,
        edits: DataFrame,
        load_time: datetime | None = None,
        load_id: str | None = None,
        version: str = "seq",
    ) -> None:
        """Upsert each question's latest edit by ``version``, skipping edits with a stale ``seq``.

        Existing questions keep their ``id`` and ``criado_em``; new questions are assigned both.
        Only the changed rows are written.
        """
        if self.questions.has_load(load_id):
            return
        existing = self.questions.read().selectExpr(
            "question_id", "id AS old_id", "criado_em AS old_time", "seq AS old_seq"
        )
        changes = (
            latest_per_key(edits, QUESTION.key, version)
            .join(existing, "question_id", "left")
            .filter("old_seq IS NULL OR seq IS NULL OR seq > old_seq")
        )
        last_id = existing.agg(F.max("old_id")).first()[0] or 0
        # Nulls sort first, so new questions get the ids immediately after last_id.
        changes_with_ids = add_id_and_load_time(
            changes, ["old_id", "question_id"], last_id, load_time
        )
        preserved_columns = {
            "id": coalesce("old_id", "id"),
            "criado_em": expr("IF(old_id IS NULL, criado_em, old_time)"),
        }
        self.questions.append(changes_with_ids.withColumns(preserved_columns), load_id)

    def _last_answer_id(self) -> int:
        """Return the max id, or 0. Ids increase, so the scan stops at the latest non-empty load."""
        last_ids = (df.agg(F.max("id")).first()[0] for df in self.answers.read_writes())
        return next((last_id for last_id in last_ids if last_id is not None), 0)


def add_id_and_load_time(
    df: DataFrame, order: Sequence[str], last_id: int, load_time: datetime | None = None
) -> DataFrame:
    """Add a sequential ``id`` after ``last_id`` in ``order``, and the load time ``criado_em``."""
    numbered = number_rows(df, order, "id", start=last_id + 1)
    return numbered.withColumn("criado_em", timestamp_or_now(load_time))
