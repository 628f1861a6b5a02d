"""Data quality checks and cleanup for duplicates, orphans and nulls not rejected at load time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from quizmill.functions.keys import all_not_null
from quizmill.operators.staging import decode_answers, decode_questions, filter_loadable
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.schemas import ANSWER, ANSWER_FIELDS, ANSWER_KEY, OPTIONS
from quizmill.sources.tables import read_quiz, read_table
from quizmill.warehouse.tables import Warehouse


def compact_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate answers, keeping the first loaded row for each attempt.

    Adds ``copies``, the row count per key, and ``conflicting``, which is true if those rows differ
    in choice or timestamp. Rows with an incomplete key are never treated as duplicates.
    """
    null_key_discriminator = when(~all_not_null(ANSWER_KEY), col("id")).alias("loner")
    non_key_fields = struct(
        *(name for name in answers.columns if name not in ANSWER_KEY)
    )
    content = struct("alternativa_escolhida", "datahora")
    return (
        answers.groupBy(*ANSWER_KEY, null_key_discriminator)
        .agg(
            min_by(non_key_fields, "id").alias("first_copy"),
            count("*").alias("copies"),
            (F.min(content) != F.max(content)).alias("conflicting"),
        )
        .select(*ANSWER_KEY, "first_copy.*", "copies", "conflicting")
        .select(*answers.columns, "copies", "conflicting")
    )


def answer_quality_audit(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count total answers and failures of each data quality check per load day."""
    with_load_day = answers.withColumn("load_day", col("criado_em").cast("date"))
    known_questions = questions.selectExpr("question_id", "true AS known")
    failure_conditions = {
        "incomplete": ~all_not_null(ANSWER_FIELDS),
        "orphaned": expr("question_id IS NOT NULL AND known IS NULL"),
        "invalid_choice": ~col("alternativa_escolhida").isin(*OPTIONS),
        "late": expr("criado_em - datahora > INTERVAL 24 HOURS"),
        "from_future": expr("datahora > criado_em"),
    }
    daily_counts = (
        lookup_join(with_load_day, known_questions, ["question_id"])
        .groupBy("load_day")
        .agg(
            count("*").alias("total"),
            count_if(all_not_null(ANSWER_KEY)).alias("keyed"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    # Every row after the first for a complete key is a duplicate, so counting first occurrences
    # is enough to derive the duplicate count.
    first_occurrence_counts = (
        with_load_day.dropna(subset=ANSWER_KEY)
        .groupBy(*ANSWER_KEY)
        .agg(min_by("load_day", "id").alias("load_day"))
        .groupBy("load_day")
        .agg(count("*").alias("originals"))
    )
    return lookup_join(daily_counts, first_occurrence_counts, ["load_day"]).selectExpr(
        "load_day",
        "total",
        "incomplete",
        "orphaned",
        "invalid_choice",
        "keyed - coalesce(originals, 0) AS repeated",
        "late",
        "from_future",
    )


def summarize_orphan_answers(
    questions: DataFrame, answers: DataFrame, staged: DataFrame
) -> DataFrame:
    """Summarize answers per unknown question, flagging it ``pending`` if a drain would load it."""
    orphans = lookup_join(
        answers.filter("question_id IS NOT NULL"),
        questions.select("question_id"),
        ["question_id"],
        "left_anti",
    )
    summary = orphans.groupBy("question_id").agg(
        count("*").alias("total_respostas"),
        count_distinct("usuario").alias("students"),
        F.min("datahora").alias("first_answered"),
        F.max("datahora").alias("last_answered"),
    )
    pending = filter_loadable(decode_questions(staged)).selectExpr(
        "question_id", "true AS pending"
    )
    return summary.join(pending.distinct(), "question_id", "left").fillna(
        False, ["pending"]
    )


def reconcile_staged_answers(answers: DataFrame, staged: DataFrame) -> DataFrame:
    """Assign each loadable staged answer a ``verdict`` of ``new``, ``repeat`` or ``conflict``.

    A ``repeat`` matches a stored answer on key, choice and timestamp. A ``conflict`` has a matching
    key but no exact match. ``matched_id`` is the lowest id among the stored answers that it
    duplicates or conflicts with.
    """
    incoming = materialize(filter_loadable(decode_answers(staged)))
    key_matches = lookup_join(
        answers, incoming.select(*ANSWER_KEY).distinct(), ANSWER_KEY, "left_semi"
    )
    ids_by_content = materialize(
        key_matches.groupBy(*ANSWER_FIELDS).agg(F.min("id").alias("equal_id"))
    )
    ids_by_key = ids_by_content.groupBy(*ANSWER_KEY).agg(
        F.min("equal_id").alias("key_id")
    )
    match_status = (
        when(col("equal_id").isNotNull(), "repeat")
        .when(col("key_id").isNotNull(), "conflict")
        .otherwise("new")
    )
    return lookup_join(
        lookup_join(incoming, ids_by_content, ANSWER_FIELDS), ids_by_key, ANSWER_KEY
    ).select(
        "seq",
        *ANSWER_KEY,
        match_status.alias("verdict"),
        coalesce("equal_id", "key_id").alias("matched_id"),
    )


def run_compact_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the answers table with one row per attempt."""
    warehouse = Warehouse(spark, output_dir)
    compacted = compact_answers(warehouse.rows_to_rewrite(ANSWER, data_dir))
    return warehouse.rewrite(ANSWER, compacted)


def run_answer_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, orphaned, invalid, duplicate and late answers for each load day."""
    return answer_quality_audit(*read_quiz(spark, data_dir))


def run_orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown questions whose answers are excluded from the reports."""
    staged = read_table(spark, data_dir, "staged_records")
    return summarize_orphan_answers(*read_quiz(spark, data_dir), staged)


def run_reconcile_staged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify staged answers that duplicate or conflict with stored answers before loading."""
    staged = read_table(spark, data_dir, "staged_records")
    return reconcile_staged_answers(read_table(spark, data_dir, "answers"), staged)
