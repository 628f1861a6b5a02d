"""Question version history and the effect of question edits on grades and ranks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, struct

from quizmill.operators.grading import is_graded_correct, matches_answer_key
from quizmill.operators.staging import decode_answers, decode_questions, filter_loadable
from quizmill.plans.joins import lookup_join
from quizmill.plans.numbering import number_rows
from quizmill.plans.ordered import (
    OrderedGroups,
    count_before,
    following,
    last_non_null,
    previous,
)
from quizmill.plans.scratch import materialize
from quizmill.reports.students import accuracy_order
from quizmill.schemas import QUESTION, QUESTION_ATTRIBUTES
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_quiz, read_table
from quizmill.warehouse.tables import merge_questions


def question_versions(questions: DataFrame, staged: DataFrame) -> DataFrame:
    """Build each question's SCD Type 2 history from its stored row and the edits that change it.

    A version is valid from ``from_seq`` (null for the stored row) until ``to_seq`` (null for the
    latest). ``key_changed`` flags versions whose answer key differs from the previous version's.
    """
    edits = filter_loadable(decode_questions(staged)).select("seq", *QUESTION.fields)
    entries = edits.unionByName(
        questions.select(*QUESTION.fields), allowMissingColumns=True
    )
    question_groups = OrderedGroups(entries, QUESTION.key, ["seq"])

    attributes = struct(*QUESTION_ATTRIBUTES)
    changes = question_groups.scan(entries, replaced=previous(attributes)).filter(
        ~attributes.eqNullSafe(col("replaced"))
    )
    versions = question_groups.scan(
        changes, earlier=count_before(lit(True)), to_seq=following(col("seq"))
    )
    return versions.selectExpr(
        "question_id",
        "CAST(earlier + 1 AS INT) AS version_no",
        "seq AS from_seq",
        "to_seq",
        *QUESTION_ATTRIBUTES,
        "earlier > 0 AND NOT (alternativa_correta <=> replaced.alternativa_correta) AS key_changed",
    )


def grade_as_of_arrival(questions: DataFrame, staged: DataFrame) -> DataFrame:
    """Grade each loadable staged answer against the answer key as of arrival and the latest key.

    Edits and answers are unioned into one timeline per question, so the cost is O(edits + answers)
    rather than the O(edits * answers) of joining each answer to all earlier edits.
    """
    edits = filter_loadable(decode_questions(staged)).selectExpr(
        "seq", "question_id", "alternativa_correta AS new_key"
    )
    answers = filter_loadable(decode_answers(staged)).select(
        "seq", "question_id", "alternativa_escolhida"
    )
    events = materialize(answers.unionByName(edits, allowMissingColumns=True))
    answer_events = (
        OrderedGroups(events, QUESTION.key, ["seq"])
        .scan(events, key_at_arrival=last_non_null(col("new_key")))
        .filter("new_key IS NULL")
    )
    answer_keys = (
        events.filter("new_key IS NOT NULL")
        .groupBy("question_id")
        .agg(max_by("new_key", "seq").alias("last_key"))
        .join(
            questions.select("question_id", "alternativa_correta"),
            "question_id",
            "full",
        )
    )
    return (
        lookup_join(answer_events, answer_keys, QUESTION.key)
        .withColumn("key_then", coalesce("key_at_arrival", "alternativa_correta"))
        .withColumn("key_now", coalesce("last_key", "alternativa_correta"))
        .select(
            "seq",
            "question_id",
            "key_then",
            "key_now",
            is_graded_correct(key="key_then").alias("correct_then"),
            is_graded_correct(key="key_now").alias("correct_now"),
        )
    )


def regrade_after_upsert(
    questions: DataFrame, answers: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return students whose totals change after the question upsert, with old and new ranks.

    Answers are graded against both the old and new answer keys in a single pass.
    """
    old_keys = questions.selectExpr(
        "question_id", "alternativa_correta AS old_key", "true AS known"
    )
    answer_keys = (
        merge_questions(questions, filter_loadable(decode_questions(staged)))
        .selectExpr("question_id", "alternativa_correta AS new_key")
        .join(old_keys, "question_id", "left")
    )
    student_totals = (
        lookup_join(answers, materialize(answer_keys), QUESTION.key, "inner")
        .groupBy("usuario")
        .agg(
            count("known").alias("total_before"),
            count_if(matches_answer_key(key="old_key")).alias("acertos_before"),
            count("*").alias("total_after"),
            count_if(matches_answer_key(key="new_key")).alias("acertos_after"),
        )
    )
    unranked_last = col("total_before") == 0
    ranked = number_rows(
        student_totals,
        [unranked_last, *accuracy_order("acertos_before", "total_before")],
        "rank_before",
    )
    ranked = number_rows(
        ranked, accuracy_order("acertos_after", "total_after"), "rank_after"
    )
    changed = ranked.filter(
        "total_before != total_after OR acertos_before != acertos_after"
    )
    return changed.selectExpr(
        "usuario",
        "total_before",
        "acertos_before",
        "IF(total_before > 0, rank_before, NULL) AS rank_before",
        "total_after",
        "acertos_after",
        "rank_after",
    )


def run_question_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each question's version history, since the warehouse keeps only the latest version."""
    staged = read_table(spark, data_dir, "staged_records")
    versions = question_versions(read_table(spark, data_dir, "questions"), staged)
    return OutputFolder(spark, output_dir).save("question_versions", versions)


def run_grade_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade staged answers against the question version as of arrival and the latest version."""
    staged = read_table(spark, data_dir, "staged_records")
    return grade_as_of_arrival(read_table(spark, data_dir, "questions"), staged)


def run_regrade_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the staged question edits would change student scores and ranks."""
    staged = read_table(spark, data_dir, "staged_records")
    return regrade_after_upsert(*read_quiz(spark, data_dir), staged)
