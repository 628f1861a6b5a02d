"""Approximate aggregates from fixed-size sketches, for when exact ones would shuffle too much."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quizmill.functions.ratios import percent
from quizmill.operators.attempts import add_attempt_gaps
from quizmill.plans.joins import lookup_join
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_quiz, read_table

# Log2 of the HyperLogLog bucket counts; the standard errors are 1.6 % and 0.8 %.
_SMALL_HLL_LG_K = 12
_LARGE_HLL_LG_K = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000
_ROLLING_WINDOW_DAYS = (1, 7, 30)

# With this many counters, the count error is at most 3.5 / 16,384 (0.02 %) of all rows.
_MAX_TRACKED_QUESTIONS = 10_000
_MERGE_GROUPS = 256


def _student_hll_sketch(lg_k: int) -> Column:
    # Hash the names first: the sketch ignores empty strings, which are valid names.
    return hll_sketch_agg(when(col("usuario").isNotNull(), xxhash64("usuario")), lg_k)


def approx_question_participation(
    questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Count each question's answers and estimate its distinct students and participation rate."""
    totals = answers.groupBy("question_id").agg(
        count("*").alias("total_respostas"),
        hll_sketch_estimate(_student_hll_sketch(_SMALL_HLL_LG_K)).alias("students"),
    )
    total_students = answers.agg(
        hll_sketch_estimate(_student_hll_sketch(_LARGE_HLL_LG_K))
    )
    return (
        questions.select("question_id")
        .join(totals, "question_id", "left")
        .fillna(0, ["total_respostas", "students"])
        .withColumn("all_students", total_students.scalar())
        .withColumn("percentual_participacao", percent("students", "all_students"))
    )


def approx_gap_percentiles(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the seconds between attempts, by subject and difficulty.

    Each percentile is an observed gap with a rank error of at most 0.05 %.
    """
    gaps = add_attempt_gaps(answers).filter("segundos_resposta IS NOT NULL")
    dimensions = questions.select("question_id", "assunto", "dificuldade")
    quantiles = percentile_approx(
        "segundos_resposta", [*_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return (
        lookup_join(gaps, dimensions, ["question_id"], "inner")
        .groupBy("assunto", "dificuldade")
        .agg(
            count("*").alias("gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def daily_student_sketches(answers: DataFrame) -> DataFrame:
    """Return the answer count and a mergeable HLL sketch of students for each ``answer_day``."""
    return (
        answers.dropna(subset=["usuario", "datahora"])
        .groupBy(col("datahora").cast("date").alias("answer_day"))
        .agg(
            count("*").alias("total_respostas"),
            _student_hll_sketch(_LARGE_HLL_LG_K).alias("sketch"),
        )
    )


def rolling_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day active students from :func:`daily_student_sketches`."""

    def estimate_active_students(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(_ROLLING_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("answer_day", col("age")).alias("answer_day"))
        .agg(
            expr("sum(IF(age = 0, total_respostas, NULL)) AS total_respostas"),
            *map(estimate_active_students, _ROLLING_WINDOW_DAYS),
        )
        .filter("total_respostas IS NOT NULL")
    )


def approx_frequent_questions(
    answers: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the questions whose estimated share of all answers is at least ``min_share``.

    The error in a share is at most 0.0002, so the default finds every question with 0.2 % of the
    answers and none with less than 0.1 %. Sketches are merged in two stages to reduce the load on
    the final task.
    """
    sketches = (
        answers.filter("question_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(question_id, {_MAX_TRACKED_QUESTIONS}) AS sketch"
            ),
            count("*").alias("total_answers"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global sketch merge would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_QUESTIONS}) AS sketch"),
        F.sum("total_answers").alias("total_answers"),
    )
    return (
        merged.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_QUESTIONS}))"
        )
        .filter(col("count") >= col("total_answers") * min_share)
        .selectExpr(
            "item AS question_id", "count AS estimated_answers", "total_answers"
        )
    )


def run_approx_question_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many students have attempted each question."""
    return approx_question_participation(*read_quiz(spark, data_dir))


def run_approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between attempts, which are robust to clock errors."""
    return approx_gap_percentiles(*read_quiz(spark, data_dir))


def run_approx_rolling_active_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily student sketches and estimate daily, weekly and monthly active students."""
    sketches = daily_student_sketches(read_table(spark, data_dir, "answers"))
    return rolling_active_students(
        OutputFolder(spark, output_dir).save("daily_students", sketches)
    )


def run_approx_frequent_questions(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find the questions that account for a large share of all answers."""
    return approx_frequent_questions(read_table(spark, data_dir, "answers"), min_share)
