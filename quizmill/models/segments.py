"""Behavioural segmentation of students using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct

from quizmill.operators.grading import score_answers
from quizmill.plans.scratch import materialize
from quizmill.sources.tables import read_quiz

FEATURES = ("accuracy", "retry_share", "pace")


def build_student_features(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each student's accuracy, retry share and pace (distinct timestamps per answer)."""
    return (
        score_answers(questions, answers.filter("usuario IS NOT NULL"))
        .groupBy("usuario")
        .agg(
            expr("count_if(correct) / count(*) AS accuracy"),
            expr("(count(*) - count(DISTINCT question_id)) / count(*) AS retry_share"),
            expr("count(DISTINCT datahora) / count(*) AS pace"),
        )
    )


def _standardise_features(students: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    summary = students.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURES, summary)
        if has_variance
    ]


def cluster_students(
    questions: DataFrame, answers: DataFrame, segments: int = 5
) -> DataFrame:
    """Add a ``segment`` to :func:`build_student_features` by k-means on standardised features."""
    students = materialize(build_student_features(questions, answers))
    scaled_features = _standardise_features(students)
    if not scaled_features:
        return students.withColumn("segment", lit(0))
    assembled = students.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=segments, predictionCol="segment", maxIter=100, tol=0.01, seed=0)
    return kmeans.fit(assembled).transform(assembled).drop("features")


def run_cluster_students(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster students into segments by accuracy, retry share and pace."""
    return cluster_students(*read_quiz(spark, data_dir), segments)
