"""Parse and validate bulk uploads, whose bodies should be JSON arrays of records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from quizmill.functions.exact_json import validate_json_array_exact
from quizmill.functions.parsing import has_rounded_number, json_value, parse_json_array
from quizmill.plans.projection import compute_once
from quizmill.schemas import ANSWER, QUESTION, RecordKind
from quizmill.sources.tables import read_table


def _repartition_for_parsing(posts: DataFrame) -> DataFrame:
    """Repartition batch input to use all cores; a few splits of compressed JSON can be slow to parse."""
    cores = posts.sparkSession.sparkContext.defaultParallelism
    if posts.isStreaming or posts.rdd.getNumPartitions() >= cores:
        return posts
    return posts.repartition(cores, "seq")


def _validation_errors(kind: RecordKind) -> Column:
    def build_error(field_name: str, problem_sql: str) -> str:
        return f"named_struct('field_name', '{field_name}', 'problem', {problem_sql})"

    def build_field_errors(name: str) -> str:
        problem_sql = f"IF(sent.{name} IS NULL, 'missing', 'bad_value')"
        return f"IF({name} IS NULL, array({build_error(name, problem_sql)}), array())"

    return (
        when(col("bad_body"), array(expr(build_error("", "'bad_body'"))))
        .when(col("sent").isNull(), array(expr(build_error("", "'not_object'"))))
        .otherwise(concat(*(expr(build_field_errors(name)) for name in kind.fields)))
    )


def parse_uploads(posts: DataFrame, kind: RecordKind) -> DataFrame:
    """Return one row per array element: ``seq``, ``poll_no``, ``pos``, typed fields and ``faults``.

    ``pos`` is 1-based; a body that is not a JSON array produces a single row with ``pos`` 0.
    ``faults`` lists ``(field_name, problem)`` and is empty for a valid element. Bodies are parsed
    in Spark, falling back to Python only if Spark rejects the body or rounds an integer field.

    If an object has duplicate keys, the last value is used. Spark supports this only through a session
    config that is read at execution time, so this function enables it and does not restore it.
    """
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    variant_fields = ", ".join(f"{name}: variant" for name in kind.fields)
    bodies = compute_once(
        _repartition_for_parsing(posts), {"elements": parse_json_array(col("body"))}
    )
    needs_fallback = col("elements").isNull() | has_rounded_number(
        col("elements"), kind.schema
    )
    zipped_results = arrays_zip(
        coalesce("elements", array()).alias("element"),
        coalesce("judged", array()).alias("exact"),
    )
    elements = (
        bodies.withColumn(
            "judged",
            validate_json_array_exact(when(needs_fallback, col("body")), kind.schema),
        )
        .withColumn("bad_body", expr("elements IS NULL AND judged IS NULL"))
        .select(
            "seq",
            "poll_no",
            "bad_body",
            posexplode_outer(zipped_results).alias("index", "read"),
        )
        .filter("bad_body OR index IS NOT NULL")
        .withColumn("sent", col("read.element").try_cast(f"struct<{variant_fields}>"))
    )
    typed_fields = {
        field.name: json_value(col(f"sent.{field.name}"), field.dataType)
        for field in kind.schema
    }
    validated = coalesce(
        "read.exact", struct(*kind.fields, _validation_errors(kind).alias("faults"))
    )
    return compute_once(elements, typed_fields).select(
        "seq",
        "poll_no",
        expr("coalesce(index + 1, 0) AS pos"),
        inline(array(validated)),
    )


def filter_valid_elements(parsed: DataFrame) -> DataFrame:
    """Return the valid elements, even if other elements of the same request are invalid."""
    return parsed.filter("size(faults) = 0").drop("faults")


def list_validation_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per validation error: ``seq``, ``pos``, ``field_name`` and ``problem``."""
    return parsed.select("seq", "pos", inline("faults"))


def filter_accepted_elements(parsed: DataFrame) -> DataFrame:
    """Return the elements of valid requests. Any validation error rejects the entire request."""
    invalid_requests = parsed.filter("size(faults) > 0").select("seq").distinct()
    return parsed.join(invalid_requests, "seq", "left_anti").drop("faults")


def read_uploads(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    """Read the ``question_posts`` or ``answer_posts`` table and apply :func:`parse_uploads`."""
    return parse_uploads(read_table(spark, data_dir, f"{kind.name}_posts"), kind)


def run_load_questions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded JSON into typed questions, skipping individual invalid elements."""
    return filter_valid_elements(read_uploads(spark, data_dir, QUESTION)).drop(
        "poll_no"
    )


def run_load_answers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded JSON into typed answers, skipping individual invalid elements."""
    return filter_valid_elements(read_uploads(spark, data_dir, ANSWER)).drop("poll_no")


def run_validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors in the uploads by request, element and field."""

    def get_errors(kind: RecordKind) -> DataFrame:
        errors = list_validation_errors(read_uploads(spark, data_dir, kind))
        return errors.select(lit(kind.name).alias("kind"), "*")

    return get_errors(QUESTION).unionByName(get_errors(ANSWER))
