"""Skew-tolerant streaming joins and deduplication.

Adaptive query execution (AQE) handles skew in batch jobs but is unavailable in stateful streams.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline_outer,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from quizmill.plans.joins import lookup_join
from quizmill.plans.numbering import number_rows
from quizmill.plans.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_QUESTIONS_PER_BUCKET = 64
# An id and a kind code per question, plus header overhead for the row and its two arrays.
_BUCKET_BYTES = 12 * _QUESTIONS_PER_BUCKET + 128

_NUM_SALTS = 32
# Ids that differ only in these low bits share a salt, so answers loaded together, such as
# retries, stay colocated and compress well.
_NEIGHBOUR_BITS = 16


def _pack_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into a single value to prevent column pruning."""
    return array(struct(*columns))


def _size(df: DataFrame) -> int:
    return df.agg(expr("sum(octet_length(to_json(struct(*))))")).first()[0] or 0


def _join_salted(answers: DataFrame, questions: DataFrame, how: str) -> DataFrame:
    """Join on a salted key, replicating questions to spread their answers across tasks."""
    salted_df = questions.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return answers.join(salted_df.hint("merge"), ["question_id", "salt"], how)


def _with_kind(answers: DataFrame, kinds: DataFrame, budget_bytes: int) -> DataFrame:
    """Left join ``kind`` onto the answers from a lookup table with one row per question.

    The lookup table is packed into buckets of arrays. Buckets are broadcast up to ``budget_bytes``,
    and only answers in the remaining buckets are shuffled.
    """
    num_buckets = max(1, math.ceil(kinds.count() / _QUESTIONS_PER_BUCKET))
    bucket = pmod(xxhash64(col("question_id").cast("bigint")), num_buckets)
    in_budget = bucket < budget_bytes // _BUCKET_BYTES
    entries = collect_list(struct("question_id", "kind")).alias("entries")
    index = kinds.filter(in_budget).groupBy(bucket.alias("bucket")).agg(entries)
    index = materialize(
        index.selectExpr("bucket", "entries.question_id ids", "entries.kind kinds")
    )
    joined = (
        answers.filter(in_budget)
        .withColumn("bucket", bucket)
        .join(broadcast(index), "bucket", "left")
        .selectExpr(
            *answers.columns,
            "get(kinds, int(array_position(ids, question_id)) - 1) kind"
        )
    )
    if num_buckets * _BUCKET_BYTES <= budget_bytes:
        return joined
    return joined.unionByName(
        _join_salted(answers.filter(~in_budget), kinds.filter(~in_budget), "left")
    )


def join_questions(
    answers: DataFrame, questions: DataFrame, how: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Join streaming answers to a narrow, static questions table (``left`` or ``inner``).

    ``columns`` selects the answer columns to keep besides ``question_id``, and defaults to all.

    The questions table is broadcast if its measured size is small enough. Otherwise it is
    dictionary-encoded: questions that differ only by id share an integer ``kind`` code. At most
    ``MAX_BROADCAST_BYTES`` are broadcast. The remainder uses a salted join with packed columns,
    so all branches of a plan reuse one shuffle regardless of which columns they select.
    """
    columns = columns or answers.drop("question_id").columns
    if _size(questions) <= MAX_BROADCAST_BYTES:
        projected_answers = answers.select("question_id", *columns)
        return projected_answers.join(broadcast(questions), "question_id", how)

    salt = pmod(F.hash(shiftright("id", _NEIGHBOUR_BITS)), lit(_NUM_SALTS))
    answers = answers.select(
        "question_id", salt.alias("salt"), _pack_columns(columns).alias("answer")
    )
    payload = sort_array(collect_list(struct(*questions.drop("question_id").columns)))
    questions = materialize(
        questions.groupBy("question_id").agg(payload.alias("question"))
    )
    dictionary = materialize(
        number_rows(questions.select("question").distinct(), [], "kind")
    )
    budget_bytes = MAX_BROADCAST_BYTES - _size(dictionary)
    if budget_bytes < _BUCKET_BYTES:
        joined = _join_salted(answers, questions, how)
    else:
        kinds = lookup_join(questions, broadcast(dictionary), ["question"])
        kinds = materialize(kinds.selectExpr("question_id", "int(kind) AS kind"))
        joined = _with_kind(answers, kinds, budget_bytes).join(
            broadcast(dictionary), "kind", how
        )
    unpacked = joined.select("question_id", inline_outer("answer"), "question")
    return unpacked.select("question_id", *columns, inline_outer("question"))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream across all micro-batches and restarts.

    A streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so rows are first
    deduplicated map-side within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
