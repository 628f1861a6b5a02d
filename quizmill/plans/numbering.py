"""Row numbering and range expansion without a single-partition stage."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from quizmill.plans.scratch import checkpoint
from quizmill.session import get_shuffle_partitions

# `monotonically_increasing_id` holds the position within a partition in its lower 33 bits.
_POSITION_BITS = 33
_RANGE_BLOCK_SIZE = 10_000


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort ``df`` by a total, ascending ``order`` and add consecutive row numbers from ``start``.

    If ``order`` is empty, rows are numbered in their existing order without being shuffled.

    A global ``row_number`` runs in a single task. Instead, rows are range-partitioned and numbered
    within each partition, and only the partition sizes are collected to compute offsets. The
    checkpoint ensures that the counts and the result use the same partitions.
    """
    # A sort evaluates its expressions in every comparison, so project them to columns first.
    sort_cols = [f"_key_{index}" for index in range(len(order))]
    if sort_cols:
        df = (
            df.select("*", *order)
            .toDF(*df.columns, *sort_cols)
            .orderBy(*sort_cols)
            .drop(*sort_cols)
        )
    with_ids = checkpoint(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    position = col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    return with_ids.withColumn(
        output_col, get(expr(f"array({offsets})"), partition_id) + position
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``; requires ``first <= last``.

    Ranges are split into blocks and repartitioned, so a long range is expanded by many tasks.
    """
    block_start = col("_block")
    blocks = df.withColumn(
        "_block", explode(sequence(first, last, lit(_RANGE_BLOCK_SIZE)))
    )
    block_values = sequence(
        block_start, least(block_start + (_RANGE_BLOCK_SIZE - 1), last)
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    return repartitioned.withColumn(output_col, explode(block_values)).drop("_block")
