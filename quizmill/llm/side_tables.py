"""Helpers for materializing and broadcasting narrow intermediate tables used in joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quizmill.plans.scratch import materialize
from quizmill.session import get_shuffle_partitions

MAX_BROADCAST_VALUES = 1_000_000

_PARTITION_REDUCTION_FACTOR = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of ids and hashes, and add a broadcast hint if it is small.

    If the table is too large or broadcasting is disabled, Spark uses a shuffle join.
    """
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if broadcast_enabled and df.count() * len(df.columns) <= MAX_BROADCAST_VALUES:
        return broadcast(df)
    return df


def materialize_side_table(df: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width columns and apply :func:`broadcast_if_small`.

    Coalesces first: the shuffle partition count is sized for text and would produce too many
    small files for a narrow table.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // _PARTITION_REDUCTION_FACTOR,
    )
    return broadcast_if_small(materialize(df.coalesce(num_partitions)))
