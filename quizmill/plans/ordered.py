"""Skew-tolerant window functions.

A window processes each group in a single task, which becomes a straggler when a guest account or a
warm-up question makes up a third of the table. :class:`OrderedGroups` detects skewed groups by
sampling and splits them into *slices* of consecutive rows. The window then runs per slice, and
values from the rest of the group are carried in from a summary with one row per slice. The result
always equals that of a plain window; the sample only affects how evenly the work is distributed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.quizmill.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = "25000"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated slice by slice.

    Attributes:
        value: The input expression.
        over: Applies the function to ``value`` within a slice, or to summaries across slices.
        summarise: Aggregates the values of one slice, given each row's sort position.
        merge: Combines the result within a slice with the value carried in from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _adjacent_row_scan(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> Scan:
    def merge(local: Column, carried: Column, window: WindowSpec) -> Column:
        return when(offset_fn(lit(True)).over(window), local).otherwise(carried)

    return Scan(
        value,
        lambda column, window: offset_fn(column).over(window),
        boundary_agg,
        merge,
    )


def previous(value: Column) -> Scan:
    """Build a ``lag`` scan: ``value`` in the previous row, or null in a group's first row."""
    return _adjacent_row_scan(value, lag, max_by)


def following(value: Column) -> Scan:
    """Build a ``lead`` scan: ``value`` in the next row, or null in a group's last row."""
    return _adjacent_row_scan(value, lead, min_by)


def last_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` in the group's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        merge=lambda local, carried, _: coalesce(local, carried),
    )


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the group's preceding rows; 0 if there are none."""
    return Scan(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_frame(window)), lit(0)
        ),
        summarise=lambda column, _: F.sum(column),
        merge=lambda local, carried, _: local + coalesce(carried, lit(0)),
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the group's preceding rows that satisfy ``condition``."""
    return sum_before(condition.cast("bigint"))


def with_count_below(
    df: DataFrame, output_col: str, sorted_values: Column, size: int, value: Column
) -> DataFrame:
    """Add a column counting the elements of ``sorted_values`` that are less than ``value``.

    ``sorted_values`` is a constant array of length ``size``. A null ``value`` gives 0. The binary
    search is unrolled so that it runs as generated code.
    """
    count = col(output_col)
    df = df.withColumns({"_sought": value, output_col: lit(0)})
    for step in (1 << bit for bit in reversed(range(size.bit_length()))):
        is_greater = col("_sought") > get(sorted_values, count + (step - 1))
        # The optimiser inlines these steps; a third reference to `count` would make that very slow.
        df = df.withColumn(output_col, count + when(is_greater, step).otherwise(0))
    return df.drop("_sought")


def _choose_slice_boundaries(positions: DataFrame) -> list[Row]:
    """Sample evenly spaced boundaries within each group that is larger than a slice.

    The sample size and the number of boundaries are bounded by the number of shuffle partitions,
    so they do not grow with the table.
    """
    spark = positions.sparkSession
    max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS)
    )
    row_count = positions.count()
    if row_count <= min_slice_rows:
        return []
    rows_per_slice = max(min_slice_rows, math.ceil(row_count / max_slices))
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    window = Window.partitionBy("position.group").orderBy("position.place")
    return (
        positions.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") % samples_per_slice == 0)
        .select("position.group", to_json("position").alias("json"))
        .collect()
    )


class OrderedGroups:
    """Totally ordered groups of rows, with skewed groups split into slices.

    The constructor eagerly counts and samples ``df``. The instance can then scan any DataFrame with
    the same key and order columns, so build it from the cheapest one, normally a stored table.

    Args:
        df: The DataFrame to sample for skewed groups.
        keys: The grouping columns; nulls group together.
        order: Expressions that order each group without ties, ascending with nulls first.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._keys = list(keys)
        self._order = list(order)
        group_hash = xxhash64(*keys)
        self._position = struct(
            group_hash.alias("group"), struct(*order).alias("place")
        )

        positions = df.select(self._position.alias("position"))
        boundaries = _choose_slice_boundaries(positions)
        self._cut_count = len(boundaries)
        self._is_hot = group_hash.isin({boundary.group for boundary in boundaries})
        # JSON is the only way to pass an array of structs as a single literal.
        as_json = lit(f"[{','.join(boundary.json for boundary in boundaries)}]")
        self._cuts = sort_array(
            from_json(as_json, ArrayType(positions.schema[0].dataType))
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan. Summaries of any skewed groups are computed eagerly.

        The result may include a helper column that lets a subsequent scan reuse the shuffle.
        """
        if not self._cut_count:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            columns = {
                name: scan.over(scan.value, window) for name, scan in scans.items()
            }
            return df.withColumns(columns)

        if _SLICE_COLUMN not in df.columns:
            position = when(self._is_hot, self._position)
            df = with_count_below(
                df, _SLICE_COLUMN, self._cuts, self._cut_count, position
            )
        slice_key = [*self._keys, _SLICE_COLUMN]
        window = Window.partitionBy(*slice_key).orderBy(*self._order)
        columns = {
            name: scan.merge(
                scan.over(scan.value, window), col(f"_carried.{name}"), window
            )
            for name, scan in scans.items()
        }
        # Summaries are few but may contain long strings. Materialize so Spark knows their size.
        carried = materialize(self._carried_into_slices(df, scans))
        sliced = lookup_join(df.repartition(*slice_key), carried, slice_key)
        return sliced.withColumns(columns).drop("_carried")

    def _carried_into_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Return one row of carry-in values per skewed-group slice, at most two per boundary."""
        position = struct(*self._order)
        aggs = [
            scan.summarise(scan.value, position).alias(name)
            for name, scan in scans.items()
        ]
        summaries = (
            df.filter(self._is_hot).groupBy(*self._keys, _SLICE_COLUMN).agg(*aggs)
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carried = [
            scan.over(col(name), window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            *self._keys, _SLICE_COLUMN, struct(*carried).alias("_carried")
        )
