"""Evaluate expensive expressions once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark inlines a projection's expressions, for example during predicate pushdown, so a parse
    would run once per reference. A generator acts as an optimisation barrier that prevents this.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
