"""Build and parse string keys for records.

A *path key* identifies a record within its kind: ``7`` for a question, ``ana:7:2`` for an answer.
A *record key* identifies it in the staging store: ``question:7`` or ``answer:ana:7:2``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from quizmill.schemas import RecordKind


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def _join_path_parts(parts: Iterable[Column]) -> Column:
    # `concat_ws` would skip a null part, but a key with a missing part must be null.
    tokens = [token for part in parts for token in (lit(":"), part.cast("string"))]
    return concat(*tokens[1:])


def path_key(kind: RecordKind, record: Column) -> Column:
    """Build the path key from a struct containing the key fields of ``kind``."""
    return _join_path_parts(record[name] for name in kind.key)


def record_key(kind: RecordKind) -> Column:
    """Build the record key from the key columns of ``kind``."""
    return _join_path_parts([lit(kind.name), *map(col, kind.key)])


def split_path_key(kind: RecordKind, path: Column) -> Column:
    """Parse ``path`` into a struct of typed key fields, or null if it does not round-trip.

    Non-canonical keys such as ``07`` and ``+7`` therefore match no record. Fields are split from
    the right, because a student's name may itself contain ``:``.
    """
    pattern = r"(?s)\A(.*)" + ":([^:]*)" * (len(kind.key) - 1) + r"\z"
    fields = {
        name: regexp_extract(path, pattern, group).try_cast(kind.schema[name].dataType)
        for group, name in enumerate(kind.key, start=1)
    }
    key = struct(*(value.alias(name) for name, value in fields.items()))
    return when(_join_path_parts(fields.values()) == path, key)


def student_sort_keys() -> list[Column]:
    """Return the tie-breakers for all rankings: lowercase name, then exact name, nulls last."""
    return [isnull("usuario"), lower("usuario"), col("usuario")]
