"""Helpers for writing small test tables and comparing query results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quizmill.schemas import TABLE_SCHEMAS

Record = Mapping[str, object]


def make_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_dataframe(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    """Build a DataFrame from records using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], *, ordered: bool = False
) -> None:
    """Assert that rows match within a float tolerance, ignoring order unless ``ordered``."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame,
    data_dir: str,
    sql: str,
    *,
    ordered: bool = False,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that ``df``, excluding the ``ignore`` columns, matches the reference SQL result."""
    columns, expected = query(data_dir, sql)
    assert [name for name in df.columns if name not in ignore] == columns
    assert_same_rows(rows(df, *columns), expected, ordered=ordered)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows scanned. It must be planned without adaptive execution."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive execution."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]
