"""Read JSON files as bulk uploads to seed a warehouse from an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quizmill.plans.numbering import number_rows
from quizmill.schemas import RecordKind
from quizmill.sources.tables import read_table


def read_json_uploads(
    spark: SparkSession, path: str, *, first_seq: int, poll_no: int = 1
) -> DataFrame:
    """Read each file under ``path`` as one request body, sequenced by file name.

    The result has the columns of ``question_posts`` and ``answer_posts``. Each file is a JSON array
    parsed by a single task, so large exports should be split into many files.

    Sequence numbers start at ``first_seq``. The warehouse skips a previously seen number as a
    duplicate delivery, so new files need unused numbers.
    """
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    return number_rows(files_df, ["file_path"], "seq", start=first_seq).select(
        "seq", lit(poll_no).alias("poll_no"), col("value").alias("body")
    )


def read_posts(
    spark: SparkSession,
    data_dir: str,
    kind: RecordKind,
    path: str | None,
    first_seq: int | None,
) -> DataFrame:
    """Read uploads of ``kind`` from JSON at ``path`` if given, otherwise from ``data_dir``."""
    if path is None:
        return read_table(spark, data_dir, f"{kind.name}_posts")
    if first_seq is None:
        raise ValueError(
            "JSON files need first_seq, a request number that has not been used yet"
        )
    return read_json_uploads(spark, path, first_seq=first_seq)
