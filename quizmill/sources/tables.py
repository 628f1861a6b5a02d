"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quizmill.schemas import QUESTION, TABLE_SCHEMAS
from quizmill.sources.files import Folder
from quizmill.sources.store import StoredTable

_DEFAULT_FILES_PER_BATCH = 1000
_UPSERT_KEYS = {"questions": QUESTION.key}


def _get_stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    return StoredTable(
        spark, f"{data_dir}/{name}", TABLE_SCHEMAS[name], _UPSERT_KEYS.get(name, ())
    )


def _has_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def _require_plain_files(spark: SparkSession, data_dir: str, name: str) -> None:
    if _get_stored_table(spark, data_dir, name).exists():
        raise ValueError(
            f"{data_dir}/{name} is a stored table, but a feed must be plain files"
        )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in a form that :func:`read_table` can read."""
    return (
        _has_files(spark, data_dir, name)
        or _get_stored_table(spark, data_dir, name).exists()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`quizmill.schemas.TABLE_SCHEMAS`.

    The source is the stored table ``<name>`` if another job wrote one, otherwise the Parquet file
    or directory ``<name>.parquet``. Reports can therefore read a load's output directory directly.
    """
    stored_table = _get_stored_table(spark, data_dir, name)
    if stored_table.exists():
        return stored_table.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_quiz(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``questions`` and ``answers`` tables."""
    return read_table(spark, data_dir, "questions"), read_table(
        spark, data_dir, "answers"
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = _DEFAULT_FILES_PER_BATCH,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a landing directory, as a stream.

    The path must exist unless ``continuous`` is set, in which case the stream waits for it.
    """
    _require_plain_files(spark, data_dir, name)
    if not continuous and not _has_files(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts a single-file path as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


class LandingFolder:
    """A landing directory, ``<name>.parquet``, that feeds batch and streaming jobs.

    ``schema`` may extend the schema of table ``name``; table readers ignore the extra columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        schema: StructType | None = None,
    ):
        _require_plain_files(spark, data_dir, name)
        self._spark = spark
        self._data_dir = data_dir
        self._name = name
        self._schema = schema or TABLE_SCHEMAS[name]
        self._path = f"{data_dir}/{name}.parquet"

    def read(self) -> DataFrame:
        """Read all rows currently in the landing directory."""
        paths = [self._path] if self._exists() else []
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if paths else df.limit(0)

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream."""
        return read_stream(self._spark, self._data_dir, self._name)

    def land(self, df: DataFrame) -> None:
        """Append ``df`` as new files. If it is empty, only ensure that the directory exists."""
        if not (self._exists() and df.isEmpty()):
            df.select(*self._schema.names).write.parquet(self._path, mode="append")

    def land_missing(self, df: DataFrame) -> None:
        """Append rows whose ``seq`` is not yet present, so an interrupted write can be resumed.

        Rows with the same ``seq`` go into one file, so they are written atomically.
        """
        self.land(df.join(self.read(), "seq", "left_anti").repartition("seq"))

    def _exists(self) -> bool:
        return _has_files(self._spark, self._data_dir, self._name)
