"""Change data capture (CDC) jobs for the key-value store, filtered by key prefix."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from quizmill.functions.times import timestamp_or_now
from quizmill.operators.staging import scan_keyspace
from quizmill.sources.tables import LandingFolder, read_table
from quizmill.streaming.job import AggregatingJob, StreamJob

# The key prefix for person records, and the number of five-second polls in a day.
PERSON_PREFIX = "pessoa:"
POLLS_PER_DAY = 17_280

# Event types that remove a key.
_DELETE_EVENTS = ("del", "expired")


class KeyChangeList(StreamJob):
    """Append each new value to a change log ordered by ``seq``, keeping nulls and duplicates.

    Args:
        spark: The Spark session.
        output_dir: The output directory for the change log.
        prefix: Only keys with this prefix are processed.
        transform: An optional transformation of the filtered events, for example to mask values.
            It must preserve the ``seq`` and ``record_value`` columns.
    """

    name = "changed_values"
    columns = "seq bigint, record_value string"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        prefix: str = PERSON_PREFIX,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, output_dir)
        self._prefix = prefix
        self._transform = transform
        self.table = self.output.table(self.name, self.columns)

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.table.create()
        events = scan_keyspace(stream, self._prefix)
        return events if self._transform is None else events.transform(self._transform)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        self.table.append(batch_df, load_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ChangeHistory(KeyChangeList):
    """A :class:`KeyChangeList` that adds a load timestamp and can be truncated between batches."""

    name = "history"
    columns = f"{KeyChangeList.columns}, criado_em timestamp_ntz"

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        super().store(batch_df.withColumn("criado_em", timestamp_or_now()), load_id)

    def clear(self, load_id: str | None = None) -> None:
        """Truncate the table once per ``load_id``. Replayed batches do not restore the rows."""
        self.table.clear(load_id)


class LatestKeyValues(AggregatingJob):
    """Maintain the latest value and change count for each key with a given prefix.

    Deleted keys remain in the state store and the table as tombstones, so an older, late-arriving
    event cannot restore them.
    """

    name = "latest_values"
    columns = "record_key string, record_value string, last_seq bigint, changes bigint, deleted boolean"
    key = ("record_key",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        prefix: str = PERSON_PREFIX,
    ):
        super().__init__(spark, output_dir)
        self._prefix = prefix

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = scan_keyspace(stream, self._prefix).dropDuplicates(["seq"])
        return events.groupBy("record_key").agg(
            max_by("record_value", "seq").alias("record_value"),
            F.max("seq").alias("last_seq"),
            count("*").alias("changes"),
            max_by(col("event_name").isin(*_DELETE_EVENTS), "seq").alias("deleted"),
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("NOT deleted").drop("deleted")


def run_stream_key_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = PERSON_PREFIX,
    continuous: bool = False,
) -> DataFrame:
    """Append the value of each person change event to the change log."""
    job = KeyChangeList(spark, output_dir, prefix)
    return job.follow(data_dir, "key_changes", continuous=continuous)


def run_stream_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = PERSON_PREFIX,
    continuous: bool = False,
) -> DataFrame:
    """Load each person change event into the history table with a load timestamp."""
    job = ChangeHistory(spark, output_dir, prefix)
    return job.follow(data_dir, "key_changes", continuous=continuous)


def run_change_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clear_after_poll: int = POLLS_PER_DAY,
) -> DataFrame:
    """Load history up to a poll, snapshot and truncate it, load the rest and return both snapshots.

    The first snapshot is persisted and each step is idempotent, so an interrupted run can resume.
    """
    changes = read_table(spark, data_dir, "key_changes")
    job = ChangeHistory(spark, output_dir)
    landing = LandingFolder(spark, f"{job.output.path}/landing", "key_changes")
    snapshot_table = job.output.table("history_before_clear", job.columns)
    is_before_clear = col("poll_no") <= clear_after_poll

    if not snapshot_table.exists():
        landing.land_missing(changes.filter(is_before_clear))
        snapshot_table.create(job.run(landing.stream()))
    job.clear("after_first_reading")
    landing.land_missing(changes)
    after_clear_df = job.run(landing.stream()).selectExpr(
        "'after_clear' AS reading", "*"
    )
    return (
        snapshot_table.read()
        .selectExpr("'before_clear' AS reading", "*")
        .union(after_clear_df)
    )


def run_stream_latest_key_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = PERSON_PREFIX,
    continuous: bool = False,
) -> DataFrame:
    """Replicate person records from the key-value store's change events, including deletes."""
    job = LatestKeyValues(spark, output_dir, prefix)
    return job.follow(data_dir, "key_changes", continuous=continuous)
