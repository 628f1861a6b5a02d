"""Base classes for streaming jobs: triggers, checkpointing and idempotent writes.

No job sets a watermark, because answers that arrive weeks late or with incorrect timestamps must
still be processed.
"""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quizmill.session import scoped_settings
from quizmill.sources.store import OutputFolder, StoredTable
from quizmill.sources.tables import read_stream

POLL_INTERVAL = "5 seconds"

# State is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that keeps its output tables and checkpoint in the same directory.

    Spark commits a batch only after :meth:`store` returns, and replays it after a failure.
    ``store`` passes the batch's load id to every write, which makes replays idempotent. Restarting
    a job with the same output directory resumes from its checkpoint.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output = OutputFolder(spark, output_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`store`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to call while the job is running."""

    def start(self, stream: DataFrame, *, continuous: bool = False) -> StreamingQuery:
        """Start the query. Poll indefinitely if ``continuous``, else process the available data."""
        trigger = (
            {"processingTime": POLL_INTERVAL} if continuous else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda df, batch_id: self.store(df, f"{self.name}-{batch_id}")
            )
            .option(
                "checkpointLocation", f"{self.output.path}/_checkpoints/{self.name}"
            )
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        with _START_LOCK, scoped_settings(self.spark, settings):
            return writer.start()

    def run(self, stream: DataFrame, *, continuous: bool = False) -> DataFrame:
        """Start the job, await termination and return its result."""
        self.start(stream, continuous=continuous).awaitTermination()
        return self.result()

    def follow(
        self, data_dir: str, table_name: str, *, continuous: bool = False
    ) -> DataFrame:
        """Read an input table as a file stream and :meth:`run` the job on it."""
        stream = read_stream(self.spark, data_dir, table_name, continuous=continuous)
        return self.run(stream, continuous=continuous)


class AggregatingJob(StreamJob):
    """A job that aggregates in Spark's state store and upserts the changed groups into a table."""

    output_mode = "update"
    columns: str
    key: tuple[str, ...]

    @property
    def table(self) -> StoredTable:
        """The output table for the aggregates emitted by :meth:`prepare`."""
        return self.output.table(self.name, self.columns, self.key)

    def upsert_groups(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        """Upsert the groups updated by a batch and return them, read back from storage."""
        if self.table.has_load(load_id):
            # The batch is already written, but must still be evaluated to update the state store.
            batch_df.count()
        return self.table.append(batch_df, load_id)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        self.upsert_groups(batch_df, load_id)

    def result(self) -> DataFrame:
        return self.table.read()
