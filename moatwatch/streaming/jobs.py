"""Base classes for streaming jobs with exactly-once semantics."""

from abc import ABC, abstractmethod
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moatwatch.folders import Folder
from moatwatch.session import session_settings
from moatwatch.sources.load_folders import Load, StoredTableJob
from moatwatch.sources.records import Exports
from moatwatch.task_sizes import bounded_tasks
from moatwatch.workspace import stage, temporary_folders

# State grows with the number of keys, so use RocksDB to keep it off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class SettingMismatchError(ValueError):
    """Raised when a job restarts with a different setting than its stored results were built with."""


class StreamingJob(ABC):
    """A resumable streaming job that stores its output and checkpoints under one directory."""

    # The kind of feed that the job consumes.
    reads = "events"

    # The parsed event column that defines the expected arrival order, if order matters.
    arrival_order: str | None = None

    # Attributes that affect the stored data, and so cannot change after the first run.
    fixed_settings: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Number of rows Spark reported as dropped by the watermark during ``catch_up``.
        self.behind_watermark = 0

    @classmethod
    def create(cls, spark: SparkSession, path: str, exports: Exports) -> Self:
        """Create the job with its default settings and any static tables it needs."""
        return cls(spark, path)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by output name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        self._pin_settings()
        with session_settings(self.spark, STATE_STORE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.path}/progress/{name}"
                )
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
                state_operators = (
                    op
                    for progress in query.recentProgress
                    for op in progress.stateOperators
                )
                self.behind_watermark += sum(
                    op.numRowsDroppedByWatermark for op in state_operators
                )
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def folder_writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a Parquet append writer. The sink's metadata log hides uncommitted batches."""
        return df.writeStream.format("parquet").option("path", f"{self.path}/{name}")

    def read_folder(self, name: str, schema: str) -> DataFrame:
        """Read the rows written by ``folder_writer``."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _pin_settings(self) -> None:
        """Persist each fixed setting in an empty marker file's name, or validate it if one exists."""
        folder = Folder(self.spark, f"{self.path}/settings")
        stored_settings = dict(
            name.split("=") for name in folder.names() if "=" in name
        )
        for name in self.fixed_settings:
            value = str(getattr(self, name))
            if name not in stored_settings:
                folder.publish_text(f"{name}={quote(value, safe='')}", "")
            elif (stored_value := unquote(stored_settings[name])) != value:
                raise SettingMismatchError(
                    f"{self.path} began with {name} {stored_value}, not {value}"
                )


class LiveTable(StoredTableJob, StreamingJob):
    """A streaming job that commits each micro-batch to its tables as one load.

    The batch ID is used as the load number, which makes writes idempotent: a batch that Spark
    replays after a restart is detected and skipped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        StreamingJob.__init__(self, spark, path)
        StoredTableJob.__init__(self, spark, f"{self.path}/tables")

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Apply a stateless reduction to one micro-batch, such as pre-aggregating counts."""
        return batch_df

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch returned by ``condense``."""
        load.write(self.table, batch_df)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.changes(stream_df).writeStream.outputMode(self.output_mode)
        return {self.table.name: writer.foreachBatch(self._publish)}

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folders():
            # Even a replayed batch must be evaluated, exactly once, for Spark to commit its state.
            # It is read back in the job's own session, where adaptive query execution is enabled.
            staged_df = stage(self.condense(batch_df), self.spark)
            if batch_id > self.folders.last_number():
                with bounded_tasks(staged_df), self.folders.load(batch_id) as load:
                    self.absorb(load, staged_df)
