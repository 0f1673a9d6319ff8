"""Shared streaming infrastructure: checkpoints, exactly-once sinks and event-time helpers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabledger.functions.clock import DAY, months_late, to_epoch_seconds
from cabledger.session import temporary_settings
from cabledger.storage import COMMIT_MARKER, WRITE_COMMIT_MARKER, Storage

# State covers a few months of trips, so it is kept on disk in RocksDB with changelog checkpointing.
# Row count tracking is disabled because it costs a lookup per write. Session windows are merged
# before the shuffle, so a hot zone shuffles sessions rather than individual pickups.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
UNLOAD_STATE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


class StreamTable(ABC):
    """A table under ``root`` maintained by one streaming query with exactly-once semantics.

    The query's progress and state are checkpointed next to the table, so a new instance with the
    same ``root`` resumes where the previous one stopped.
    """

    # Output that waits for the watermark needs a no-data micro-batch to be emitted. For other
    # output, such a batch would only evict expired state, which the next micro-batch does anyway.
    waits_for_watermark = False

    def __init__(self, rows: DataFrame, root: str) -> None:
        self.spark = rows.sparkSession
        self.rows = rows
        self.folder = f"{root}/table"
        self.checkpoint = f"{root}/checkpoint"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the sink and output mode."""

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first start. If it exceeds the number of cores, an ``availableNow`` query unloads each
        partition's state store after its task, since open stores hold write buffers. This setting
        and ``STATE_SETTINGS`` are defaults that the session config can override.
        """
        defaults, num_cores = (
            dict(STATE_SETTINGS),
            self.spark.sparkContext.defaultParallelism,
        )
        if trigger.get("availableNow") and (state_partitions or 0) > num_cores:
            defaults |= UNLOAD_STATE_SETTINGS
        session_conf = self.spark.conf.getAll
        settings = {
            key: value for key, value in defaults.items() if key not in session_conf
        }
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            self.waits_for_watermark
        )
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self._writer().option("checkpointLocation", self.checkpoint)
        with temporary_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()


class AppendModeTable(StreamTable):
    """An append-only table written through Spark's transactional file sink."""

    waits_for_watermark = True

    def __init__(self, rows: DataFrame, root: str) -> None:
        super().__init__(rows, root)
        Storage(self.spark).make_folder(self.folder)

    def read(self) -> DataFrame:
        """Read all rows from committed micro-batches."""
        return self.spark.read.schema(self.rows.schema).parquet(self.folder)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.folder)


class UpdateModeTable(StreamTable):
    """A table written by an update-mode query, with one folder per micro-batch.

    Writes are idempotent: a retried micro-batch overwrites its own folder. If rows can be updated,
    ``keys`` lists their key columns, and readers get the latest version per key. Writes never
    modify rows from earlier micro-batches.
    """

    partition_by: str | None = None

    def __init__(self, rows: DataFrame, root: str, keys: Sequence[str] = ()) -> None:
        super().__init__(rows, root)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Read the latest version of each row from committed micro-batches."""
        markers = Storage(self.spark).glob(f"{self.folder}/batch=*/{COMMIT_MARKER}")
        reader = self.spark.read.schema(
            f"{self._shaped(self.rows).schema.toDDL()}, batch bigint"
        )
        if not markers:
            return reader.parquet().drop("batch")
        folders = [marker.rpartition("/")[0] for marker in markers]
        versions_df = reader.option("basePath", self.folder).parquet(*folders)
        if not self._keys:
            return versions_df.drop("batch")
        value_columns = (name for name in self.rows.columns if name not in self._keys)
        latest_values = [F.max_by(name, "batch").alias(name) for name in value_columns]
        return (
            versions_df.groupBy(self._keys)
            .agg(*latest_values)
            .select(self.rows.columns)
        )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self._store)

    def _shaped(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch before it is written. Returns it unchanged by default."""
        return batch_df

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = self._shaped(batch_df).write.options(**WRITE_COMMIT_MARKER)
        writer.parquet(self._batch_folder(batch_id), "overwrite", self.partition_by)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


def catch_up(
    tables: Sequence[StreamTable], state_partitions: int | None = None
) -> None:
    """Run the tables' queries concurrently until all available input is processed, then stop."""
    queries: list[StreamingQuery] = []
    try:
        for table in tables:
            queries.append(table.start(state_partitions, availableNow=True))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def is_recent() -> Column:
    """Return whether a pickup is in its file month or the previous one; false if it is null.

    Jobs that use pickup time as event time apply this filter first. Otherwise, one timestamp from
    a reset clock could advance the watermark by decades and make every valid trip late.
    """
    return months_late().between(0, 1).eqNullSafe(True)


def event_time(timestamp_column: str) -> Column:
    """Convert a ``timestamp_ntz`` to event time for watermarks and windows, in any time zone."""
    return F.timestamp_seconds(to_epoch_seconds(timestamp_column))


def event_day(day: Column) -> Column:
    """Return the :func:`event_time` of midnight at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)
