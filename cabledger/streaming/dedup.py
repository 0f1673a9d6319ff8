"""Streaming deduplication of trips that a feed resends in the same or the next file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import COMMON_COLUMNS, TRIP_COLUMNS
from cabledger.functions.clock import month_of
from cabledger.functions.hashing import fingerprint
from cabledger.storage import Storage
from cabledger.streaming.inbox import drop_end_marker
from cabledger.streaming.job import (
    AppendModeTable,
    StreamTable,
    UpdateModeTable,
    is_recent,
)

RECORD_COLUMNS = ("service_type", *COMMON_COLUMNS)
# Two hashes keep the collision risk negligible, even across trillions of records.
FINGERPRINT_COLUMNS = ["identity_high", "identity_low"]
FINGERPRINT_STATE_SCHEMA = (
    "identity_high long, identity_low long, pickup_month date, batch long"
)


def first_copies(stream: DataFrame, root: str) -> StreamTable:
    """Deduplicate recent trips, writing each in the micro-batch in which it first arrives.

    Duplicates within a micro-batch are combined before the shuffle, keeping the earliest file
    month. The result is anti-joined against the stored fingerprints of earlier micro-batches.
    Fingerprints take 16 bytes per trip and are partitioned by pickup month, so a partition is never
    read again once trips for that month are no longer accepted.
    """
    return _DeduplicatedTable(drop_end_marker(stream).filter(is_recent()), root)


def trips_set_aside(stream: DataFrame, root: str) -> StreamTable:
    """Quarantine trips that cannot be deduplicated: too late, too early or missing a timestamp."""
    return AppendModeTable(drop_end_marker(stream).filter(~is_recent()), root)


class _DeduplicatedTable(UpdateModeTable):
    def __init__(self, rows: DataFrame, root: str) -> None:
        super().__init__(rows, root)
        self._memory = f"{root}/fingerprints"
        Storage(self.spark).make_folder(self._memory)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write fingerprints before trips, as their partitions show the months in the batch."""
        storage = Storage(self.spark)
        pickup_month = month_of("pickup_datetime").alias("pickup_month")
        hash_columns = [
            fingerprint(RECORD_COLUMNS, seed).alias(name)
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        ]
        month_paths = storage.glob(f"{self._memory}/pickup_month=*")
        (
            batch_df.select(*hash_columns, pickup_month, F.lit(batch_id).alias("batch"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._memory, "overwrite", ["pickup_month", "batch"])
        )
        affected_paths = (
            path for path in month_paths if storage.exists(f"{path}/batch={batch_id}")
        )
        reader = self.spark.read.schema(FINGERPRINT_STATE_SCHEMA).option(
            "basePath", self._memory
        )
        seen_df = reader.parquet(*affected_paths).filter(F.col("batch") < batch_id)

        new_trips_df = (
            batch_df.groupBy(*RECORD_COLUMNS)
            .agg(F.min("file_month").alias("file_month"))
            .select("*", *hash_columns)
            .join(_deduplicate_fingerprints(seen_df), FINGERPRINT_COLUMNS, "left_anti")
        )
        super()._store(new_trips_df.select(*TRIP_COLUMNS), batch_id)


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Deduplicate fingerprints, dropping duplicates within each task before the shuffle.

    Unlike ``distinct``, this shares its sort with the downstream join and builds no hash table.
    """
    row_number = F.row_number().over(
        Window.partitionBy(FINGERPRINT_COLUMNS).orderBy(FINGERPRINT_COLUMNS)
    )
    return (
        fingerprints_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .select(FINGERPRINT_COLUMNS)
    )
