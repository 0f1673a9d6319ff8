"""Maintain a fact table over a rolling window of file months.

It is an external Parquet table in the session catalog, partitioned by service and file month.
The partition folders are the source of truth: each is published atomically by a rename, and the
catalog is synced to them. Expired partitions move to ``_retired``, which readers skip, and cleanup
is left to the storage retention policy.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS
from cabledger.operators.layout import cluster_by_month
from cabledger.operators.zones import build_trip_fact
from cabledger.storage import Storage, staging_folder

PARTITION_COLUMNS = ("service_type", "file_month")

Partition = tuple[str, date]


@dataclass(frozen=True)
class WindowUpdate:
    """The months in which a window update added or retired a partition for any feed."""

    added: list[date]
    retired: list[date]


def update_fact_window(
    trips: DataFrame,
    lookup: DataFrame,
    table: str,
    location: str,
    window: Sequence[date],
) -> WindowUpdate:
    """Update ``table`` to hold fact rows for only the months in ``window``, creating it if needed.

    Only each feed's missing months are read, so a late-arriving file is loaded by the next update.
    Retained partitions are not rewritten, even if the table is missing from the catalog.
    """
    spark = trips.sparkSession
    storage = Storage(trips.sparkSession)
    existing = _list_stored_partitions(storage, location)
    is_missing = F.lit(False)
    for feed in FEEDS:
        missing_months = [
            month for month in window if (feed.name, month) not in existing
        ]
        is_missing |= (F.col("service_type") == feed.name) & F.col("file_month").isin(
            missing_months
        )

    with staging_folder(spark, location) as staging:
        # Shuffle before joining zone names, which would double the row size.
        new_rows = build_trip_fact(
            cluster_by_month(trips.filter(is_missing)), lookup, "file_month"
        )
        new_rows.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{staging}/rows")
        added = _list_stored_partitions(storage, f"{staging}/rows")
        for partition in added:
            storage.move(
                _get_partition_path(f"{staging}/rows", partition),
                _get_partition_path(location, partition),
            )

    retired = {(service, month) for service, month in existing if month not in window}
    schema_ddl = new_rows.schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {{location}}",
        location=storage.absolute(location),
    )
    _sync_catalog_partitions(spark, table, (existing | added) - retired)
    retired_root = f"{location}/_retired/{uuid.uuid4().hex}"
    for partition in retired:
        storage.move(
            _get_partition_path(location, partition),
            _get_partition_path(retired_root, partition),
        )
    return WindowUpdate(
        *(sorted({month for _, month in partitions}) for partitions in (added, retired))
    )


def _sync_catalog_partitions(
    spark: SparkSession, table: str, partitions: set[Partition]
) -> None:
    registered = {
        _parse_partition_path(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    spec_template = "PARTITION (service_type = '{}', file_month = '{}')"
    if to_add := [
        spec_template.format(*partition) for partition in partitions - registered
    ]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(to_add)}")
    if to_drop := [
        spec_template.format(*partition) for partition in registered - partitions
    ]:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(to_drop)}")


def _list_stored_partitions(storage: Storage, root: str) -> set[Partition]:
    return set(
        map(_parse_partition_path, storage.glob(f"{root}/service_type=*/file_month=*"))
    )


def _get_partition_path(root: str, partition: Partition) -> str:
    return "{}/service_type={}/file_month={}".format(root, *partition)


def _parse_partition_path(path: str) -> Partition:
    service, month = (part.partition("=")[2] for part in path.split("/")[-2:])
    return service, date.fromisoformat(month)
