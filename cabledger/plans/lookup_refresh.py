"""Merge a newly fetched zone lookup snapshot into the stored lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import LOOKUP_COLUMNS
from cabledger.operators.zones import ZONE_ATTRIBUTES, with_zone_id
from cabledger.sinks.versioned import VersionedTable


def diff_lookup(stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return each id's ``merge_action`` with its new attributes, or its old ones if deleted."""
    attributes = F.struct(*ZONE_ATTRIBUTES)
    joined_df = stored_df.select("locationid", attributes.alias("old")).join(
        snapshot_df.select("locationid", attributes.alias("new")), "locationid", "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.equal_null("old", "new"), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(
        "locationid",
        action.alias("merge_action"),
        F.coalesce("new", "old").alias("latest"),
    ).select("locationid", "merge_action", "latest.*")


def refresh_lookup(
    table: VersionedTable, snapshot_id: str, snapshot_df: DataFrame
) -> DataFrame:
    """Insert, update and delete zones so the table matches ``snapshot_df``; return the changes."""
    changes = diff_lookup(table.read(), snapshot_df)

    def apply_changes(stored_df: DataFrame) -> DataFrame:
        to_remove = changes.filter("merge_action IN ('updated', 'deleted')")
        upserts = changes.filter("merge_action IN ('updated', 'inserted')").select(
            *LOOKUP_COLUMNS
        )
        return stored_df.join(to_remove, "locationid", "left_anti").unionByName(upserts)

    table.apply(snapshot_id, apply_changes)
    return changes


def with_affected_trips(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of trips that start or end in each changed zone, or 0 for unchanged zones."""
    zone_ids = F.array("pulocationid", F.nullif("dolocationid", "pulocationid"))
    trip_counts = (
        trips.select(F.explode(zone_ids).alias("zone_id")).groupBy("zone_id").count()
    )
    affected_count = F.when(F.col("merge_action") != "unchanged", F.col("count"))
    return (
        with_zone_id(changes)
        .join(trip_counts, "zone_id", "left")
        .select(*changes.columns, F.zeroifnull(affected_count).alias("affected_trips"))
    )
