"""Zone lookup history. Each fetch is a full snapshot; a retried fetch produces duplicate rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabledger.feeds import LOOKUP_COLUMNS, TIMESTAMP
from cabledger.functions.literals import create_literal_table
from cabledger.operators.joins import materialize_lookup
from cabledger.operators.zones import (
    ROLE_KEYS,
    ZONE_ATTRIBUTES,
    with_zone_id,
    alias_zones_for_role,
)


def newest_fetch(fetches: DataFrame) -> DataFrame:
    """Return the latest snapshot of the lookup, deduplicated."""
    latest = fetches.agg(F.max("fetched_at").alias("fetched_at"))
    return (
        fetches.join(latest, "fetched_at", "left_semi")
        .select(*LOOKUP_COLUMNS)
        .distinct()
    )


def zone_history(fetches: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per zone version.

    A version spans consecutive fetches with the same attributes, and ends when the zone changes or
    is missing. ``valid_to`` is the time of the first fetch after it (exclusive), or null for the
    current version.
    """
    periods = _build_validity_periods(
        fetches.sparkSession, _collect_fetch_times(fetches)
    )
    zone_window = Window.partitionBy("locationid").orderBy("fetched_at")
    attributes = F.struct(*ZONE_ATTRIBUTES)
    is_consecutive = F.lag("next_fetched_at").over(zone_window) == F.col("fetched_at")
    is_same_version = is_consecutive & F.lag(attributes).over(zone_window).eqNullSafe(
        attributes
    )
    version_no = (
        F.sum(F.when(is_same_version, 0).otherwise(1)).over(zone_window).cast("int")
    )
    return (
        fetches.distinct()
        .join(periods, "fetched_at")
        .withColumn("version_no", version_no)
        .groupBy("locationid", "version_no", *ZONE_ATTRIBUTES)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_fetched_at", "fetched_at").alias("valid_to"),
        )
    )


def with_zones_as_of(trips: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each trip to the zone names from the latest fetch at or before its pickup time.

    Pickups before the first fetch use that fetch. A trip is dropped if its pickup time is null or
    either of its zone ids is missing from the matched fetch.
    """
    zones = materialize_lookup(with_zone_id(fetches.distinct()), "fetched-zones")
    trips = _with_effective_fetch(trips, _collect_fetch_times(fetches))
    for role, key in ROLE_KEYS.items():
        trips = trips.join(
            alias_zones_for_role(zones, role, "fetched_at"), ["fetched_at", key]
        )
    return trips


def _with_effective_fetch(trips: DataFrame, times: list[datetime]) -> DataFrame:
    """Run the as-of join as an equi-join on day, comparing trips only to fetches valid that day."""
    if not times:
        return trips.limit(0).withColumn("fetched_at", F.lit(None).cast(TIMESTAMP))
    days = F.sequence(
        F.to_date("fetched_at"), F.to_date(F.nvl("next_fetched_at", "fetched_at"))
    )
    periods = _build_validity_periods(trips.sparkSession, times).withColumn(
        "day", F.explode(days)
    )
    pickup = F.col("pickup_datetime")
    day = F.least(
        F.greatest(F.to_date(pickup), F.lit(times[0].date())), F.lit(times[-1].date())
    )
    has_started = F.col("is_first") | (F.col("fetched_at") <= pickup)
    has_not_ended = F.isnull("next_fetched_at") | (pickup < F.col("next_fetched_at"))
    return (
        trips.filter(pickup.isNotNull())
        .withColumn("day", day)
        .join(materialize_lookup(periods, "fetch-days"), "day")
        .filter(has_started & has_not_ended)
        .drop("day", "is_first", "next_fetched_at")
    )


def _collect_fetch_times(fetches: DataFrame) -> list[datetime]:
    return sorted(
        row.fetched_at for row in fetches.select("fetched_at").distinct().collect()
    )


def _build_validity_periods(spark: SparkSession, times: list[datetime]) -> DataFrame:
    return create_literal_table(
        spark,
        {"fetched_at": TIMESTAMP, "next_fetched_at": TIMESTAMP, "is_first": "boolean"},
        [
            (start, end, start == times[0])
            for start, end in zip(times, [*times[1:], None])
        ],
    )
