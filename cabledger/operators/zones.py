"""The zone lookup as a role-playing dimension for trip pickups and dropoffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import COMMON_COLUMNS, INT
from cabledger.functions.fields import parse_field
from cabledger.operators.joins import broadcast_if_small, materialize_lookup

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ROLE_KEYS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
ROUTE_COLUMNS = tuple(ROLE_KEYS.values())
FACT_COLUMNS = (
    *(name for name in COMMON_COLUMNS if name not in ROUTE_COLUMNS),
    "service_type",
    *(f"{role}_{attribute}" for role in ROLE_KEYS for attribute in ZONE_ATTRIBUTES),
)


def has_route() -> Column:
    """Return whether both zone ids of a trip are non-null, even if they are not in the lookup."""
    return F.isnotnull("pulocationid") & F.isnotnull("dolocationid")


def with_zone_id(lookup: DataFrame) -> DataFrame:
    """Parse ``locationid`` as an integer ``zone_id``; invalid ids become null and match no trip."""
    return lookup.withColumn("zone_id", parse_field("locationid", INT))


def alias_zones_for_role(zones: DataFrame, role: str, *extra_columns: str) -> DataFrame:
    """Alias ``zone_id`` to the join key for ``role`` and prefix each attribute with the role."""
    attributes = (f"{name} AS {role}_{name}" for name in ZONE_ATTRIBUTES)
    return zones.selectExpr(
        f"zone_id AS {ROLE_KEYS[role]}", *attributes, *extra_columns
    )


def with_zones(trips: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Enrich trips with the borough, zone and service zone of both pickup and dropoff.

    A trip is dropped if either zone id is null or unknown, unless ``how`` is ``"left"``.
    """
    zones = _prepare_zone_dimension(lookup)
    for role, key in ROLE_KEYS.items():
        trips = trips.join(alias_zones_for_role(zones, role), key, how)
    return trips


def with_zone_for_role(
    df: DataFrame, lookup: DataFrame, role: str, how: str = "inner"
) -> DataFrame:
    """Apply the :func:`with_zones` join for one role only, ``"pickup"`` or ``"dropoff"``."""
    return df.join(
        alias_zones_for_role(_prepare_zone_dimension(lookup), role),
        ROLE_KEYS[role],
        how,
    )


def build_trip_fact(
    trips: DataFrame, lookup: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the 23-column fact table, with zone names in place of ids, plus ``extra_columns``."""
    return with_zones(trips, lookup).selectExpr(*FACT_COLUMNS, *extra_columns)


def with_zone_labels(df: DataFrame, lookup: DataFrame, id_column: str) -> DataFrame:
    """Join the three zone attributes on ``id_column``, dropping unmatched rows.

    Downstream consumers of the exports expect the names ``prefix_borough`` and ``prefix_zone``.
    """
    labels = _prepare_zone_dimension(lookup).selectExpr(
        "zone_id", "borough AS prefix_borough", "zone AS prefix_zone", "service_zone"
    )
    return df.join(labels, F.col(id_column) == F.col("zone_id")).drop("zone_id")


def with_known_zone_ids(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``known_pickup`` and ``known_dropoff``: the zone id, or null if not in the lookup."""
    zones = _prepare_zone_dimension(lookup)
    for role, key in ROLE_KEYS.items():
        known_ids = zones.selectExpr(f"zone_id AS known_{role}")
        trips = trips.join(known_ids, F.col(key) == F.col(f"known_{role}"), "left")
    return trips


def with_loss_reason(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``loss_reason``, the first reason why :func:`with_zones` would drop a trip, if any."""
    reason = (
        F.when(F.isnull("pulocationid"), "null_pickup")
        .when(F.isnull("known_pickup"), "unknown_pickup")
        .when(F.isnull("dolocationid"), "null_dropoff")
        .when(F.isnull("known_dropoff"), "unknown_dropoff")
    )
    joined = with_known_zone_ids(trips, lookup)
    return joined.withColumn("loss_reason", reason).drop(
        "known_pickup", "known_dropoff"
    )


def _prepare_zone_dimension(lookup: DataFrame) -> DataFrame:
    """Add ``zone_id`` to the lookup and broadcast it if small.

    A lookup without input files is materialized first so that its size can be measured.
    """
    zones = with_zone_id(lookup)
    return (
        broadcast_if_small(zones)
        if lookup.inputFiles()
        else materialize_lookup(zones, "zones")
    )
