"""Revenue that is unattributed or ambiguously attributed in the report by zone name."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabledger.functions.clock import month_start
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.zones import with_known_zone_ids, with_zone_id, with_zones


def allocate_lost_revenue(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return monthly revenue per pickup zone, plus its share of revenue dropped by the zone joins.

    ``reported_total`` is the revenue in the report. ``recovered_total`` covers trips with a known
    pickup but an unknown dropoff. Trips with an unknown pickup are allocated as ``allocated_total``,
    pro rata by the origins of the month's other trips to the same destination; if there are none,
    they remain under a null zone. ``complete_total`` therefore sums to the revenue of all trips.
    """
    period_keys = ["service_type", "revenue_month"]
    routes = (
        with_known_zone_ids(trips, lookup)
        .withColumn("revenue_month", month_start("pickup_datetime"))
        .groupBy(*period_keys, "known_pickup", "known_dropoff")
        .agg(
            F.count("*").alias("trips"),
            F.sum(to_hundredths("total_amount")).alias("cents"),
        )
    )
    has_pickup = F.isnotnull("known_pickup")
    has_dropoff = F.isnotnull("known_dropoff")
    cents = F.col("cents")
    destination_window = Window.partitionBy("known_dropoff", *period_keys)
    unattributed_cents = F.sum(F.when(~has_pickup, cents)).over(destination_window)
    attributed_trips = F.sum(F.when(has_pickup, F.col("trips"))).over(
        destination_window
    )
    allocated_cents = unattributed_cents * F.col("trips") / attributed_trips
    components = {
        "reported": F.when(has_pickup & has_dropoff, cents),
        "recovered": F.when(has_pickup & ~has_dropoff, cents),
        "allocated": F.when(has_pickup, allocated_cents).when(
            attributed_trips.isNull(), cents
        ),
    }
    totals = {f"{name}_total": F.zeroifnull(F.sum(name)) for name in components}
    totals["complete_total"] = sum(totals.values())
    return (
        routes.withColumns(components)
        .groupBy(*period_keys, F.col("known_pickup").alias("pulocationid"))
        .agg(*(from_hundredths(total).alias(name) for name, total in totals.items()))
    )


def find_name_conflicts(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return zones with a missing or ambiguous name, with their reported trips and revenue.

    ``conflicts`` lists the problems: the zone is ``unnamed``; its name is ``shared`` with other
    ids, possibly ``across_boroughs``, so the report merges them; or another zone's name differs
    only in case or surrounding spaces (``respelled``), so the report shows two similar rows.
    ``name_share`` is the zone's share of the revenue reported under its name.
    """
    zone_totals = (
        with_zones(trips, lookup)
        .groupBy(F.col("pulocationid").alias("zone_id"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(to_hundredths("total_amount")).alias("cents"),
        )
    )
    name_window = Window.partitionBy("zone")
    normalized_name_window = Window.partitionBy(F.lower(F.trim("zone")))
    conflicts = F.concat_ws(
        ",",
        F.when(F.isnull("zone"), "unnamed"),
        F.when(_varies_over_window("zone_id", name_window), "shared"),
        F.when(_varies_over_window("borough", name_window), "across_boroughs"),
        F.when(_varies_over_window("zone", normalized_name_window), "respelled"),
    )
    name_total = F.sum("cents").over(name_window)
    return (
        with_zone_id(lookup)
        .filter("zone_id IS NOT NULL")
        .join(zone_totals, "zone_id", "left")
        .fillna(0, ["trips", "cents"])
        .select(
            F.col("zone_id").alias("locationid"),
            "borough",
            "zone",
            conflicts.alias("conflicts"),
            "trips",
            from_hundredths("cents").alias("total_amount"),
            F.when(name_total > 0, F.col("cents") / name_total).alias("name_share"),
        )
        .filter("conflicts != ''")
    )


def _varies_over_window(column: str, window: WindowSpec) -> Column:
    return F.min(column).over(window) != F.max(column).over(window)
