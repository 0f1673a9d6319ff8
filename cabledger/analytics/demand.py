"""Trip demand analytics by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS
from cabledger.functions.clock import (
    DAY,
    HOUR,
    from_epoch_seconds,
    has_plausible_duration,
    iso_weekday,
    to_epoch_seconds,
    trip_seconds,
)
from cabledger.functions.money import exact_sum, has_plausible_distance
from cabledger.operators.calendar import get_file_date_range
from cabledger.operators.zones import with_zone_id


def summarize_weekly_demand(zoned_trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and speed by service, pickup borough, weekday and hour.

    Average speed is total miles divided by total hours for trips with a plausible distance and
    duration.
    """
    is_plausible = has_plausible_duration() & has_plausible_distance()
    miles = exact_sum(F.when(is_plausible, F.col("trip_distance")))
    hours = F.sum(F.when(is_plausible, trip_seconds())) / HOUR
    return (
        zoned_trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "service_type",
            "pickup_borough",
            iso_weekday("pickup_datetime").alias("pickup_weekday"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.zeroifnull(F.sum("passenger_count")).alias("passengers"),
            (miles / hours).alias("avg_mph"),
        )
    )


def compute_service_shares(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pivot pickups and revenue by service for every row of the zone lookup."""
    filters = {feed.name: F.col("service_type") == feed.name for feed in FEEDS}
    metrics = {
        f"{name}_pickups": F.count_if(condition) for name, condition in filters.items()
    } | {
        f"{name}_revenue": exact_sum(F.when(condition, F.col("total_amount")))
        for name, condition in filters.items()
    }
    zone_metrics = trips.groupBy(F.col("pulocationid").alias("zone_id")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        with_zone_id(lookup)
        .join(zone_metrics, "zone_id", "left")
        .select(
            "locationid",
            "borough",
            "zone",
            *(F.zeroifnull(name).alias(name) for name in metrics),
            F.expr("green_pickups / (yellow_pickups + green_pickups) AS green_share"),
        )
    )


def compute_net_flows(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total since midnight."""
    events = trips.selectExpr(
        """stack(2, pulocationid, pickup_datetime, false,
                 dolocationid, dropoff_datetime, true) AS (locationid, moment, arrives)"""
    ).filter("locationid IS NOT NULL AND moment IS NOT NULL")
    epoch_hour = F.col("hour_no")
    net_flow = F.col("arrivals") - F.col("departures")
    epoch_day = F.floor(epoch_hour * HOUR / DAY)
    zone_day_window = Window.partitionBy("locationid", epoch_day).orderBy(epoch_hour)
    return (
        events.groupBy(
            "locationid", F.floor(to_epoch_seconds("moment") / HOUR).alias("hour_no")
        )
        .agg(
            F.count_if("arrives").alias("arrivals"),
            F.count_if(~F.col("arrives")).alias("departures"),
        )
        .select(
            "locationid",
            from_epoch_seconds(epoch_hour * HOUR).alias("hour_start"),
            "arrivals",
            "departures",
            net_flow.alias("net_flow"),
            F.sum(net_flow).over(zone_day_window).alias("day_balance"),
        )
    )


def detect_demand_spikes(
    trips: DataFrame, weeks: int = 8, factor: int = 3, min_pickups: int = 5
) -> DataFrame:
    """Find days when a zone's pickups exceed ``factor`` times its baseline for that weekday.

    The baseline is the mean over the preceding ``weeks`` weeks. Days without pickups count as 0,
    so a day is only evaluated if the files cover its entire lookback window.
    """
    date_range = get_file_date_range(trips).first()
    lookback_window = (
        Window.partitionBy("pulocationid", F.weekday("trip_date"))
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    first_eligible_date = F.date_add(
        F.lit(date_range.first_day).cast("date"), 7 * weeks
    )
    return (
        trips.filter("pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("pulocationid", F.to_date("pickup_datetime").alias("trip_date"))
        .agg(F.count("*").alias("pickups"))
        .withColumn("earlier", F.zeroifnull(F.sum("pickups").over(lookback_window)))
        .filter(
            F.col("trip_date").between(first_eligible_date, F.lit(date_range.last_day))
        )
        .filter(F.col("pickups") >= min_pickups)
        .filter(F.col("pickups") * weeks > F.col("earlier") * factor)
        .withColumn("usual_pickups", F.col("earlier") / weeks)
        .drop("earlier")
    )
