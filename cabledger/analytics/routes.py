"""Zone-to-zone traffic analytics. ``zoned_trips`` arguments are trips enriched with zone names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    has_plausible_duration,
    iso_weekday,
    month_start,
    trip_seconds,
)
from cabledger.functions.money import exact_mean, exact_sum
from cabledger.operators.order_statistics import (
    quantile_position,
    order_statistics,
    value_counts,
)
from cabledger.operators.zones import ROUTE_COLUMNS, has_route

AIRPORT = "Airport"
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
DURATION_PERCENTILES = (50, 90, 99)


def summarize_airport_flows(zoned_trips: DataFrame) -> DataFrame:
    """Aggregate monthly traffic to and from each airport by origin or destination borough.

    A trip between two airports counts for both.
    """
    endpoints = zoned_trips.selectExpr(
        """stack(2, pulocationid, 'from', dropoff_borough, pickup_service_zone,
                 dolocationid, 'to', pickup_borough, dropoff_service_zone)
           AS (airport_id, direction, other_borough, service_zone)""",
        "pickup_datetime",
        "total_amount",
        "fare_amount",
    )
    return (
        endpoints.filter(F.col("service_zone") == AIRPORT)
        .withColumn("revenue_month", month_start("pickup_datetime"))
        .groupBy("airport_id", "direction", "other_borough", "revenue_month")
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("total_amount"),
            exact_mean("fare_amount").alias("avg_fare"),
        )
    )


def build_origin_destination_table(zoned_trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by origin-destination pair and rank destinations per origin."""
    origin_window = Window.partitionBy("pulocationid")
    rank_window = origin_window.orderBy(F.desc("trips"), "dolocationid")
    return (
        zoned_trips.groupBy(*ROUTE_COLUMNS, "pickup_zone", "dropoff_zone")
        .agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount")
        )
        .withColumns(
            {
                "origin_share": F.col("trips") / F.sum("trips").over(origin_window),
                "destination_rank": F.row_number().over(rank_window),
            }
        )
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of plausible trip durations by route and weekday rush-hour flag."""
    group_cols = [*ROUTE_COLUMNS, "rush_hour"]
    is_rush_hour = (iso_weekday("pickup_datetime") <= 5) & F.hour(
        "pickup_datetime"
    ).isin(*RUSH_HOURS)
    valid_trips = trips.filter(has_route() & has_plausible_duration()).withColumn(
        "rush_hour", is_rush_hour
    )
    positions = {
        f"p{percentile}_seconds": quantile_position(percentile, 100)
        for percentile in DURATION_PERCENTILES
    }
    duration_counts = value_counts(valid_trips, group_cols, trip_seconds())
    return order_statistics(duration_counts, group_cols, positions).withColumnRenamed(
        "n", "trips"
    )
