"""Named analytics queries over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.analytics import demand, fleet, revenue, routes, sampling, sketches
from cabledger.sinks.folders import overwrite_folder
from cabledger.sources.tables import SourceTables
from cabledger.storage import new_scratch_path


def dashboard_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by borough, month and service, with all subtotals and the grand total."""
    return revenue.build_revenue_cube(SourceTables(spark, data_dir).zoned_trips())


def top_zones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by revenue for each month and service."""
    return revenue.get_top_zones(SourceTables(spark, data_dir).zoned_trips())


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue metrics per zone."""
    return revenue.compute_revenue_growth(SourceTables(spark, data_dir).zoned_trips())


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue changes into volume, zone mix and price effects."""
    return revenue.build_revenue_bridge(SourceTables(spark, data_dir).zoned_trips())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per service, with a 7-day average and a running total."""
    return revenue.compute_daily_trend(SourceTables(spark, data_dir).trips())


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly trip share and tipping by payment type."""
    return revenue.compute_payment_mix(SourceTables(spark, data_dir).trips())


def distance_band_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fares by distance band, service and rate code."""
    return revenue.summarize_fares_by_distance_band(
        SourceTables(spark, data_dir).trips()
    )


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand and speed by borough, weekday and hour."""
    return demand.summarize_weekly_demand(SourceTables(spark, data_dir).zoned_trips())


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow and green pickups and revenue per zone, including zones with no trips."""
    tables = SourceTables(spark, data_dir)
    return demand.compute_service_shares(tables.trips(), tables.zone_lookup())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of cabs (arrivals minus departures) per zone and hour."""
    return demand.compute_net_flows(SourceTables(spark, data_dir).trips())


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's pickups far exceed its trailing average for that weekday."""
    return demand.detect_demand_spikes(SourceTables(spark, data_dir).trips())


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and revenue between each airport and borough, by direction."""
    return routes.summarize_airport_flows(SourceTables(spark, data_dir).zoned_trips())


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by zone pair and rank each origin's destinations."""
    return routes.build_origin_destination_table(
        SourceTables(spark, data_dir).zoned_trips()
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail trip durations per route for rush hours and off-peak hours."""
    return routes.compute_duration_percentiles(SourceTables(spark, data_dir).trips())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per service and day."""
    return fleet.compute_peak_concurrency(SourceTables(spark, data_dir).trips())


def wait_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from a dropoff to the next pickup in the same zone, by hour of day."""
    return fleet.waits_after_dropoff(SourceTables(spark, data_dir).trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides that started within five minutes of another on the same route."""
    return fleet.pooling_potential(SourceTables(spark, data_dir).trips())


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of cab shifts needed to serve each day without deadheading."""
    return fleet.minimum_fleet(SourceTables(spark, data_dir).trips())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total amount and distance quantiles per monthly file, within 0.05% rank error."""
    return sketches.estimate_amount_quantiles(SourceTables(spark, data_dir).trips())


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per file and per service from stored monthly sketches."""
    monthly_sketches = sketches.build_file_sketches(
        SourceTables(spark, data_dir).trips()
    )
    return sketches.estimate_distinct(
        overwrite_folder(monthly_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent combinations of route and hour of day for each service."""
    return sketches.find_frequent_route_hours(SourceTables(spark, data_dir).trips())


def exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 trips per monthly file, with sampling weights."""
    return sampling.sample_files(SourceTables(spark, data_dir).positioned_trips())
