"""Named queries that apply the core operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import YELLOW
from cabledger.operators import explore
from cabledger.operators.revenue import revenue_by_location_id, revenue_by_zone_name
from cabledger.operators.zone_history import with_zones_as_of
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.sources.tables import SourceTables


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from both feeds with their 18 common columns and service type."""
    return SourceTables(spark, data_dir).trips().drop("file_month")


def trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per service in SQL and validate the result against the DataFrame API count."""
    trips = SourceTables(spark, data_dir).trips()
    query = (
        f"SELECT service_type, count(*) AS trips FROM {explore.TRIPS_VIEW} GROUP BY ALL"
    )
    result = explore.ask(trips, query)
    return explore.validate_against(
        result, explore.count_by_service(trips), "service_type", "trips"
    )


def vendor_trips(spark: SparkSession, data_dir: str, vendor: int = 2) -> DataFrame:
    """Return the pickup times and zone ids of one vendor's yellow trips."""
    return explore.filter_by_vendor(
        SourceTables(spark, data_dir).feed(YELLOW), vendor
    ).selectExpr(
        "tpep_pickup_datetime",
        "tpep_pickup_datetime AS pickup_datetime_copy",
        *ROUTE_COLUMNS,
    )


def vendor_trips_preview(
    spark: SparkSession, data_dir: str, vendor: int = 2, count: int = 4
) -> DataFrame:
    """Return a deterministic preview of one vendor's earliest ``count`` yellow trips."""
    trips = explore.filter_by_vendor(SourceTables(spark, data_dir).feed(YELLOW), vendor)
    return explore.preview(trips, ["tpep_pickup_datetime", *ROUTE_COLUMNS], count)


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue of all trips by pickup location id and service, without a lookup."""
    return revenue_by_location_id(SourceTables(spark, data_dir).trips())


def revenue_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue report using the zone names in effect at each trip's pickup time."""
    tables = SourceTables(spark, data_dir)
    return revenue_by_zone_name(
        with_zones_as_of(tables.trips(), tables.lookup_fetches())
    )
