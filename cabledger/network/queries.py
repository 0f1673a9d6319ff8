"""Named queries on the network of trips between the known zones in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabledger.network.balancing import balance_flows
from cabledger.network.centrality import rank_zones
from cabledger.network.communities import find_communities
from cabledger.network.flows import build_zone_flows
from cabledger.network.travel_times import compute_direct_legs, find_shortest_paths
from cabledger.sources.tables import SourceTables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their centrality in the trip flow network."""
    return rank_zones(build_zone_flows(SourceTables(spark, data_dir).zoned_trips()))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest path over observed routes between each pair of connected zones."""
    return find_shortest_paths(
        compute_direct_legs(SourceTables(spark, data_dir).zoned_trips())
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones whose trips mostly stay within the community."""
    return find_communities(
        build_zone_flows(SourceTables(spark, data_dir).zoned_trips())
    )


def flow_matrix_balancing(
    spark: SparkSession, data_dir: str, current_year: int = 2021
) -> DataFrame:
    """Scale the origin-destination matrix of earlier years to the current zone totals."""
    return balance_flows(
        SourceTables(spark, data_dir).zoned_trips(), date(current_year, 1, 1)
    )
