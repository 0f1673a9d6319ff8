"""All-pairs shortest travel times between zones, over routes with enough observed trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import has_plausible_duration, trip_seconds
from cabledger.operators.joins import broadcast_if_small
from cabledger.operators.order_statistics import (
    quantile_position,
    order_statistics,
    value_counts,
)
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.storage import IterationTables

# Path cost is encoded as ``seconds * LEG_COUNT_RADIX + legs``: a single number that is additive
# along a path, and whose minimum is the fastest path, with ties broken by fewest legs.
LEG_COUNT_RADIX = 2**24


def compute_direct_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the median duration, ``direct_seconds``, of each route between different zones.

    Only trips with a plausible duration count, and a route needs at least ``min_trips`` of them.
    """
    valid_trips = trips.filter(
        F.expr("pulocationid != dolocationid") & has_plausible_duration()
    )
    counts = value_counts(valid_trips, ROUTE_COLUMNS, trip_seconds())
    return (
        order_statistics(
            counts, ROUTE_COLUMNS, {"direct_seconds": quantile_position(1, 2)}
        )
        .filter(F.col("n") >= min_trips)
        .selectExpr(
            "pulocationid AS from_id", "dolocationid AS to_id", "direct_seconds"
        )
    )


def find_shortest_paths(legs: DataFrame) -> DataFrame:
    """Find the minimum travel time for each connected zone pair, breaking ties by fewest legs.

    Each iteration doubles the maximum path length. A shortest path of more than ``path_length``
    legs starts with a shortest path of exactly that many, so only those are extended, and the
    search ends when there are none.
    """
    parallelism = legs.sparkSession.sparkContext.defaultParallelism
    tables = IterationTables(legs.sparkSession, "chains")
    legs = tables.store(legs)
    paths = legs.selectExpr(
        "from_id", "to_id", f"direct_seconds * {LEG_COUNT_RADIX} + 1 AS cost"
    )
    path_length = 1
    while not paths.filter(_has_leg_count(path_length)).isEmpty():
        # The join output is far larger than its inputs, so repartition explicitly to use all cores.
        suffixes = broadcast_if_small(
            paths.selectExpr("from_id AS via", "to_id", "cost AS tail")
        )
        prefixes = paths.repartition(parallelism, "from_id").withColumnRenamed(
            "to_id", "via"
        )
        extended = (
            prefixes.filter(_has_leg_count(path_length))
            .join(suffixes, "via")
            .filter("from_id != to_id")
            .groupBy("from_id", "to_id")
            .agg(F.expr("min(cost + tail) AS cost"))
        )
        candidates = paths.unionByName(extended).groupBy("from_id", "to_id")
        paths = tables.store(candidates.agg(F.min("cost").alias("cost")))
        tables.keep_only(legs, paths)
        path_length *= 2
    return paths.join(legs, ["from_id", "to_id"], "left").selectExpr(
        "from_id",
        "to_id",
        f"cost DIV {LEG_COUNT_RADIX} AS best_seconds",
        f"int(cost % {LEG_COUNT_RADIX}) AS legs",
        "direct_seconds",
    )


def _has_leg_count(count: int) -> Column:
    return F.col("cost") % LEG_COUNT_RADIX == count
