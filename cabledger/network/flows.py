"""The zone graph: trips aggregated in a single pass into one weighted edge per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.storage import materialize


def build_zone_flows(trips: DataFrame) -> DataFrame:
    """Materialize trip counts per ``origin`` and ``destination``, excluding same-zone trips."""
    flows = (
        trips.filter("pulocationid != dolocationid")
        .groupBy(
            F.col("pulocationid").alias("origin"),
            F.col("dolocationid").alias("destination"),
        )
        .agg(F.count("*").alias("trips"))
    )
    return materialize(flows, "zone-flows")


def compute_zone_degrees(flows: DataFrame) -> DataFrame:
    """Compute each zone's weighted out-degree (``trips_out``) and in-degree (``trips_in``)."""
    return (
        flows.selectExpr(
            "stack(2, origin, trips, 0L, destination, 0L, trips) AS (zone, sent, received)"
        )
        .groupBy("zone")
        .agg(F.sum("sent").alias("trips_out"), F.sum("received").alias("trips_in"))
    )
