"""Weighted PageRank of zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.network.flows import compute_zone_degrees
from cabledger.network.iteration import iterate_until_converged
from cabledger.operators.joins import materialize_lookup

STEPS_PER_ROUND = 5


def rank_zones(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count.

    The random walk follows an edge with probability ``damping`` and teleports otherwise; dangling
    nodes always teleport. Teleportation is uniform in both cases, so the scores are proportional to
    the solution of ``visits = 1 + damping * inflow(visits)``, which takes one join and one
    aggregation per step. The L1 error of the scores is at most ``tolerance``.
    """
    zones = compute_zone_degrees(flows)
    edges = flows.join(zones, F.col("origin") == F.col("zone")).selectExpr(
        "origin AS node", "destination", f"trips / trips_out * {damping}D AS chance"
    )
    # Zero-weight self-loops keep zones with no incoming edges in the aggregation.
    self_loops = zones.selectExpr("zone AS node", "zone AS destination", "0D AS chance")
    transitions = materialize_lookup(edges.unionByName(self_loops), "walk-moves")

    def update_visits(visits: DataFrame) -> DataFrame:
        contributions = visits.join(transitions, "node").groupBy(
            F.expr("destination AS node")
        )
        return contributions.agg(F.expr("1 + sum(value * chance) AS value"))

    contraction_factor = damping**STEPS_PER_ROUND
    initial_visits = zones.selectExpr("zone AS node", f"1 / (1 - {damping}D) AS value")
    visits = iterate_until_converged(
        initial_visits,
        update_visits,
        STEPS_PER_ROUND,
        tolerance * (1 - contraction_factor) / 2,
    )
    total_visits = visits.agg(F.sum("value")).scalar()
    return zones.join(visits, F.col("zone") == F.col("node")).select(
        F.col("zone").alias("locationid"),
        "trips_out",
        "trips_in",
        (F.col("value") / total_visits).alias("score"),
    )
