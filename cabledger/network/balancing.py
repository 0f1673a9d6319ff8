"""Iterative proportional fitting of a base origin-destination matrix to current zone totals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.network.iteration import iterate_until_converged
from cabledger.operators.joins import broadcast_if_small
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.storage import materialize

ORIGIN, DESTINATION = ROUTE_COLUMNS
SWEEPS_PER_ROUND = 3


def balance_flows(
    trips: DataFrame, first_current_month: date, tolerance: float = 1e-8
) -> DataFrame:
    """Estimate trips per route, assuming only zone totals have changed since the base period.

    The result has a row for every pair of current origin and destination, so ``trips`` should be
    filtered to known zones. ``expected_trips`` is a pair's base trips plus one, scaled by origin
    and destination factors so that every marginal matches its current total within the relative
    ``tolerance``.
    """
    is_current = F.col("file_month") >= first_current_month
    route_counts = materialize(
        trips.groupBy(*ROUTE_COLUMNS).agg(
            F.count_if(~is_current).alias("base_trips"),
            F.count_if(is_current).alias("current_trips"),
        ),
        "route-counts",
    )
    matrix = materialize(_build_dense_matrix(route_counts), "flow-matrix")
    hinted_matrix = broadcast_if_small(matrix)

    def update_factors(factors: DataFrame) -> DataFrame:
        return _fit_marginal(
            hinted_matrix, _fit_marginal(hinted_matrix, factors, DESTINATION), ORIGIN
        )

    initial_factors = matrix.selectExpr(f"{ORIGIN} AS node", "0D AS value").distinct()
    origin_factors = iterate_until_converged(
        initial_factors, update_factors, SWEEPS_PER_ROUND, tolerance
    )
    destination_factors = _fit_marginal(matrix, origin_factors, DESTINATION)
    return (
        matrix.join(origin_factors.toDF(ORIGIN, "of_origin"), ORIGIN)
        .join(destination_factors.toDF(DESTINATION, "of_destination"), DESTINATION)
        .withColumn(
            "expected_trips",
            F.expr("(base_trips + 1) * exp(of_origin + of_destination)"),
        )
        .select(*ROUTE_COLUMNS, "base_trips", "current_trips", "expected_trips")
    )


def _build_dense_matrix(route_counts: DataFrame) -> DataFrame:
    """Build all current origin-destination pairs, even those without trips, and their marginals."""
    current_routes = route_counts.filter("current_trips > 0")
    marginals = {
        f"{zone_col}_total": F.sum("current_trips").over(Window.partitionBy(zone_col))
        for zone_col in ROUTE_COLUMNS
    }
    return (
        current_routes.select(ORIGIN)
        .distinct()
        .withColumn(
            "destinations", current_routes.agg(F.collect_set(DESTINATION)).scalar()
        )
        .select(ORIGIN, F.explode("destinations").alias(DESTINATION))
        .join(route_counts, list(ROUTE_COLUMNS), "left")
        .fillna(0, ["base_trips", "current_trips"])
        .withColumns(marginals)
    )


def _fit_marginal(
    matrix: DataFrame, other_factors: DataFrame, zone_col: str
) -> DataFrame:
    """Compute log factors that exactly match the ``zone_col`` totals, given ``other_factors``."""
    other_zone_col = ORIGIN if zone_col == DESTINATION else DESTINATION
    return (
        other_factors.join(matrix, F.expr(f"node = {other_zone_col}"))
        .groupBy(F.expr(f"{zone_col} AS node"))
        .agg(
            F.expr(
                f"ln(max({zone_col}_total) / sum((base_trips + 1) * exp(value))) AS value"
            )
        )
    )
