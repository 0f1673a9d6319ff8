"""Metered tariff estimation from trips using ordinary least squares."""

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabledger.functions.clock import MINUTE, has_plausible_duration, trip_seconds
from cabledger.functions.literals import create_literal_table
from cabledger.functions.money import has_plausible_distance, to_hundredths

METERED_RATE = 1
MAX_METERED_FARE = 500

# Distance in hundredths of a mile, time in seconds and fare in cents: all integers.
VARIABLES = ("d", "t", "f")
PRODUCTS = {a + b: (a, b) for a, b in combinations_with_replacement(VARIABLES, 2)}
TARIFF_FIELDS = ("base_fare", "per_mile", "per_minute", "rmse")


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate for each service and file year.

    A single pass aggregates exact sums of products per service and year, and the normal equations
    are solved from those with arbitrary-precision integers. The coefficients and ``rmse`` are null
    only when distance and time are collinear, since there is then no unique solution.
    """
    metered_trips = trips.filter(
        (F.col("ratecodeid") == METERED_RATE)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") <= MAX_METERED_FARE)
        & has_plausible_distance()
        & has_plausible_duration()
    ).select(
        "service_type",
        F.year("file_month").alias("file_year"),
        to_hundredths("trip_distance").cast("long").alias("d"),
        trip_seconds().alias("t"),
        to_hundredths("fare_amount").cast("long").alias("f"),
    )
    tariffs = [
        (sums.service_type, sums.file_year, int(sums.trips), *solve_tariff(sums))
        for sums in _compute_exact_sums(metered_trips).collect()
    ]
    column_types = {"service_type": "string", "file_year": "int", "trips": "bigint"}
    return create_literal_table(
        trips.sparkSession,
        column_types | dict.fromkeys(TARIFF_FIELDS, "double"),
        tariffs,
    )


def solve_tariff(sums: Row) -> tuple[float | None, ...]:
    """Solve for ``TARIFF_FIELDS`` from the trip count and the sums of variables and products."""
    num_trips = int(sums["trips"])
    totals = {name: int(sums[name]) for name in (*VARIABLES, *PRODUCTS)}
    # Covariances are scaled by the squared trip count so they remain integers.
    cov_dd, cov_dt, cov_df, cov_tt, cov_tf, cov_ff = (
        num_trips * totals[name] - totals[a] * totals[b]
        for name, (a, b) in PRODUCTS.items()
    )
    determinant = cov_dd * cov_tt - cov_dt * cov_dt
    if not determinant:
        return (None,) * len(TARIFF_FIELDS)
    distance_coef = Fraction(cov_df * cov_tt - cov_tf * cov_dt, determinant)
    time_coef = Fraction(cov_tf * cov_dd - cov_df * cov_dt, determinant)
    base_cents = (
        totals["f"] - distance_coef * totals["d"] - time_coef * totals["t"]
    ) / num_trips
    rmse_cents = sqrt(cov_ff - distance_coef * cov_df - time_coef * cov_tf) / num_trips
    return (
        float(base_cents / 100),
        float(distance_coef),
        float(time_coef * MINUTE / 100),
        rmse_cents / 100,
    )


def _compute_exact_sums(metered_trips: DataFrame) -> DataFrame:
    """Sum as longs per partition for speed, then as decimals across them to avoid overflow."""
    terms = {"trips": "1", **{name: name for name in VARIABLES}}
    terms |= {name: f"{a} * {b}" for name, (a, b) in PRODUCTS.items()}
    return (
        metered_trips.withColumn("task", F.spark_partition_id())
        .groupBy("service_type", "file_year", "task")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .groupBy("service_type", "file_year")
        .agg(*(F.expr(f"sum(CAST({name} AS decimal(28))) AS {name}") for name in terms))
    )
