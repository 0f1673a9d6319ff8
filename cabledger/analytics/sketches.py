"""Approximate aggregations with known error bounds, using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.hashing import fingerprint
from cabledger.operators.zones import ROUTE_COLUMNS, has_route

QUANTILE_MEASURES = ("total_amount", "trip_distance")
PERCENTS = (1, 25, 50, 75, 99)
# 2**14 registers give a standard error of 0.8% at 16 KiB per sketch.
SKETCH_PRECISION = 14
SKETCHED_KEYS = {
    "trips": ("vendorid", "pickup_datetime", *ROUTE_COLUMNS),
    "routes": ROUTE_COLUMNS,
}


def estimate_amount_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTS, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate total amount and distance quantiles per monthly file, within ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, probabilities, int(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for measure in QUANTILE_MEASURES
    ]
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        trips.groupBy("service_type", "file_month")
        .agg(F.array(summaries).alias("summaries"))
        .select("service_type", "file_month", F.inline("summaries"))
        .select("*", F.explode(estimates_by_percentile).alias("percent", "estimate"))
        .select(
            "service_type",
            "file_month",
            "measure",
            "percent",
            "value_count",
            "estimate",
        )
    )


def build_file_sketches(trips: DataFrame) -> DataFrame:
    """Compute an exact row count and HyperLogLog sketches of trips and routes per monthly file."""
    return trips.groupBy("service_type", "file_month").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(fingerprint(key_cols), SKETCH_PRECISION).alias(
                f"{name}_sketch"
            )
            for name, key_cols in SKETCHED_KEYS.items()
        ),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per file and per service (null ``file_month``).

    Monthly sketches are merged, so a trip present in two files counts once in the service total.
    """
    grouping_sets = [("service_type", "file_month"), ("service_type",)]
    return sketches.groupingSets(grouping_sets, "service_type", "file_month").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
                f"distinct_{name}"
            )
            for name in SKETCHED_KEYS
        ),
    )


def find_frequent_route_hours(
    trips: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find (route, hour) pairs with at least ``1 / support_denominator`` of a service's trips.

    Each task's aggregation state is bounded by routes times hours, regardless of input size.
    No lossy sketch is needed, so ``estimated_trips`` is an exact count.
    """
    route_hour_counts = (
        trips.filter(has_route() & F.isnotnull("pickup_datetime"))
        .groupBy(
            "service_type",
            *ROUTE_COLUMNS,
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(F.count("*").alias("estimated_trips"))
    )
    service_totals = route_hour_counts.groupBy("service_type").agg(
        F.sum("estimated_trips").alias("service_trips")
    )
    is_frequent = F.col("estimated_trips") * support_denominator >= F.col(
        "service_trips"
    )
    return route_hour_counts.join(service_totals, "service_type").filter(is_frequent)
