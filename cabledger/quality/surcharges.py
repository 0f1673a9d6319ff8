"""Audit of each vendor's fixed charges against similar trips from all vendors.

Taxes and surcharges depend on a trip's time and location, not its length. The rules change over
time and are not part of the feeds, so they are inferred from the trip data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import iso_weekday, month_start
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.joins import join_null_safe
from cabledger.storage import materialize

SURCHARGES = ["extra", "mta_tax", "improvement_surcharge", "congestion_surcharge"]
# Trips that match on all of these keys should have the same surcharges.
PEER_GROUP_KEYS = [
    "service_type",
    "revenue_month",
    "is_weekend",
    "hour",
    "ratecodeid",
    "pickup_service_zone",
    "dropoff_service_zone",
]
# Coarser grouping used when a peer group has too few trips. Surcharges can legitimately vary
# within it, so it requires a much larger majority.
FALLBACK_GROUP_KEYS = ["service_type", "revenue_month", "ratecodeid"]
FALLBACK_AGREEMENT_PERCENT = 90


def audit_surcharges(zoned_trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Summarize overcharged and undercharged trips per service, vendor, month and surcharge.

    The expected amount is the majority amount in a peer group of at least ``min_trips`` trips,
    falling back to the amount on nearly all trips with the same service, month and rate code. If
    neither exists, trips count as ``unjudged_trips``. Only trips with a pickup time and a positive
    fare are included, and null surcharges are ignored. The trips are scanned once and
    pre-aggregated into counts per peer group and amount.
    """
    with_expected = counts = materialize(
        _count_charges(zoned_trips), "surcharge-counts"
    )
    for name, group_keys, agreement_percent in (
        ("close", PEER_GROUP_KEYS, 50),
        ("wider", FALLBACK_GROUP_KEYS, FALLBACK_AGREEMENT_PERCENT),
    ):
        join_keys = [*group_keys, "surcharge"]
        majority_amounts = _find_majority_amounts(
            counts, join_keys, min_trips, agreement_percent
        ).withColumnRenamed("usual", name)
        with_expected = join_null_safe(
            with_expected, majority_amounts, join_keys, "left"
        )
    excess = F.col("cents") - F.coalesce("close", "wider")

    def sum_over_trips(per_trip: Column) -> Column:
        return F.zeroifnull(F.sum(per_trip * F.col("trips")))

    return with_expected.groupBy(
        "service_type", "vendorid", "revenue_month", "surcharge"
    ).agg(
        sum_over_trips(excess.isNotNull().cast("int")).alias("judged_trips"),
        sum_over_trips(excess.isNull().cast("int")).alias("unjudged_trips"),
        sum_over_trips((excess > 0).cast("int")).alias("overcharged_trips"),
        sum_over_trips((excess < 0).cast("int")).alias("undercharged_trips"),
        from_hundredths(sum_over_trips(F.greatest(excess, F.lit(0)))).alias(
            "overcharged_amount"
        ),
        from_hundredths(sum_over_trips(F.abs(F.least(excess, F.lit(0))))).alias(
            "undercharged_amount"
        ),
    )


def _find_majority_amounts(
    counts: DataFrame, group_keys: list[str], min_trips: int, agreement_percent: int
) -> DataFrame:
    """Return the amount charged on more than ``agreement_percent`` of each group's trips.

    The amount is null if there is no such majority or the group has fewer than ``min_trips`` trips.
    """
    has_majority = f"sum(trips) >= {min_trips} AND max(trips) * 100 > sum(trips) * {agreement_percent}"
    return (
        counts.groupBy(*group_keys, "cents")
        .agg(F.sum("trips").alias("trips"))
        .groupBy(group_keys)
        .agg(F.when(F.expr(has_majority), F.max_by("cents", "trips")).alias("usual"))
    )


def _count_charges(zoned_trips: DataFrame) -> DataFrame:
    """Count each vendor's ``trips`` per peer group, ``surcharge`` and amount in ``cents``."""
    return (
        zoned_trips.filter("pickup_datetime IS NOT NULL AND fare_amount > 0")
        .withColumns(
            {
                "revenue_month": month_start("pickup_datetime"),
                "is_weekend": iso_weekday("pickup_datetime") > 5,
                "hour": F.hour("pickup_datetime"),
            }
        )
        .groupBy(
            *PEER_GROUP_KEYS,
            "vendorid",
            *(to_hundredths(name).alias(name) for name in SURCHARGES),
        )
        .agg(F.count("*").alias("trips"))
        .unpivot(
            [*PEER_GROUP_KEYS, "vendorid", "trips"], SURCHARGES, "surcharge", "cents"
        )
        .filter("cents IS NOT NULL")
    )
