"""Fare quality checks: totals, reversals, outliers and distribution drift between files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.joins import materialize_lookup, prefilter_by_hash
from cabledger.operators.order_statistics import (
    quantile_position,
    value_counts,
    wide_order_statistics,
)
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.storage import materialize

CHARGED_ITEMS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "ehail_fee",
)
CHARGE_KEY = (
    "service_type",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "amount",
)
TOP_FARE_BIN = 100


def check_totals(trips: DataFrame) -> DataFrame:
    """Reconcile stated totals with the sum of their line items, per service, vendor and file.

    ``trips`` must include the green feed's ``ehail_fee``. A null item counts as 0, and a null total
    has no gap. ``surcharge_left_out`` counts gaps explained exactly by the congestion surcharge.
    """
    item_total = sum(F.zeroifnull(to_hundredths(item)) for item in CHARGED_ITEMS)
    gap = F.col("gap")
    omits_surcharge = (gap != 0) & (gap == -to_hundredths("congestion_surcharge"))
    return (
        trips.withColumn("gap", to_hundredths("total_amount") - item_total)
        .groupBy("service_type", "vendorid", "file_month")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(gap.isNull()).alias("no_total"),
            F.count_if(gap != 0).alias("mismatched"),
            F.count_if(omits_surcharge).alias("surcharge_left_out"),
            from_hundredths(F.zeroifnull(F.sum(gap))).alias("net_gap"),
            from_hundredths(F.zeroifnull(F.sum(F.abs(gap)))).alias("absolute_gap"),
        )
    )


def net_reversals(trips: DataFrame) -> DataFrame:
    """Net reversals (negative totals) one-to-one against charges for the same trip and amount.

    Returns one row per trip and amount with a reversal; ``orphans`` counts unmatched reversals.
    Records in a group are interchangeable, so they are counted rather than paired. Reversals are
    rare, so charges are prefiltered to those that may share a key hash with one.
    """
    records = trips.filter("total_amount != 0").withColumn(
        "amount", F.abs("total_amount")
    )
    key_hash = F.xxhash64(*CHARGE_KEY)
    reversal_hashes = records.filter("total_amount < 0").select(key_hash)
    cancelled = F.least("charges", "reversals")
    return (
        prefilter_by_hash(records, key_hash, reversal_hashes)
        .groupBy(*CHARGE_KEY)
        .agg(
            F.count_if(F.col("total_amount") > 0).alias("charges"),
            F.count_if(F.col("total_amount") < 0).alias("reversals"),
        )
        .filter("reversals > 0")
        .withColumns(
            {
                "cancelled": cancelled,
                "orphans": F.col("reversals") - cancelled,
                "net_amount": from_hundredths(
                    to_hundredths("amount") * F.expr("charges - reversals")
                ),
            }
        )
    )


def find_fare_outliers(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Return trips whose fare is more than 1.5 interquartile ranges outside their route's quartiles.

    Only positive fares are considered, on routes with at least ``min_trips`` of them. Quartiles and
    bounds are exact to the cent.
    """
    route_keys = ["service_type", *ROUTE_COLUMNS]
    fares = trips.filter("fare_amount > 0").dropna(subset=list(ROUTE_COLUMNS))
    cents = to_hundredths("fare_amount")
    counts = materialize(value_counts(fares, route_keys, cents), "fare-counts")
    quartiles = wide_order_statistics(
        counts,
        route_keys,
        {"q1": quantile_position(1, 4), "q3": quantile_position(3, 4)},
    ).filter(F.col("n") >= min_trips)
    iqr_margin = (F.col("q3") - F.col("q1")) * 1.5
    return (
        fares.join(materialize_lookup(quartiles, "route-quartiles"), route_keys)
        .filter(~cents.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin))
        .select(
            *route_keys,
            "pickup_datetime",
            "fare_amount",
            from_hundredths("q1").alias("q1"),
            from_hundredths("q3").alias("q3"),
        )
    )


def measure_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the total variation distance between the fare distributions of consecutive files.

    Fares are binned by whole currency unit, with one bin each for null, negative and very high fares.
    """
    fare = F.col("fare_amount")
    fare_bin = (
        F.when(fare.isNull(), -2)
        .when(fare < 0, -1)
        .otherwise(F.floor(F.least(fare, F.lit(TOP_FARE_BIN))))
    )
    histograms = (
        trips.groupBy("service_type", "file_month", fare_bin.alias("bin"))
        .count()
        .groupBy("service_type", "file_month")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"),
        )
    )
    file_window = Window.partitionBy("service_type").orderBy("file_month")
    lag_columns = {
        "previous_month": "file_month",
        "previous_trips": "trips",
        "previous_bins": "bins",
    }
    differences = F.map_zip_with(
        "bins",
        "previous_bins",
        lambda _, current, previous: F.abs(
            F.zeroifnull(current) / F.col("trips")
            - F.zeroifnull(previous) / F.col("previous_trips")
        ),
    )
    l1_distance = F.aggregate(
        F.sort_array(F.map_values(differences)), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        histograms.withColumns(
            {
                name: F.lag(source).over(file_window)
                for name, source in lag_columns.items()
            }
        )
        .filter("previous_month IS NOT NULL")
        .select(
            "service_type",
            "file_month",
            "previous_month",
            "trips",
            "previous_trips",
            F.least(l1_distance / 2, F.lit(1.0)).alias("drift"),
        )
    )
