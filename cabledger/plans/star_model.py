"""The dashboard's star schema: a trip fact with date, zone, vendor, rate and payment dimensions.

Keys are derived from source values, so the fact table is written without joins and keys are stable
across loads. No trip is dropped: a null references the dimension's *missing* member, and a value
absent from the reference data gets an *inferred* member.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.functions.clock import iso_weekday, trip_seconds
from cabledger.functions.literals import create_literal_table, look_up
from cabledger.operators.calendar import build_date_spine
from cabledger.operators.order_statistics import column_value_counts
from cabledger.operators.revenue import MEASURES
from cabledger.operators.unify import union_by_name
from cabledger.operators.zones import ZONE_ATTRIBUTES, with_zone_id
from cabledger.session import map_concurrently
from cabledger.sinks.folders import overwrite_folder
from cabledger.storage import materialize

# Outside the 32-bit range, so it cannot collide with any code or zone id from a feed.
MISSING_KEY = -9_999_999_999

FACT = "fact_trip"
FOREIGN_KEYS = {
    "pickup_date_key": "dim_date",
    "dropoff_date_key": "dim_date",
    "pickup_zone_key": "dim_zone",
    "dropoff_zone_key": "dim_zone",
    "vendor_key": "dim_vendor",
    "rate_key": "dim_rate",
    "payment_key": "dim_payment",
}

# Labels for the codes used in the feeds.
VENDORS = {1: "Vendor 1", 2: "Vendor 2", 5: "Vendor 5"}
RATES = {
    1: "Metered",
    2: "Flat airport fare",
    3: "Out of town",
    4: "Out of town",
    5: "Agreed fare",
    6: "Group ride",
    99: "Unknown",
}
PAYMENTS = {1: "Card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown"}


def load_star_model(trips: DataFrame, lookup: DataFrame, root: str) -> None:
    """Overwrite the fact table and the five dimensions, each a Parquet folder under ``root``."""
    spark = trips.sparkSession
    fact = overwrite_folder(_build_fact_rows(trips), f"{root}/{FACT}")
    key_usage = materialize(_count_foreign_key_usage(fact), "star-keys")

    def get_used_keys(dimension: str) -> DataFrame:
        return key_usage.filter(F.col("dimension") == dimension).select("key")

    zones = with_zone_id(lookup).filter("zone_id IS NOT NULL")
    base_dims = {
        "dim_date": build_date_spine(fact).select(_date_key("day").alias("key")),
        "dim_zone": zones.select(F.col("zone_id").alias("key"), *ZONE_ATTRIBUTES),
        "dim_vendor": _build_code_dimension(spark, "vendor", VENDORS),
        "dim_rate": _build_code_dimension(spark, "rate", RATES),
        "dim_payment": _build_code_dimension(spark, "payment", PAYMENTS),
    }
    dimensions = {
        name: _add_missing_and_inferred_members(df, get_used_keys(name))
        for name, df in base_dims.items()
    }
    dimensions["dim_date"] = _with_calendar_attributes(dimensions["dim_date"])

    def write_dimension(name: str) -> None:
        overwrite_folder(
            dimensions[name].withColumnRenamed("key", _get_key_column(name)),
            f"{root}/{name}",
        )

    map_concurrently(spark, write_dimension, dimensions)


def audit_star_model(spark: SparkSession, root: str) -> DataFrame:
    """Count fact rows by referenced member type for each foreign key of a stored model.

    ``dangling_rows`` counts rows that match no member, and is 0 when referential integrity holds.
    """
    members = union_by_name(
        [
            spark.read.schema(f"{_get_key_column(name)} bigint, member string")
            .parquet(f"{root}/{name}")
            .selectExpr(
                f"'{name}' AS dimension", f"{_get_key_column(name)} AS key", "member"
            )
            for name in dict.fromkeys(FOREIGN_KEYS.values())
        ]
    )

    def count_fact_rows(member_type: str | None) -> Column:
        return F.sum(
            F.when(F.col("member").eqNullSafe(member_type), F.col("trips")).otherwise(0)
        )

    return (
        _count_foreign_key_usage(spark.read.parquet(f"{root}/{FACT}"))
        .join(members, ["dimension", "key"], "left")
        .groupBy("foreign_key", "dimension")
        .agg(
            F.sum("trips").alias("fact_rows"),
            F.count("*").alias("members_used"),
            count_fact_rows("listed").alias("listed_rows"),
            count_fact_rows("inferred").alias("inferred_rows"),
            count_fact_rows("missing").alias("missing_rows"),
            count_fact_rows(None).alias("dangling_rows"),
        )
    )


def _build_fact_rows(trips: DataFrame) -> DataFrame:
    key_exprs = {
        "pickup_date_key": _date_key("pickup_datetime"),
        "dropoff_date_key": _date_key("dropoff_datetime"),
        "pickup_zone_key": F.col("pulocationid"),
        "dropoff_zone_key": F.col("dolocationid"),
        "vendor_key": F.col("vendorid"),
        "rate_key": F.col("ratecodeid"),
        "payment_key": F.col("payment_type"),
    }
    return trips.select(
        *(
            F.coalesce(expr, F.lit(MISSING_KEY)).alias(key)
            for key, expr in key_exprs.items()
        ),
        "service_type",
        "file_month",
        "pickup_datetime",
        "dropoff_datetime",
        "store_and_fwd_flag",
        trip_seconds().alias("trip_seconds"),
        *MEASURES,
    )


def _count_foreign_key_usage(fact: DataFrame) -> DataFrame:
    """Count fact rows per value of each foreign key in a single pass."""
    key_usage = column_value_counts(fact, [], list(FOREIGN_KEYS)).toDF(
        "foreign_key", "key", "trips"
    )
    return key_usage.withColumn("dimension", look_up(FOREIGN_KEYS, "foreign_key"))


def _add_missing_and_inferred_members(
    base_dim: DataFrame, used_keys: DataFrame
) -> DataFrame:
    """Add the missing member, and an inferred member for each unlisted key in use."""
    missing_member = create_literal_table(
        base_dim.sparkSession, {"key": "bigint"}, [(MISSING_KEY,)]
    )
    required_keys = used_keys.unionByName(missing_member).distinct()
    fallback_type = F.when(F.col("key") == MISSING_KEY, "missing").otherwise("inferred")
    return (
        base_dim.withColumns(
            {"key": F.col("key").cast("bigint"), "member": F.lit("listed")}
        )
        .join(required_keys, "key", "full")
        .withColumn("member", F.coalesce("member", fallback_type))
    )


def _with_calendar_attributes(dates: DataFrame) -> DataFrame:
    day = F.when(
        F.col("key") != MISSING_KEY,
        F.expr("make_date(key DIV 10000, key DIV 100 % 100, key % 100)"),
    )
    return dates.withColumn("day", day).withColumns(
        {
            "year": F.year("day"),
            "quarter": F.quarter("day"),
            "month": F.month("day"),
            "month_start": F.trunc("day", "month"),
            "weekday": iso_weekday("day"),
            "is_weekend": iso_weekday("day") > 5,
        }
    )


def _build_code_dimension(
    spark: SparkSession, label_col: str, codes: Mapping[int, str]
) -> DataFrame:
    return create_literal_table(
        spark, {"key": "bigint", label_col: "string"}, list(codes.items())
    )


def _date_key(column: str) -> Column:
    return (
        F.year(column).cast("bigint") * 10_000 + F.month(column) * 100 + F.day(column)
    )


def _get_key_column(dimension: str) -> str:
    return f"{dimension.removeprefix('dim_')}_key"
