"""Reconciliation of row counts and revenue between the raw feeds and the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import month_start
from cabledger.functions.money import exact_sum, to_hundredths, from_hundredths
from cabledger.operators.unify import union_by_name
from cabledger.operators.zones import with_loss_reason


def measure_zone_join_losses(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate trips and revenue dropped by the zone joins, per service, reason and unknown id."""
    unknown_id = F.expr("""CASE loss_reason WHEN 'unknown_pickup' THEN pulocationid
                            WHEN 'unknown_dropoff' THEN dolocationid END""")
    return (
        with_loss_reason(trips, lookup)
        .filter("loss_reason IS NOT NULL")
        .select(
            "*", F.col("loss_reason").alias("reason"), unknown_id.alias("locationid")
        )
        .groupBy("service_type", "reason", "locationid")
        .agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount")
        )
    )


def count_fact_rows_per_file(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count archived rows, and those that reach the fact table, per service and file month."""
    return (
        with_loss_reason(trips, lookup)
        .groupBy("service_type", "file_month")
        .agg(
            F.count("*").alias("archived_rows"),
            F.count_if(F.isnull("loss_reason")).alias("fact_rows"),
        )
    )


def reconcile_layers(
    trips: DataFrame, lookup: DataFrame, fact: DataFrame, report: DataFrame
) -> DataFrame:
    """Reconcile row counts and revenue across layers, per service and pickup month.

    Each layer is totaled independently. A month is ``balanced`` if raw equals lost plus fact, in
    both rows and cents, and the report's revenue matches the fact table's.
    """
    month = month_start("pickup_datetime").alias("revenue_month")
    cents = to_hundredths("total_amount")
    is_lost = F.isnotnull("loss_reason")
    entries = union_by_name(
        [
            with_loss_reason(trips, lookup).select(
                "service_type",
                month,
                F.lit(1).alias("raw_rows"),
                is_lost.cast("int").alias("lost_rows"),
                cents.alias("raw"),
                F.when(is_lost, cents).alias("lost"),
            ),
            fact.select(
                "service_type", month, F.lit(1).alias("fact_rows"), cents.alias("fact")
            ),
            report.select(
                "service_type",
                "revenue_month",
                to_hundredths("revenue_monthly_total_amount").alias("report"),
            ),
        ]
    )
    count_columns = ("raw_rows", "lost_rows", "fact_rows")
    layers = ("raw", "lost", "fact", "report")
    is_balanced = (
        "raw_rows = lost_rows + fact_rows AND raw = lost + fact AND fact = report"
    )
    return (
        entries.groupBy("service_type", "revenue_month")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*count_columns, *layers)
            )
        )
        .select(
            "service_type",
            "revenue_month",
            *count_columns,
            *(from_hundredths(layer).alias(f"{layer}_total") for layer in layers),
            F.expr(is_balanced).alias("balanced"),
        )
    )
