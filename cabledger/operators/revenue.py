"""Monthly revenue per zone and service.

The report is computed in two steps. *Totals* are partial aggregates with an exact sum and a count
of each measure, so totals from different deliveries can be added or subtracted without rereading
the trips. The *report* converts the totals into amounts and averages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import month_start
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.unify import FILE_KEY, union_by_name
from cabledger.operators.zones import ROUTE_COLUMNS, with_zone_for_role

REPORT_KEYS = ("revenue_zone", "revenue_month", "service_type")

# Map each trip column to the report column that holds its sum or average.
SUM_MEASURES = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
    "congestion_surcharge": "revenue_monthly_congestion_surcharge",
}
AVG_MEASURES = {
    "passenger_count": "avg_monthly_passenger_count",
    "trip_distance": "avg_monthly_trip_distance",
}
MEASURES = (*SUM_MEASURES, *AVG_MEASURES)
TOTAL_COLUMNS = (
    "trips",
    *(f"{measure}_{agg}" for measure in MEASURES for agg in ("sum", "count")),
)


def aggregate_revenue_totals(trips: DataFrame, zone_column: str) -> DataFrame:
    """Aggregate totals by ``zone_column``, pickup month and service, keeping null keys."""
    return trips.groupBy(
        F.col(zone_column).alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(*_build_total_aggregates())


def aggregate_route_totals(trips: DataFrame) -> DataFrame:
    """Aggregate totals by monthly file, route and pickup month, including unknown zone ids."""
    month = month_start("pickup_datetime").alias("revenue_month")
    return trips.groupBy(*FILE_KEY, *ROUTE_COLUMNS, month).agg(
        *_build_total_aggregates()
    )


def aggregate_zone_name_totals(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate totals by pickup id, labelled by zone name, for trips eligible for the fact table.

    Names are joined after aggregation, so a skewed zone contributes only a few rows to the join.
    Ids that share a name remain separate rows until :func:`merge_totals`.
    """
    known_dropoff_trips = with_zone_for_role(trips, lookup, "dropoff", "left_semi")
    totals = aggregate_revenue_totals(known_dropoff_trips, "pulocationid")
    enriched = with_zone_for_role(
        totals.withColumnRenamed("revenue_zone", "pulocationid"), lookup, "pickup"
    )
    return enriched.withColumnRenamed("pickup_zone", "revenue_zone").selectExpr(
        *REPORT_KEYS, *TOTAL_COLUMNS
    )


def merge_totals(*partial_totals: DataFrame) -> DataFrame:
    """Sum partial totals by report key, dropping groups whose net trip count is not positive."""
    merged = (
        union_by_name(partial_totals)
        .groupBy(*REPORT_KEYS)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS))
    )
    nullable_sums = {
        f"{measure}_sum": F.expr(
            f"CASE WHEN {measure}_count > 0 THEN {measure}_sum END"
        )
        for measure in MEASURES
    }
    return merged.filter("trips > 0").withColumns(nullable_sums)


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate totals so that merging the result retracts the originals."""
    return totals.selectExpr(
        *REPORT_KEYS, *(f"-{name} AS {name}" for name in TOTAL_COLUMNS)
    )


def moved_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return groups whose trip count or total amount changed, treating a missing side as 0."""
    sides = [
        totals.selectExpr(
            *REPORT_KEYS, f"trips AS {side}_trips", f"total_amount_sum AS {side}"
        )
        for side, totals in (("old", old), ("new", new))
    ]
    measure_columns = ("old_trips", "new_trips", "old", "new")
    return (
        union_by_name(sides)
        .groupBy(*REPORT_KEYS)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measure_columns))
        .filter("old_trips != new_trips OR old != new")
        .select(
            *REPORT_KEYS,
            "old_trips",
            "new_trips",
            from_hundredths("old").alias("old_total"),
            from_hundredths("new").alias("new_total"),
            from_hundredths(F.col("new") - F.col("old")).alias("total_change"),
        )
    )


def build_revenue_report(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert totals into the 13 report columns, followed by ``extra_columns``."""
    return totals.selectExpr(
        *REPORT_KEYS,
        *(f"{measure}_sum / 100 AS {name}" for measure, name in SUM_MEASURES.items()),
        *(
            f"try_divide({measure}_sum / 100, {measure}_count) AS {name}"
            for measure, name in AVG_MEASURES.items()
        ),
        *extra_columns,
    )


def revenue_by_zone_name(fact: DataFrame) -> DataFrame:
    """Build the main report from trips with zone names, combining ids that share a name."""
    return build_revenue_report(aggregate_revenue_totals(fact, "pickup_zone"))


def revenue_by_zone_name_from_trips(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute :func:`revenue_by_zone_name` directly from trips, without building a fact table."""
    return build_revenue_report(merge_totals(aggregate_zone_name_totals(trips, lookup)))


def revenue_by_location_id(trips: DataFrame) -> DataFrame:
    """Build the report by pickup location id, including unknown ids. No lookup is required."""
    return build_revenue_report(aggregate_revenue_totals(trips, "pulocationid"))


def _build_total_aggregates() -> list[Column]:
    aggregates = [F.count("*").alias("trips")]
    for measure in MEASURES:
        aggregates.append(F.sum(to_hundredths(measure)).alias(f"{measure}_sum"))
        aggregates.append(F.expr(f"count({measure}) AS {measure}_count"))
    return aggregates
