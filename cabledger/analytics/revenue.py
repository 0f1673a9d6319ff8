"""Revenue views for the dashboard. ``zoned_trips`` arguments are trips enriched with zone names.

Each view starts with a group-by that benefits from map-side aggregation, so window functions run
over zone, month or day aggregates rather than individual trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS
from cabledger.functions.clock import month_index, month_start
from cabledger.functions.money import exact_sum, to_hundredths, from_hundredths
from cabledger.operators.calendar import build_date_spine
from cabledger.operators.joins import join_null_safe
from cabledger.operators.order_statistics import (
    quantile_position,
    upper_middle,
    value_counts,
    wide_order_statistics,
)
from cabledger.operators.revenue import aggregate_revenue_totals
from cabledger.storage import materialize

DISTANCE_BANDS = (0, 1, 2, 5, 10, 20, 100)


def build_revenue_cube(zoned_trips: DataFrame) -> DataFrame:
    """Build a revenue cube over pickup borough, month and service.

    ``total_level`` is the grouping ID, which distinguishes subtotals from null values. Its bits
    4, 2 and 1 are set when borough, month and service are rolled up, respectively. The cube
    expands pre-aggregated zone totals rather than individual trips.
    """
    dimensions = ("pickup_borough", "revenue_month", "service_type")
    zone_totals = (
        zoned_trips.withColumn("revenue_month", month_start("pickup_datetime"))
        .groupBy(*dimensions, "pulocationid")
        .agg(
            F.count("*").alias("trips"),
            F.sum(to_hundredths("total_amount")).alias("total"),
            F.sum(to_hundredths("tip_amount")).alias("tips"),
            F.sum(to_hundredths("trip_distance")).alias("distance"),
            F.count("trip_distance").alias("measured"),
        )
    )
    metrics = {
        "trips": F.sum("trips"),
        "pickup_zones": F.count_distinct("pulocationid"),
        "total_amount": from_hundredths(F.sum("total")),
        "tip_amount": from_hundredths(F.sum("tips")),
        "avg_trip_distance": F.try_divide(
            from_hundredths(F.sum("distance")), F.sum("measured")
        ),
    }
    return (
        zone_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("total_level", *dimensions, *metrics)
    )


def get_top_zones(zoned_trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` zone names by revenue per service and month, with revenue shares."""
    month_window = Window.partitionBy("service_type", "revenue_month")
    return (
        _aggregate_monthly_cents(zoned_trips.filter("pickup_zone IS NOT NULL"))
        .select(
            "service_type",
            "revenue_month",
            F.row_number()
            .over(month_window.orderBy(F.desc("cents"), "revenue_zone"))
            .alias("zone_rank"),
            "revenue_zone",
            from_hundredths("cents").alias("total_amount"),
            _ratio_to(F.sum("cents").over(month_window)).alias("share"),
        )
        .filter(F.col("zone_rank") <= top_n)
    )


def compute_revenue_growth(zoned_trips: DataFrame) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue metrics per zone.

    Lags use calendar months rather than rows, so an earlier month never replaces a missing one.
    """
    partition_cols = ("revenue_zone", "service_type")
    lag_window = Window.partitionBy(*partition_cols).orderBy("month_no")
    ytd_window = Window.partitionBy(*partition_cols, F.year("revenue_month")).orderBy(
        "month_no"
    )

    def lag_revenue(months: int) -> Column:
        return F.sum("cents").over(lag_window.rangeBetween(-months, -months))

    return (
        _aggregate_monthly_cents(zoned_trips)
        .withColumn("month_no", month_index("revenue_month"))
        .select(
            *partition_cols,
            "revenue_month",
            from_hundredths("cents").alias("total_amount"),
            _ratio_to(lag_revenue(1)).alias("month_ratio"),
            _ratio_to(lag_revenue(12)).alias("year_ratio"),
            from_hundredths(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        )
    )


def build_revenue_bridge(zoned_trips: DataFrame) -> DataFrame:
    """Decompose each service's month-over-month revenue change into volume, price and mix effects.

    Volume is the change in trip count valued at the previous calendar month's revenue per trip.
    Price is the effect of changes in revenue per trip within zones served in both months. Mix is
    the residual from trips shifting between higher- and lower-priced zones. The previous total
    plus the three effects equals the current total.
    """

    def lag_one_month(column: str, *partition_cols: str) -> Column:
        lag_window = Window.partitionBy(*partition_cols).orderBy(
            month_index("revenue_month")
        )
        return F.sum(column).over(lag_window.rangeBetween(-1, -1))

    def revenue_at_prior_price(*partition_cols: str) -> Column:
        return (
            F.col("trips")
            * lag_one_month("cents", *partition_cols)
            / lag_one_month("trips", *partition_cols)
        )

    return (
        _aggregate_monthly_cents(zoned_trips)
        .withColumn(
            "price",
            F.col("cents") - revenue_at_prior_price("service_type", "revenue_zone"),
        )
        .groupBy("service_type", "revenue_month")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("trips", "cents", "price")
            )
        )
        .withColumn("previous", lag_one_month("cents", "service_type"))
        .withColumn("scaled", revenue_at_prior_price("service_type"))
        .filter("previous IS NOT NULL")
        .select(
            "service_type",
            "revenue_month",
            from_hundredths("previous").alias("previous_total"),
            from_hundredths(F.expr("scaled - previous")).alias("volume_effect"),
            from_hundredths(F.expr("cents - scaled - price")).alias("mix_effect"),
            from_hundredths("price").alias("price_effect"),
            from_hundredths("cents").alias("total_amount"),
        )
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue per service over the files' date range, zero-filling gaps."""
    services = F.explode(F.lit([feed.name for feed in FEEDS]))
    date_spine = build_date_spine(trips).withColumn("service_type", services)
    daily_totals = trips.groupBy(
        "service_type", F.to_date("pickup_datetime").alias("day")
    ).agg(
        F.count("*").alias("trips"), F.sum(to_hundredths("total_amount")).alias("cents")
    )
    service_window = Window.partitionBy("service_type").orderBy("day")
    return (
        date_spine.join(daily_totals, ["service_type", "day"], "left")
        .fillna(0, ["trips", "cents"])
        .select(
            "service_type",
            F.col("day").alias("trip_date"),
            "trips",
            from_hundredths("cents").alias("total_amount"),
            from_hundredths(
                F.avg("cents").over(service_window.rowsBetween(-6, 0))
            ).alias("avg_7_days"),
            from_hundredths(F.sum("cents").over(service_window)).alias("running_total"),
        )
    )


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tips by service, month and payment type.

    ``tip_rate`` is total tips divided by total fares for trips with a positive fare and a
    non-negative tip.
    """
    has_valid_amounts = F.expr("fare_amount > 0 AND tip_amount >= 0")
    tips = F.sum(F.when(has_valid_amounts, to_hundredths("tip_amount")))
    fares = F.sum(F.when(has_valid_amounts, to_hundredths("fare_amount")))
    month_window = Window.partitionBy("service_type", "revenue_month")
    return (
        trips.groupBy(
            "service_type",
            month_start("pickup_datetime").alias("revenue_month"),
            "payment_type",
        )
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("total_amount"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            F.try_divide(tips, fares).alias("tip_rate"),
        )
        .select(
            "service_type",
            "revenue_month",
            "payment_type",
            "trips",
            (F.col("trips") / F.sum("trips").over(month_window)).alias("trip_share"),
            "total_amount",
            "tipped_trips",
            "tip_rate",
        )
    )


def summarize_fares_by_distance_band(trips: DataFrame) -> DataFrame:
    """Compute the exact median fare and fare per mile by service, rate code and distance band."""
    group_cols = ["service_type", "ratecodeid", "band_from"]
    distance = F.col("trip_distance")
    band_from = F.coalesce(
        *(F.when(distance >= bound, bound) for bound in reversed(DISTANCE_BANDS))
    )
    banded_trips = trips.filter("trip_distance > 0 AND fare_amount > 0").withColumn(
        "band_from", band_from
    )
    total_distance = F.sum(to_hundredths("trip_distance")).alias("distance")
    fare_cents = to_hundredths("fare_amount")
    fare_counts = materialize(
        value_counts(banded_trips, group_cols, fare_cents, total_distance),
        "fare-counts",
    )

    median_positions = {"lower": quantile_position(1, 2), "upper": upper_middle}
    median_bounds = wide_order_statistics(fare_counts, group_cols, median_positions)
    fares_per_mile = fare_counts.groupBy(group_cols).agg(
        F.expr("try_divide(sum(value * frequency), sum(distance)) AS fare_per_mile")
    )
    return join_null_safe(median_bounds, fares_per_mile, group_cols).select(
        *group_cols,
        F.col("n").alias("trips"),
        from_hundredths((F.col("lower") + F.col("upper")) / 2).alias("median_fare"),
        "fare_per_mile",
    )


def _aggregate_monthly_cents(zoned_trips: DataFrame) -> DataFrame:
    valid_trips = zoned_trips.filter(
        "pickup_datetime IS NOT NULL AND total_amount IS NOT NULL"
    )
    return aggregate_revenue_totals(valid_trips, "pickup_zone").withColumnRenamed(
        "total_amount_sum", "cents"
    )


def _ratio_to(base_cents: Column) -> Column:
    return F.when(base_cents > 0, F.col("cents") / base_cents)
