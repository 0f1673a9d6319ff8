"""Month-ahead daily pickup forecasts per zone, from each feed's level and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import month_of, months_late
from cabledger.storage import materialize

LEVEL_HALF_LIFE_DAYS = 28
# Prior strength: the pickup count at which zone and feed weekly seasonality get equal weight.
PATTERN_PRIOR_PICKUPS = 100


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Materialize ``pickups`` per service, zone and ``day`` for trips within their file month."""
    counts = (
        trips.filter(F.isnotnull("pulocationid") & (months_late() == 0))
        .groupBy(
            "service_type", "pulocationid", F.to_date("pickup_datetime").alias("day")
        )
        .agg(F.count("*").alias("pickups"))
    )
    return materialize(counts, "daily-pickups")


def forecast_month(daily_counts: DataFrame, month: date) -> DataFrame:
    """Compute ``forecast_pickups`` per zone and ``day`` of ``month``, using only earlier data.

    Each feed is forecast independently from the months it delivered, so a missing file is not
    treated as zero demand. A zone gets its share of the feed's forecast for that weekday, adjusted
    by its own weekly seasonality, which is shrunk towards the feed's for low-volume zones.
    """
    history = daily_counts.filter(F.col("day") < month).withColumn(
        "weekday", F.weekday("day")
    )
    zone_keys = ["service_type", "pulocationid"]
    zone_totals = history.groupBy(zone_keys).agg(F.sum("pickups").alias("zone_pickups"))
    zone_weekday_totals = history.groupBy(*zone_keys, "weekday").agg(
        F.sum("pickups").alias("observed")
    )

    zone_share = F.col("zone_pickups") / F.col("feed_pickups")
    seasonal_factor = (F.zeroifnull("observed") + PATTERN_PRIOR_PICKUPS) / (
        zone_share * F.col("weekday_pickups") + PATTERN_PRIOR_PICKUPS
    )
    return (
        zone_totals.join(_forecast_feed_weekdays(history), "service_type")
        .join(zone_weekday_totals, [*zone_keys, "weekday"], "left")
        .groupBy("pulocationid", "weekday")
        .agg(
            F.sum(F.col("feed_forecast") * zone_share * seasonal_factor).alias(
                "forecast_pickups"
            )
        )
        .withColumn("day", F.explode(_dates_in_month(F.lit(month))))
        .filter(F.weekday("day") == F.col("weekday"))
        .select("pulocationid", "day", "forecast_pickups")
    )


def backtest_month(daily_counts: DataFrame, month: date) -> DataFrame:
    """Join the forecast to actuals and a naive baseline that repeats the day before ``month``."""
    actuals = daily_counts.groupBy("pulocationid", "day").agg(
        F.sum("pickups").alias("actual")
    )
    baseline = actuals.filter(F.col("day") == month - timedelta(days=1))
    return (
        forecast_month(daily_counts, month)
        .join(actuals, ["pulocationid", "day"], "left")
        .join(
            baseline.selectExpr("pulocationid", "actual AS baseline"),
            "pulocationid",
            "left",
        )
        .selectExpr(
            "pulocationid",
            "day AS trip_date",
            "zeroifnull(actual) AS actual_pickups",
            "zeroifnull(baseline) AS baseline_pickups",
            "forecast_pickups",
        )
    )


def _forecast_feed_weekdays(history: DataFrame) -> DataFrame:
    """Compute historical pickup totals and a single-day ``feed_forecast`` per feed and weekday."""
    date_spine = (
        history.select("service_type", month_of("day").alias("month"))
        .distinct()
        .select("service_type", F.explode(_dates_in_month(F.col("month"))).alias("day"))
    )
    daily_totals = history.groupBy("service_type", "day").agg(
        F.sum("pickups").alias("pickups")
    )
    feed_window = Window.partitionBy("service_type")

    def sum_over_feed(column: str) -> Column:
        return F.sum(column).over(feed_window)

    age_days = F.datediff(F.max("day").over(feed_window), "day")
    recent_level = sum_over_feed("recent_pickups") / sum_over_feed("recent_days")
    long_run_level = sum_over_feed("weekday_pickups") / sum_over_feed("days")
    feed_forecast = (
        F.col("weekday_pickups") / F.col("days") * recent_level / long_run_level
    )
    return (
        date_spine.join(daily_totals, ["service_type", "day"], "left")
        .fillna(0, ["pickups"])
        .withColumn("recency", F.pow(F.lit(0.5), age_days / LEVEL_HALF_LIFE_DAYS))
        .groupBy("service_type", F.weekday("day").alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.sum("pickups").alias("weekday_pickups"),
            F.sum("recency").alias("recent_days"),
            F.sum(F.col("recency") * F.col("pickups")).alias("recent_pickups"),
        )
        .select(
            "service_type",
            "weekday",
            "weekday_pickups",
            sum_over_feed("weekday_pickups").alias("feed_pickups"),
            feed_forecast.alias("feed_forecast"),
        )
    )


def _dates_in_month(month: Column) -> Column:
    return F.sequence(month, F.last_day(month))
