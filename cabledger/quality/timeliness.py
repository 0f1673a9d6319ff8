"""Timeliness checks for late-arriving trips and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import months_late
from cabledger.functions.money import exact_sum, to_hundredths, from_hundredths
from cabledger.operators.unify import FILE_KEY
from cabledger.storage import materialize


def measure_late_arrivals(trips: DataFrame) -> DataFrame:
    """Aggregate each monthly file's trips and revenue by arrival delay in months."""
    file_window = Window.partitionBy(*FILE_KEY)
    return (
        trips.groupBy(*FILE_KEY, months_late().alias("months_late"))
        .agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount")
        )
        .select(
            *FILE_KEY,
            "months_late",
            "trips",
            (F.col("trips") / F.sum("trips").over(file_window)).alias("file_share"),
            "total_amount",
        )
    )


def forecast_late_revenue(trips: DataFrame, horizon: int = 12) -> DataFrame:
    """Return each pickup month's revenue to date and the late revenue expected from pending files.

    Revenue is late if it arrived in any later month's file, and on time otherwise. Trips without a
    pickup time are grouped under a null month.

    The file that arrives ``delay`` months later adds a fraction of a month's on-time revenue. That
    ratio is estimated from months whose later file has arrived, and applied to those where it is
    pending, up to ``horizon`` months. A missing file counts as pending, not as zero revenue. A
    month whose own file is missing has no baseline, so its forecast columns are null.
    """
    revenue_by_delay = materialize(
        trips.groupBy(*FILE_KEY, months_late().alias("delay")).agg(
            F.sum(to_hundredths("total_amount")).alias("cents")
        ),
        "filed-revenue",
    )
    files = revenue_by_delay.groupBy(*FILE_KEY).agg(
        F.expr("zeroifnull(sum(if(delay = 0, cents, 0))) AS own")
    )
    later_files = (
        files.selectExpr("service_type", "file_month AS month", "own AS on_time")
        .withColumn("delay", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("file_month", F.add_months("month", F.col("delay")))
        .join(files, list(FILE_KEY), "left")
        .join(revenue_by_delay, [*FILE_KEY, "delay"], "left")
    )
    is_pending = F.isnull("own")
    delay_window = Window.partitionBy("service_type", "delay")
    baseline = F.sum(F.when(~is_pending, F.col("on_time"))).over(delay_window)
    late_ratio = F.when(
        is_pending & (baseline > 0), F.sum("cents").over(delay_window) / baseline
    )
    forecast = (
        later_files.withColumn("expected", F.col("on_time") * late_ratio)
        .groupBy("service_type", "month")
        .agg(
            F.count_if(is_pending).alias("files_awaited"),
            from_hundredths(F.zeroifnull(F.sum("expected"))).alias(
                "expected_late_total"
            ),
        )
    )
    actuals = revenue_by_delay.groupBy(
        "service_type", F.expr("add_months(file_month, -delay) AS month")
    ).agg(
        from_hundredths(F.expr("zeroifnull(sum(if(delay > 0, 0, cents)))")).alias(
            "on_time_total"
        ),
        from_hundredths(F.expr("zeroifnull(sum(if(delay > 0, cents, 0)))")).alias(
            "late_total"
        ),
    )
    return (
        actuals.join(forecast, ["service_type", "month"], "full")
        .fillna(0, ["on_time_total", "late_total"])
        .withColumn("month", F.col("month").cast("timestamp_ntz"))
        .withColumnRenamed("month", "revenue_month")
    )


def find_reporting_gaps(trips: DataFrame) -> DataFrame:
    """Find runs of days with no trips between two active days, per service and vendor.

    Only trips picked up in their file month are included, so late-arriving rows and incorrect
    timestamps neither hide nor create a gap.
    """
    active_days = (
        trips.filter(F.isnotnull("vendorid") & (months_late() == 0))
        .groupBy("service_type", "vendorid", F.to_date("pickup_datetime").alias("day"))
        .count()
    )
    vendor_window = Window.partitionBy("service_type", "vendorid").orderBy("day")
    return (
        active_days.withColumn("next_day", F.lead("day").over(vendor_window))
        .select(
            "service_type",
            "vendorid",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "day") - 1).alias("gap_days"),
            F.col("count").alias("trips_day_before"),
        )
        .filter("gap_days > 0")
    )
