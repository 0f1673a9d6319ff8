"""Column profiling: null rates, summary statistics and code frequencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import GREEN, Feed
from cabledger.operators.order_statistics import column_value_counts
from cabledger.operators.revenue import MEASURES
from cabledger.operators.unify import FILE_KEY
from cabledger.storage import materialize

CODED_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "payment_type",
    "store_and_fwd_flag",
    "trip_type",
)


def profile_nulls(feed: Feed, df: DataFrame) -> DataFrame:
    """Compute null counts and rates per declared column and monthly file in a single pass."""
    non_null_counts = ", ".join(
        f"'{feed.plain_name(name)}', count({name})" for name in feed.columns
    )
    return (
        df.groupBy("file_month")
        .agg(
            F.count("*").alias("row_count"), F.expr(f"map({non_null_counts}) AS filled")
        )
        .select("*", F.explode("filled").alias("column_name", "value_count"))
        .selectExpr(
            f"'{feed.name}' AS service_type",
            "file_month",
            "column_name",
            "row_count",
            "row_count - value_count AS null_count",
            "(row_count - value_count) / row_count AS null_rate",
        )
    )


def profile_measures(trips: DataFrame) -> DataFrame:
    """Compute counts, range, mean and standard deviation of each measure per service.

    All statistics are derived from value frequencies, so the trips are scanned once and the exact
    distinct count has no extra cost.
    """
    group_keys = ["service_type", "column_name"]
    counts = materialize(
        column_value_counts(trips, ["service_type"], MEASURES), "measure-counts"
    )
    value = F.col("value")
    frequency = F.when(value.isNull(), 0).otherwise(F.col("frequency"))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    means = counts.groupBy(group_keys).agg(
        F.try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean_value")
    )
    squared_deviations = F.sum(F.pow(value - F.col("mean_value"), 2) * frequency)
    degrees_of_freedom = F.sum(frequency) - 1
    stddev = F.when(
        degrees_of_freedom > 0, F.sqrt(squared_deviations / degrees_of_freedom)
    )
    return (
        counts.join(means, group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum(frequency).alias("value_count"),
            F.count(value).alias("distinct_count"),
            count_where(value == 0).alias("zero_count"),
            count_where(value < 0).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.first("mean_value").alias("mean_value"),
            stddev.alias("stddev_value"),
        )
    )


def profile_codes(trips: DataFrame) -> DataFrame:
    """Return the frequency and first and last file month of each code per service, including null.

    ``trips`` must include the green feed's ``trip_type``. Code combinations have low cardinality,
    so they are counted first and only the aggregated rows are unpivoted.
    """
    combinations = trips.groupBy(*FILE_KEY, *CODED_COLUMNS).count()
    string_codes = combinations.withColumns(
        {name: F.col(name).cast("string") for name in CODED_COLUMNS}
    )
    column_window = Window.partitionBy("service_type", "column_name")
    return (
        string_codes.unpivot([*FILE_KEY, "count"], CODED_COLUMNS, "column_name", "code")
        .filter(
            (F.col("column_name") != "trip_type")
            | (F.col("service_type") == GREEN.name)
        )
        .groupBy("service_type", "column_name", "code")
        .agg(
            F.sum("count").alias("trips"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
        .select(
            "service_type",
            "column_name",
            "code",
            "trips",
            (F.col("trips") / F.sum("trips").over(column_window)).alias("share"),
            "first_file_month",
            "last_file_month",
        )
    )
