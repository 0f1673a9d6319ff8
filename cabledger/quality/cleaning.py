"""Trip cleaning: quarantine invalid trips, normalize the store-and-forward flag and deduplicate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import COMMON_COLUMNS, TRIP_COLUMNS
from cabledger.functions.clock import DAY, month_start, months_late, trip_seconds
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.zones import with_loss_reason
from cabledger.session import map_concurrently
from cabledger.sinks.folders import overwrite_folder

# Maximum number of months by which a trip's file month may precede or follow its pickup month.
MAX_MONTHS_EARLY = 1
MAX_MONTHS_LATE = 12
SURPLUS_COPY = "surplus_copy"


@dataclass(frozen=True)
class CleanedTrips:
    """The stored result of cleaning.

    ``quarantine`` has the trip columns, a rejection ``reason``, and ``copies``, the number of input
    rows that each row represents.
    """

    clean: DataFrame
    quarantine: DataFrame


def clean_and_store(trips: DataFrame, lookup: DataFrame, folder: str) -> CleanedTrips:
    """Write ``<folder>/verdict=clean`` and ``verdict=quarantined``; raise on a row count mismatch."""
    verdict = F.when(F.isnull("reason"), "clean").otherwise("quarantined")
    classified = with_verdicts(trips, lookup).withColumn("verdict", verdict)
    stored = overwrite_folder(classified, folder, partition_by=["verdict"])

    row_counts = [trips.agg(F.count("*")), stored.agg(F.zeroifnull(F.sum("copies")))]
    input_count, output_count = map_concurrently(
        trips.sparkSession, lambda df: df.first()[0], row_counts
    )
    if input_count != output_count:
        raise RuntimeError(
            f"cleaning received {input_count} rows but accounts for {output_count}"
        )
    return CleanedTrips(
        clean=stored.filter("verdict = 'clean'").selectExpr(*TRIP_COLUMNS),
        quarantine=stored.filter("verdict = 'quarantined'").drop("verdict"),
    )


def measure_cleaning(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by service, pickup month and ``clean`` or rejection reason."""
    period_keys = ["service_type", "revenue_month"]
    return (
        with_verdicts(trips, lookup)
        .withColumn("revenue_month", month_start("pickup_datetime"))
        .groupBy(*period_keys, F.coalesce("reason", F.lit("clean")).alias("verdict"))
        .agg(
            F.sum("copies").alias("trips"),
            from_hundredths(
                F.sum(F.col("copies") * to_hundredths("total_amount"))
            ).alias("total_amount"),
        )
        .withColumn(
            "trip_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy(period_keys)),
        )
    )


def with_verdicts(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each record with its ``copies`` count and rejection ``reason`` (null if clean).

    The first occurrence of a valid record is clean and takes the earliest file month. Its
    duplicates collapse into one row with the latest. Invalid rows keep their file month and flag.
    Partial aggregation before the only shuffle prevents skew from heavily duplicated records.
    """
    is_valid = F.isnull("reason")
    flag = F.upper(F.trim("store_and_fwd_flag"))
    normalized_flag = F.when(~is_valid, F.col("store_and_fwd_flag")).when(
        flag.isin("Y", "N"), flag
    )
    return (
        with_loss_reason(trips, lookup)
        .withColumn("reason", _first_failed_rule())
        .withColumn("store_and_fwd_flag", normalized_flag)
        .withColumn("rejected_from", F.when(~is_valid, F.col("file_month")))
        .groupBy(*COMMON_COLUMNS, "service_type", "reason", "rejected_from")
        .agg(
            F.count("*").alias("filed"),
            F.min("file_month").alias("earliest"),
            F.max("file_month").alias("latest"),
        )
        .withColumn("surplus", F.when(is_valid, F.col("filed") - 1).otherwise(0))
        .selectExpr(
            *COMMON_COLUMNS,
            "service_type",
            f"""stack(2, earliest, reason, filed - surplus,
                      latest, '{SURPLUS_COPY}', surplus) AS (file_month, reason, copies)""",
        )
        .filter("copies > 0")
    )


def _first_failed_rule() -> Column:
    rules = {
        "implausible_pickup_time": months_late().between(
            -MAX_MONTHS_EARLY, MAX_MONTHS_LATE
        ),
        "implausible_duration": trip_seconds().between(1, DAY),
        "implausible_distance": F.col("trip_distance") >= 0,
        "implausible_total": F.col("total_amount") >= 0,
    }
    violations = (
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    return F.coalesce(*violations, "loss_reason")
