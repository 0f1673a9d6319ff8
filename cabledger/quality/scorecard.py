"""Data quality scorecard that determines whether each monthly file can be published."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import DAY, months_late, trip_seconds
from cabledger.operators.unify import FILE_KEY
from cabledger.operators.zones import with_loss_reason


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum failure rate per check, and maximum factor of row count change between files."""

    untimed: float = 0.02
    off_month: float = 0.10
    unzoned: float = 0.05
    bad_duration: float = 0.05
    negative: float = 0.03
    volume_factor: float = 2.0


def score_files(
    trips: DataFrame, lookup: DataFrame, thresholds: QualityThresholds | None = None
) -> DataFrame:
    """Return each file's failure rates, volume relative to the previous file, and failed checks.

    All checks run in a single pass, so the scorecard costs about as much as the revenue report.
    """
    thresholds = thresholds or QualityThresholds()
    conditions = _build_failure_conditions()
    service_window = Window.partitionBy("service_type").orderBy("file_month")
    volume_ratio = F.col("trips") / F.lag("trips").over(service_window)
    is_volume_stable = F.col("volume_ratio").between(
        1 / thresholds.volume_factor, thresholds.volume_factor
    )
    failures = [
        F.when(F.col(f"{name}_share") > getattr(thresholds, name), name)
        for name in conditions
    ]
    failure_rates = (
        (F.count_if(condition) / F.count("*")).alias(f"{name}_share")
        for name, condition in conditions.items()
    )
    return (
        with_loss_reason(trips, lookup)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("trips"), *failure_rates)
        .withColumn("volume_ratio", volume_ratio)
        .withColumn(
            "failed_checks",
            F.concat_ws(",", *failures, F.when(~is_volume_stable, "volume")),
        )
        .withColumn("passed", F.col("failed_checks") == "")
    )


def _build_failure_conditions() -> dict[str, Column]:
    return {
        "untimed": F.isnull("pickup_datetime") | F.isnull("dropoff_datetime"),
        "off_month": months_late() != 0,
        "unzoned": F.isnotnull("loss_reason"),
        "bad_duration": ~trip_seconds().between(1, DAY),
        "negative": F.col("total_amount") < 0,
    }
