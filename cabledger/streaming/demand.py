"""Streaming demand metrics per zone, computed from recent trips that have a pickup zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import MINUTE, from_epoch_seconds, to_epoch_seconds
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.streaming.inbox import END_OF_FEED
from cabledger.streaming.job import (
    AppendModeTable,
    StreamTable,
    event_day,
    event_time,
    is_recent,
)
from cabledger.streaming.totals import MonthlyTotals

INPUT_COLUMNS = ("pickup_datetime", "pulocationid", "total_amount", "file_month")
# A file's recent pickups span two calendar months and can arrive out of order.
WATERMARK_DELAY = "62 days"
END_OF_TIME = date(9999, 1, 1)


class SlidingDemand(MonthlyTotals):
    """Pickups and revenue per zone, in windows of ``steps_per_window`` steps sliding by one step.

    Each trip is aggregated once into its step, and windows are derived from the step totals. A
    window is written as soon as it has a pickup and updated when late pickups arrive.
    """

    time_column = "window_start"

    def __init__(
        self,
        stream: DataFrame,
        root: str,
        step_minutes: int = 15,
        steps_per_window: int = 4,
    ) -> None:
        super().__init__(stream.filter(_is_accepted()).select(*INPUT_COLUMNS), root)
        self._step = step_minutes * MINUTE
        self._steps = steps_per_window

    def read(self) -> DataFrame:
        """Return the current totals for every window with at least one pickup."""
        return self._current_totals().select(
            "pulocationid",
            "window_start",
            from_epoch_seconds(
                to_epoch_seconds("window_start") + self._steps * self._step
            ).alias("window_end"),
            "pickups",
            from_hundredths("cents").alias("total_amount"),
        )

    def _totals_of(self, trips_df: DataFrame) -> DataFrame:
        start_steps = F.sequence(F.col("step") - self._steps + 1, "step")
        window_start = from_epoch_seconds(F.col("first_step") * self._step).alias(
            "window_start"
        )
        return (
            trips_df.withColumn(
                "step", F.floor(to_epoch_seconds("pickup_datetime") / self._step)
            )
            .groupBy("pulocationid", "step")
            .agg(
                F.count("*").alias("pickups"),
                F.sum(to_hundredths("total_amount")).alias("cents"),
            )
            .withColumn("first_step", F.explode(start_steps))
            .select("pulocationid", window_start, "pickups", "cents")
        )

    def _added_up(self, totals_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("pickups", "cents"))
        return totals_df.groupBy("pulocationid", "window_start").agg(*sums)


def busy_spells(
    stream: DataFrame, root: str, max_pause: str = "900 seconds", min_pickups: int = 3
) -> StreamTable:
    """Sessionize pickups per zone, using ``max_pause`` as the session gap.

    A late trip can still merge two sessions, so a session is only written once the watermark has
    passed it or the inbox is closed.
    """
    is_end_marker = F.col(END_OF_FEED)
    event_ts = F.when(is_end_marker, event_day(F.lit(END_OF_TIME))).otherwise(
        event_time("pickup_datetime")
    )
    sessions_df = (
        stream.filter(is_end_marker | _is_accepted())
        .withColumn("moment", event_ts)
        .withWatermark("moment", WATERMARK_DELAY)
        .groupBy("pulocationid", F.session_window("moment", max_pause))
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("pickup_datetime").alias("pickups"),
        )
        .filter(F.col("pickups") >= min_pickups)
        .drop("session_window")
    )
    return AppendModeTable(sessions_df, root)


def _is_accepted() -> Column:
    return F.isnotnull("pulocationid") & is_recent()
