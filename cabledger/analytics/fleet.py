"""Fleet analytics: trip concurrency, wait times, ride pooling and minimum fleet size.

These analyses avoid self-joins on trips. Timestamps have one-second resolution, so trips are first
pre-aggregated per second, which benefits from map-side aggregation. Each window partition then
covers one day with at most one row per second, regardless of zone or route skew. A (zone, day)
partition that is already within that size can skip the pre-aggregation and its shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    from_epoch_seconds,
    month_start,
    to_epoch_seconds,
)
from cabledger.operators.layout import (
    estimate_aggregation_tasks,
    get_parallelism_settings,
)
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.session import temporary_settings
from cabledger.storage import materialize

# A (zone, day) key is skewed if its pickups and dropoffs outnumber the seconds in a day.
CROWDED_ABOVE = DAY
# Unpivot each trip into a departure event and an arrival event.
_TRIP_EVENTS_EXPR = """stack(2, pulocationid, 1, 0, pickup,
                    dolocationid, 0, 1, dropoff) AS (zone, departures, arrivals, second)"""


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per service and day, and when the peak is first reached.

    A trip is active over [pickup, dropoff), and trips longer than a day are excluded. Trips that
    cross midnight are split there, so each day's running count can start from zero.
    """
    deltas = (
        _select_epoch_times(trips)
        .filter(f"dropoff - pickup BETWEEN 1 AND {DAY}")
        .withColumn("midnight", (_to_epoch_day(F.col("pickup")) + 1) * DAY)
        .selectExpr(
            "service_type",
            """stack(3, pickup, 1,
                     if(dropoff > midnight, midnight, NULL), 1,
                     nullif(dropoff, midnight), -1) AS (second, change)""",
        )
        .filter("second IS NOT NULL")
        .groupBy("service_type", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", _to_epoch_day(F.col("second")))
    )
    service_day_window = Window.partitionBy("day", "service_type").orderBy("second")
    earliest_peak_key = F.col("under_way") * DAY - F.col("second")
    return (
        deltas.withColumn("under_way", F.sum("change").over(service_day_window))
        .groupBy("day", "service_type")
        .agg(
            F.max("under_way").alias("peak_trips"),
            from_epoch_seconds(F.max_by("second", earliest_peak_key)).alias("peak_at"),
        )
        .select(
            "service_type",
            _epoch_day_to_date("day").alias("trip_date"),
            "peak_trips",
            "peak_at",
        )
    )


def waits_after_dropoff(trips: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Summarize the wait from a dropoff to the zone's next pickup, by zone and hour of day.

    A dropoff counts as ``followed`` if the wait is at most ``max_wait`` seconds. Pickups early in
    a day are replicated into the previous day's partition so they can match its last dropoffs.
    """

    def to_events(df: DataFrame) -> DataFrame:
        return (
            _select_epoch_times(df)
            .selectExpr(_TRIP_EVENTS_EXPR)
            .filter("zone IS NOT NULL AND second IS NOT NULL")
        )

    traffic = _Traffic.of(trips)
    events = traffic.counted_where_crowded(to_events).withColumnRenamed(
        "zone", "locationid"
    )
    second = F.col("second")
    lookahead_window = (
        Window.partitionBy("locationid", "day")
        .orderBy(second.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    wait = (
        F.min(F.when(F.col("departures") > 0, second)).over(lookahead_window) - second
    )
    matched_dropoffs = F.when(F.col("wait") <= max_wait, F.col("arrivals")).otherwise(0)
    total_wait_seconds = F.sum(matched_dropoffs * F.col("wait"))
    wait_stats = (
        _explode_overlapping_days(events, before=max_wait, after=0)
        # Repartition first: the window's own shuffle would include each pickup timestamp twice.
        .repartition("locationid", "day")
        .withColumn("wait", wait)
        .filter(_is_in_own_day() & (F.col("arrivals") > 0))
        .groupBy(
            "locationid", (F.pmod(second, DAY) / HOUR).cast("int").alias("dropoff_hour")
        )
        .agg(
            F.sum("arrivals").alias("dropoffs"),
            F.sum(matched_dropoffs).alias("followed"),
            F.try_divide(total_wait_seconds, F.sum(matched_dropoffs)).alias(
                "avg_wait_seconds"
            ),
        )
    )
    return _materialize_in_bounded_tasks(wait_stats, 2 * traffic.trips, "waits")


def pooling_potential(trips: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Count the rides that could have been pooled, by pickup zone and month.

    Two rides are partners if they take the same route and start at most ``max_gap`` seconds apart.
    Partner counts are the difference of two running totals, so pairs are never enumerated.
    """
    pickup_counts = (
        _deduplicate_rides(trips)
        .groupBy(*ROUTE_COLUMNS, F.col("pickup").alias("second"))
        .agg(F.count("*").alias("rides"))
    )
    route_day_window = Window.partitionBy(*ROUTE_COLUMNS, "day").orderBy("second")

    def cumulative_rides(offset: int) -> Column:
        frame = route_day_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum("rides").over(frame))

    pooling_stats = (
        _explode_overlapping_days(pickup_counts, before=max_gap, after=max_gap)
        .withColumn(
            "partners", cumulative_rides(max_gap) - cumulative_rides(-max_gap - 1) - 1
        )
        .filter(_is_in_own_day())
        .groupBy(
            "pulocationid", month_start(_epoch_day_to_date("day")).alias("pickup_month")
        )
        .agg(
            F.sum("rides").alias("rides"),
            F.expr("sum(if(partners > 0, rides, 0)) AS poolable_rides"),
            F.max("partners").alias("max_partners"),
        )
    )
    return _materialize_in_bounded_tasks(pooling_stats, trips.count(), "pooling")


def minimum_fleet(trips: DataFrame, max_idle: int = 30 * MINUTE) -> DataFrame:
    """Compute the minimum number of ride chains per service and day, without deadheading.

    A ride can follow another if it starts where that one ends, at most ``max_idle`` seconds later.
    The minimum is the ride count minus the size of a maximum matching of dropoffs to pickups.
    Zones are matched independently. Within a zone, greedy FIFO matching is optimal because all
    cabs have the same idle limit.
    """
    partition_cols = ["day", "zone", "service_type"]

    def to_events(df: DataFrame) -> DataFrame:
        return (
            _deduplicate_rides(df)
            .filter("dropoff > pickup")
            .withColumn("day", _to_epoch_day(F.col("pickup")))
            .selectExpr("service_type", "day", _TRIP_EVENTS_EXPR)
            .filter(_is_in_own_day())
        )

    traffic = _Traffic.of(trips)
    events = traffic.counted_where_crowded(to_events)
    zone_day_window = Window.partitionBy(partition_cols).orderBy("second")
    expired_window = zone_day_window.rangeBetween(
        Window.unboundedPreceding, -max_idle - 1
    )
    departures = events.withColumns(
        {
            "arrived": F.sum("arrivals").over(zone_day_window),
            "gave_up": F.zeroifnull(F.sum("arrivals").over(expired_window)),
        }
    ).filter("departures > 0")
    timeline = F.sort_array(
        F.collect_list(F.struct("second", "departures", "arrived", "gave_up"))
    )
    chain_counts = (
        departures.groupBy(partition_cols)
        .agg(
            F.sum("departures").alias("rides"),
            _match_departures_to_cabs(timeline).alias("hand_overs"),
        )
        .groupBy("service_type", _epoch_day_to_date("day").alias("trip_date"))
        .agg(
            F.sum("rides").alias("rides"),
            F.expr("sum(rides - hand_overs) AS min_chains"),
        )
    )
    return _materialize_in_bounded_tasks(chain_counts, traffic.trips, "fleet")


@dataclass(frozen=True)
class _Traffic:
    """Trips split into non-skewed (``quiet``) and skewed (``crowded``) subsets.

    ``trips`` is the total row count. ``crowded`` includes every trip whose pickup or dropoff has a
    skewed (zone, day) key. Duplicate rows always fall in the same subset.
    """

    trips: int
    quiet: DataFrame
    crowded: DataFrame

    @classmethod
    def of(cls, trips: DataFrame) -> "_Traffic":
        """Detect skew in one pass, collecting zones and days separately to keep the lists small."""
        is_skewed = F.col("count") > CROWDED_ABOVE
        event_count, hot_zones, hot_days = (
            _select_epoch_times(trips)
            .selectExpr(_TRIP_EVENTS_EXPR)
            .groupBy("zone", _to_epoch_day(F.col("second")).alias("day"))
            .count()
            .agg(
                F.zeroifnull(F.sum("count")),
                F.collect_set(F.when(is_skewed, F.col("zone"))),
                F.collect_set(F.when(is_skewed, F.col("day"))),
            )
            .first()
        )

        def is_hot_key(zone_col: str, time_col: str) -> Column:
            return F.col(zone_col).isin(hot_zones) & _to_epoch_day(
                to_epoch_seconds(time_col)
            ).isin(hot_days)

        has_hot_pickup_key = is_hot_key("pulocationid", "pickup_datetime")
        has_hot_key = has_hot_pickup_key | is_hot_key(
            "dolocationid", "dropoff_datetime"
        )
        return cls(
            event_count // 2,
            trips.filter(~has_hot_key.eqNullSafe(True)),
            trips.filter(has_hot_key),
        )

    def counted_where_crowded(
        self, to_events: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``to_events`` to all trips, pre-aggregating the skewed subset per second.

        Non-skewed events are not aggregated, so multiple rows can share the same second.
        """
        count_cols = ("departures", "arrivals")
        skewed_events = to_events(self.crowded)
        grouped = skewed_events.groupBy(skewed_events.drop(*count_cols).columns)
        skewed_counts = grouped.agg(*(F.sum(name).alias(name) for name in count_cols))
        return to_events(self.quiet).unionByName(skewed_counts)


def _materialize_in_bounded_tasks(
    summary: DataFrame, rows: int, label: str
) -> DataFrame:
    """Materialize a ride or event summary with parallelism sized for ``rows`` input rows.

    Spark sizes tasks by compressed bytes, but a ride is about 20 times larger in a hash table.
    Unlike a repartition, session settings apply to every stage and preserve map-side aggregation.
    """
    spark = summary.sparkSession
    with temporary_settings(
        spark, get_parallelism_settings(estimate_aggregation_tasks(spark, rows))
    ):
        return materialize(
            summary.repartition(spark.sparkContext.defaultParallelism), label
        )


def _match_departures_to_cabs(timeline: Column) -> Column:
    """Count a zone's departures that can be matched to waiting cabs in FIFO order.

    The accumulator's ``gone`` field counts cabs already dequeued, whether matched or expired.
    """

    def match_event(acc: Column, event: Column) -> Column:
        dequeued = F.greatest(acc["gone"], event["gave_up"])
        matched = F.least(event["departures"], event["arrived"] - dequeued)
        return F.struct(
            (dequeued + matched).alias("gone"),
            (acc["served"] + matched).alias("served"),
        )

    initial_state = F.expr("named_struct('gone', 0L, 'served', 0L)")
    return F.aggregate(timeline, initial_state, match_event, lambda acc: acc["served"])


def _select_epoch_times(trips: DataFrame) -> DataFrame:
    return trips.select(
        "service_type",
        *ROUTE_COLUMNS,
        to_epoch_seconds("pickup_datetime").alias("pickup"),
        to_epoch_seconds("dropoff_datetime").alias("dropoff"),
    )


def _deduplicate_rides(trips: DataFrame) -> DataFrame:
    """Drop trips with a null zone or timestamp and deduplicate by service, route and times."""
    complete_trips = trips.dropna(
        subset=[*ROUTE_COLUMNS, "pickup_datetime", "dropoff_datetime"]
    )
    return _select_epoch_times(complete_trips).distinct()


def _explode_overlapping_days(seconds: DataFrame, before: int, after: int) -> DataFrame:
    """Replicate each row for every ``day`` overlapping ``[second - before, second + after]``."""
    second = F.col("second")
    days = F.sequence(_to_epoch_day(second - before), _to_epoch_day(second + after))
    return seconds.withColumn("day", F.explode(days))


def _is_in_own_day() -> Column:
    return _to_epoch_day(F.col("second")) == F.col("day")


def _to_epoch_day(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / DAY)


def _epoch_day_to_date(day: str) -> Column:
    return F.date_from_unix_date(F.col(day).cast("int"))
