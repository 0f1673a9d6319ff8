"""Named queries that replay the tables in a data directory through the streaming jobs.

The input is split into several deliveries. The job is stopped after each one and restarted from its
checkpoint for the next, and the result is read from the job's output table.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS, TRIP_COLUMNS
from cabledger.functions.money import exact_sum
from cabledger.operators.layout import (
    estimate_aggregation_tasks,
    get_parallelism_settings,
)
from cabledger.operators.unify import FILE_KEY, union_feeds
from cabledger.session import temporary_settings
from cabledger.sources.landing import LandingFolder, extract_month_from_path
from cabledger.sources.tables import SourceTables
from cabledger.storage import new_scratch_path
from cabledger.streaming import dedup, demand, layers, reversals
from cabledger.streaming.inbox import TripInbox
from cabledger.streaming.job import StreamTable, catch_up

StreamJob = Callable[[DataFrame, str], StreamTable]

MIN_DELIVERIES = 2
STORED_BYTES_PER_DELIVERY = 1024**3
STORED_BYTES_PER_STATE_PARTITION = 1024**3


def stream_file_ingest(
    spark: SparkSession, data_dir: str, restart_after: date = date(2020, 9, 1)
) -> DataFrame:
    """Ingest landing files and return row count, null pickups and revenue per monthly file."""
    lines = SourceTables(spark, data_dir).csv_lines()
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    raw_tables = {
        feed: layers.RawTable(landing, feed, new_scratch_path(spark, feed.name))
        for feed in FEEDS
    }
    is_first_delivery = extract_month_from_path("file_path") <= restart_after
    for delivery_df in (
        lines.filter(is_first_delivery),
        lines.filter(~is_first_delivery),
    ):
        landing.receive(delivery_df)
        catch_up(list(raw_tables.values()))
    return (
        union_feeds(lambda feed: raw_tables[feed].read())
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("pickup_datetime")).alias("null_pickups"),
            exact_sum("total_amount").alias("total_amount"),
        )
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table by enriching incoming trips with zone names."""
    tables = SourceTables(spark, data_dir)
    return _replay_trips(
        tables, [partial(layers.fact_table, lookup=tables.zone_lookup())]
    )


def stream_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue report incrementally, including arbitrarily late trips."""
    tables = SourceTables(spark, data_dir)
    return _replay_trips(
        tables, [partial(layers.RevenueReportTable, lookup=tables.zone_lookup())]
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each recent trip and route other trips to a separate table."""
    jobs = [dedup.first_copies, dedup.trips_set_aside]
    return _replay_trips(SourceTables(spark, data_dir), jobs, group_per_trip=True)


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue per zone over a one-hour window sliding every 15 minutes."""
    return _replay_trips(
        SourceTables(spark, data_dir), [demand.SlidingDemand], demand.INPUT_COLUMNS
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone session windows with at least three pickups and no gap over 15 minutes."""
    return _replay_trips(
        SourceTables(spark, data_dir), [demand.busy_spells], demand.INPUT_COLUMNS
    )


def stream_reversal_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reversal with the file month of its matching recent charge, if any."""
    jobs = [reversals.ReversalMatches]
    return _replay_trips(
        SourceTables(spark, data_dir),
        jobs,
        reversals.INPUT_COLUMNS,
        group_per_trip=True,
    )


def _replay_trips(
    tables: SourceTables,
    jobs: Sequence[StreamJob],
    columns: Iterable[str] = TRIP_COLUMNS,
    group_per_trip: bool = False,
) -> DataFrame:
    """Stream the given ``columns`` of all trips through the jobs and return the first job's output.

    Set ``group_per_trip`` for jobs that group by trip, to size parallelism for the largest delivery.
    A file source uses its session's current settings, so they must stay set until the jobs stop.
    """
    spark = tables.spark
    input_bytes = tables.trip_bytes()
    num_deliveries = max(MIN_DELIVERIES, ceil(input_bytes / STORED_BYTES_PER_DELIVERY))
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(input_bytes / STORED_BYTES_PER_STATE_PARTITION),
    )
    trips = tables.trips().select(*columns)
    settings = {}
    if group_per_trip:
        max_delivery_trips = _estimate_max_trips_per_delivery(trips, num_deliveries)
        state_partitions = max(
            state_partitions, estimate_aggregation_tasks(spark, max_delivery_trips)
        )
        settings = get_parallelism_settings(state_partitions)
    inbox = TripInbox(spark, new_scratch_path(spark, "inbox"))
    output_tables = [
        job(inbox.stream(), new_scratch_path(spark, "stream")) for job in jobs
    ]
    for _ in inbox.replay(trips, num_deliveries):
        with temporary_settings(spark, settings):
            catch_up(output_tables, state_partitions)
    return output_tables[0].read()


def _estimate_max_trips_per_delivery(trips: DataFrame, num_deliveries: int) -> int:
    """Return an upper bound on the number of trips in one delivery.

    Months are split evenly across deliveries, so at worst one delivery gets all the largest months.
    """
    monthly_counts = [
        count for _, count in trips.groupBy("file_month").count().collect()
    ]
    return sum(
        sorted(monthly_counts, reverse=True)[
            : ceil(len(monthly_counts) / num_deliveries)
        ]
    )
