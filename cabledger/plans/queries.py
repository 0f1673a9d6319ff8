"""Named queries that run the batch jobs on the tables in a data folder.

Each query writes to a new scratch folder under ``spark.checkpoint.dir`` and reads its result from
there. To choose the output location, call the jobs directly.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS, YELLOW, Feed
from cabledger.functions.literals import create_literal_table
from cabledger.functions.money import exact_sum
from cabledger.months import add_months, month_window
from cabledger.operators.revenue import (
    moved_figures,
    revenue_by_location_id,
    revenue_by_zone_name,
    revenue_by_zone_name_from_trips,
)
from cabledger.operators.unify import FILE_KEY, normalize_feed, union_by_name
from cabledger.operators.zone_history import newest_fetch, zone_history
from cabledger.operators.zones import build_trip_fact, with_zone_labels
from cabledger.outputs import OutputPaths
from cabledger.plans import reissues
from cabledger.plans.backfill import backfill_year, find_missing_months
from cabledger.plans.evolving_table import EvolvingTable
from cabledger.plans.fact_window import update_fact_window
from cabledger.plans.file_summaries import FileSummaries
from cabledger.plans.lookup_refresh import refresh_lookup, with_affected_trips
from cabledger.plans.monthly_run import run_monthly_batch
from cabledger.plans.questions import CROSS_BOROUGH_REVENUE_SQL, query_warehouse
from cabledger.plans.star_model import audit_star_model, load_star_model
from cabledger.plans.stored_report import StoredReport
from cabledger.plans.verification import compare_months
from cabledger.session import map_concurrently, run_concurrently
from cabledger.sinks.database import Database
from cabledger.sinks.folders import overwrite_folder, write_new_folder
from cabledger.sinks.versioned import VersionedTable
from cabledger.sources.archive import RawArchive
from cabledger.sources.landing import LandingFolder, filter_lines
from cabledger.sources.tables import SourceTables
from cabledger.sources.zone_csv import write_lookup_csv
from cabledger.storage import materialize, new_scratch_path


def year_backfill_revenue(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Convert a year's CSV files to Parquet and return revenue per pickup location id."""
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    landing.receive(
        filter_lines(
            SourceTables(spark, data_dir).csv_lines(), month_window(12, year, 12)
        )
    )
    return backfill_year(spark, landing.root, _create_output_paths(spark).root, year)


def missing_months(
    spark: SparkSession,
    data_dir: str,
    n_month: int = 6,
    year: int = 2021,
    month: int = 7,
) -> DataFrame:
    """Return each feed's months in the window that have not been loaded yet."""
    return find_missing_months(
        SourceTables(spark, data_dir).trips(), month_window(n_month, year, month)
    )


def raw_month_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both feeds by file month, rewrite the latest month, and summarize the archive."""
    tables = SourceTables(spark, data_dir)
    archive = _build_archive(tables)

    def rewrite_latest_month(feed: Feed) -> None:
        latest = archive.complete_months(feed)[-1:]
        archive.store(feed, tables.feed(feed).filter(F.col("file_month").isin(latest)))

    map_concurrently(spark, rewrite_latest_month, FEEDS)
    return (
        archive.trips()
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            exact_sum("total_amount").alias("total_amount"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def trips_in_month_window(
    spark: SparkSession,
    data_dir: str,
    n_month: int = 6,
    year: int = 2021,
    month: int = 2,
) -> DataFrame:
    """Return the trips in a window of file months, reading only those raw archive partitions."""
    return _build_archive(SourceTables(spark, data_dir)).trips(
        month_window(n_month, year, month)
    )


def archive_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the original deliveries and reconcile each month with the currently published data."""
    tables = SourceTables(spark, data_dir)
    archive = _build_archive(tables)
    published = {feed: tables.feed(feed) for feed in FEEDS}
    published[YELLOW] = reissues.with_latest_issues(
        published[YELLOW], tables.reissues()
    )
    return union_by_name(
        [compare_months(feed, archive.read(feed), published[feed]) for feed in FEEDS]
    )


def archive_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files into raw tables with schema evolution and profile their columns."""
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    root = _create_output_paths(spark).evolving
    landing.receive(SourceTables(spark, data_dir).csv_lines())
    tables = [EvolvingTable(spark, root, feed) for feed in FEEDS]
    for table in tables:
        table.load(landing.files(table.feed))
    return union_by_name([table.describe() for table in tables])


def fact_trip_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of trips with their pickup and dropoff zone names."""
    tables = SourceTables(spark, data_dir)
    fact = build_trip_fact(tables.trips(), tables.zone_lookup())
    return overwrite_folder(fact, _create_output_paths(spark).fact_trip)


def star_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard's star schema and return the audit of its foreign keys."""
    tables = SourceTables(spark, data_dir)
    root = new_scratch_path(spark, "star-model")
    load_star_model(tables.trips(), tables.zone_lookup(), root)
    return audit_star_model(spark, root)


def revenue_zones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main report: monthly revenue per pickup zone name and service."""
    return overwrite_folder(
        _build_main_report(SourceTables(spark, data_dir)),
        _create_output_paths(spark).revenue_zones,
    )


def warehouse_sql_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for the share of each zone's reported revenue from cross-borough trips."""
    tables = SourceTables(spark, data_dir)
    outputs = _create_output_paths(spark)
    lookup = overwrite_folder(tables.zone_lookup(), outputs.zone_lookup)
    fact = overwrite_folder(build_trip_fact(tables.trips(), lookup), outputs.fact_trip)
    overwrite_folder(revenue_by_zone_name(fact), outputs.revenue_zones)
    return query_warehouse(spark, outputs.root, CROSS_BOROUGH_REVENUE_SQL)


def location_revenue_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report by location id and return it with zone names in place of the ids."""
    tables = SourceTables(spark, data_dir)
    report = overwrite_folder(
        revenue_by_location_id(tables.trips()), _create_output_paths(spark).revenue
    )
    return with_zone_labels(report, tables.zone_lookup(), "revenue_zone").drop(
        "revenue_zone"
    )


def yellow_pickup_zone_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export yellow trips with their pickup zone labels to a folder that must not already exist."""
    tables = SourceTables(spark, data_dir)
    trips = tables.feed(YELLOW).drop("file_month")
    enriched_df = with_zone_labels(trips, tables.zone_lookup(), "pulocationid")
    return write_new_folder(enriched_df, new_scratch_path(spark, "yellow-export"))


def revenue_report_upsert(
    spark: SparkSession, data_dir: str, first_new_month: date = date(2021, 6, 1)
) -> DataFrame:
    """Upsert the same new delivery twice and return the report with each row's merge action."""
    tables = SourceTables(spark, data_dir)
    trips = tables.trips()
    is_new = F.col("file_month") >= first_new_month
    report = StoredReport(
        spark, new_scratch_path(spark, "stored-report"), tables.zone_lookup()
    )
    report.merge("earlier-files", trips.filter(~is_new))
    for _ in range(2):
        report.merge(f"delivery-{first_new_month}", trips.filter(is_new))
    return report.read_with_actions(since="earlier-files")


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics in the stored yellow report that change when reissued files are applied."""
    tables = SourceTables(spark, data_dir)
    yellow_df = tables.feed(YELLOW)
    report = StoredReport(
        spark, new_scratch_path(spark, "stored-report"), tables.zone_lookup()
    )
    report.merge("first-issues", normalize_feed(YELLOW, yellow_df))
    old_df, new_df = reissues.get_old_and_new_rows(yellow_df, tables.reissues())
    report.restate(
        "reissues", normalize_feed(YELLOW, old_df), normalize_feed(YELLOW, new_df)
    )
    return report.moved_figures(since="first-issues").drop("service_type")


def reissued_months_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each reissued month with its latest issue and return the archived yellow feed."""
    tables = SourceTables(spark, data_dir)
    archive = _build_archive(tables, [YELLOW])
    reissues.apply_issues(archive, YELLOW, tables.reissues())
    return archive.read_with_issue(YELLOW)


def reissue_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed by the latest issue of each reissued month."""
    tables = SourceTables(spark, data_dir)
    old_df, new_df = reissues.get_old_and_new_rows(
        tables.feed(YELLOW), tables.reissues()
    )
    return reissues.diff_records(YELLOW, old_df, new_df)


def reissue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, withdrawn and corrected trips per reissued month, listing the changed columns."""
    return reissues.summarize_changes(YELLOW, reissue_row_diff(spark, data_dir))


def reissue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issue's row count and revenue with the previous issue and flag any data change."""
    tables = SourceTables(spark, data_dir)
    return reissues.compare_issues(YELLOW, tables.feed(YELLOW), tables.reissues())


def zone_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the stored lookup and count the trips each change affects."""
    tables = SourceTables(spark, data_dir)
    lookup_table = VersionedTable(spark, new_scratch_path(spark, "zone-lookup"))
    lookup_table.replace("in-use", tables.zone_lookup())
    changes = refresh_lookup(
        lookup_table, "newest-fetch", newest_fetch(tables.lookup_fetches())
    )
    return with_affected_trips(changes, tables.trips())


def lookup_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report metrics that change under the latest lookup, using per-file summaries."""
    tables = SourceTables(spark, data_dir)
    summaries = FileSummaries(spark, _create_output_paths(spark).file_summaries)
    summaries.summarise(tables.trips())
    latest_lookup = materialize(newest_fetch(tables.lookup_fetches()), "newest-fetch")
    return moved_figures(
        summaries.totals(tables.zone_lookup()), summaries.totals(latest_lookup)
    )


def zone_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 zone dimension, built from all lookup snapshots."""
    history = zone_history(SourceTables(spark, data_dir).lookup_fetches())
    return overwrite_folder(history, new_scratch_path(spark, "zone-history"))


def _create_output_paths(spark: SparkSession) -> OutputPaths:
    return OutputPaths(new_scratch_path(spark, "outputs"))


def _build_archive(tables: SourceTables, feeds: Sequence[Feed] = FEEDS) -> RawArchive:
    archive = RawArchive(tables.spark, _create_output_paths(tables.spark).archive)
    map_concurrently(
        tables.spark, lambda feed: archive.store(feed, tables.feed(feed)), feeds
    )
    return archive


def _build_main_report(tables: SourceTables) -> DataFrame:
    return revenue_by_zone_name_from_trips(tables.trips(), tables.zone_lookup())
