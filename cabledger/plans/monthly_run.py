"""The monthly batch: from landed CSV files to raw archive, fact table, report and warehouse table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from cabledger.feeds import FEEDS, Feed
from cabledger.months import month_window
from cabledger.operators.revenue import revenue_by_zone_name
from cabledger.operators.zones import build_trip_fact
from cabledger.outputs import OutputPaths
from cabledger.session import run_concurrently
from cabledger.sinks.database import Database
from cabledger.sinks.folders import overwrite_folder
from cabledger.sinks.warehouse import LoadAudit, export_report, publish_report
from cabledger.sources.archive import RawArchive
from cabledger.sources.landing import LandingFolder
from cabledger.sources.trip_csv import read_trip_csv
from cabledger.sources.zone_csv import read_text_csv

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"
MISSING = "missing"


@dataclass(frozen=True)
class RunSummary:
    """The action a run took for each feed and month, and the audit of its published report."""

    actions: Mapping[tuple[str, date], str]
    published: LoadAudit


def run_monthly_batch(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    table: str,
    n_month: int,
    year: int,
    month: int,
    allow_missing: bool = False,
    database: Database | None = None,
) -> RunSummary:
    """Load the ``n_month`` months ending with ``year``-``month`` and publish their revenue.

    Fully archived months are not re-read from CSV, and everything downstream of the archive is
    overwritten, so the run is idempotent and can be restarted after a failure at any point. If a
    file in the window has not landed, the run fails before writing anything, unless
    ``allow_missing`` is set, in which case it continues with the available files.

    ``table`` is written to ``database`` if given, otherwise to the session catalog. Either way,
    its row count and revenue are reconciled against the report.
    """
    months = month_window(n_month, year, month)
    landing = LandingFolder(spark, landing_dir)
    outputs = OutputPaths(output_dir)
    missing_files = landing.absent_files(months)
    if missing_files and not allow_missing:
        raise FileNotFoundError(
            f"not landed in {landing_dir}: {', '.join(missing_files)}"
        )
    actions = build_layers(landing, outputs, months)
    if database:
        audit = export_report(database, outputs.revenue_zones, table)
    else:
        audit = publish_report(
            spark, outputs.revenue_zones, table, outputs.warehouse(table)
        )
    if not audit.balanced:
        raise RuntimeError(
            f"{table} does not hold the report that was published: {audit}"
        )
    log.info("published %d rows to %s", audit.loaded_rows, table)
    return RunSummary(actions, audit)


def build_layers(
    landing: LandingFolder, outputs: OutputPaths, months: list[date]
) -> dict[tuple[str, date], str]:
    """Archive any new ``months``, then write the fact table and report for the full window.

    Returns the action taken for each feed and month.
    """
    spark = landing.spark
    landed_lookup = read_text_csv(spark, landing.lookup_path)
    archive = RawArchive(spark, outputs.archive)
    lookup, *feed_actions = run_concurrently(
        spark,
        partial(overwrite_folder, landed_lookup, outputs.zone_lookup),
        *(partial(_archive_window, landing, archive, feed, months) for feed in FEEDS),
    )
    fact = overwrite_folder(
        build_trip_fact(archive.trips(months), lookup), outputs.fact_trip
    )
    overwrite_folder(revenue_by_zone_name(fact), outputs.revenue_zones)
    return {key: action for actions in feed_actions for key, action in actions.items()}


def archive_files(archive: RawArchive, feed: Feed, files: Mapping[date, str]) -> None:
    """Convert monthly CSV files in one job, overwriting each file's partition in the archive."""
    if files:
        df = read_trip_csv(archive.spark, feed, list(files.values()))
        archive.replace_months(feed, df, list(files))


def _archive_window(
    landing: LandingFolder, archive: RawArchive, feed: Feed, months: list[date]
) -> dict[tuple[str, date], str]:
    landed = landing.files(feed)
    archived = archive.complete_months(feed)
    pending_files = {
        month: landed[month]
        for month in months
        if month in landed and month not in archived
    }
    archive_files(archive, feed, pending_files)
    log.info("archived %d of %d %s months", len(pending_files), len(months), feed.name)
    actions = dict.fromkeys(archived, SKIPPED) | dict.fromkeys(pending_files, WRITTEN)
    return {(feed.name, month): actions.get(month, MISSING) for month in months}
