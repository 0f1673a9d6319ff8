"""Backfill a full year and find the months that have not been loaded yet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS, Feed
from cabledger.functions.literals import create_literal_table
from cabledger.months import month_window
from cabledger.operators.revenue import revenue_by_location_id
from cabledger.operators.unify import FILE_KEY
from cabledger.outputs import OutputPaths
from cabledger.plans.monthly_run import archive_files
from cabledger.plans.reissues import get_latest_issue_times
from cabledger.session import map_concurrently
from cabledger.sinks.folders import overwrite_folder
from cabledger.sources.archive import RawArchive
from cabledger.sources.landing import LandingFolder


def backfill_year(
    spark: SparkSession, landing_dir: str, output_dir: str, year: int
) -> DataFrame:
    """Reload all of a year's landed files and report revenue per pickup location id.

    Unlike the monthly run, this overwrites months that are already archived, unless they have been
    reissued. The report is written as a single file, then read back and returned.
    """
    months = month_window(12, year, 12)
    landing = LandingFolder(spark, landing_dir)
    outputs = OutputPaths(output_dir)
    archive = RawArchive(spark, outputs.archive)
    map_concurrently(
        spark, lambda feed: rearchive_months(landing, archive, feed, months), FEEDS
    )
    report = revenue_by_location_id(archive.trips(months))
    return overwrite_folder(report, outputs.revenue, single_file=True)


def rearchive_months(
    landing: LandingFolder, archive: RawArchive, feed: Feed, months: Sequence[date]
) -> None:
    """Overwrite each of ``months`` that has a landed file with that file's current contents.

    Reissued months are skipped because their archived data is newer than the landed file.
    """
    months_to_reload = set(months).difference(
        get_latest_issue_times(archive.read_with_issue(feed, months))
    )
    files = {
        month: path
        for month, path in landing.files(feed).items()
        if month in months_to_reload
    }
    archive_files(archive, feed, files)


def find_missing_months(trips: DataFrame, window: Sequence[date]) -> DataFrame:
    """Return each feed's file months in ``window`` (newest first) that have no rows in ``trips``."""
    expected_df = create_literal_table(
        trips.sparkSession,
        {"service_type": "string", "file_month": "date", "months_back": "int"},
        [
            (feed.name, month, months_back)
            for feed in FEEDS
            for months_back, month in enumerate(window)
        ],
    )
    loaded_df = (
        trips.filter(F.col("file_month").isin(list(window)))
        .select(*FILE_KEY)
        .distinct()
    )
    return expected_df.join(loaded_df, list(FILE_KEY), "left_anti")
