"""Reconciliation of the raw archive against the files that the feeds publish.

The monthly run skips archived months, so it does not detect a file that was later corrected in
place. Months are compared by an order-independent checksum of their records, so only a few
aggregates per month are shuffled.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import Feed
from cabledger.functions.hashing import checksum
from cabledger.functions.money import exact_sum
from cabledger.plans.reissues import get_latest_issue_times
from cabledger.sources.archive import RawArchive
from cabledger.sources.landing import LandingFolder
from cabledger.sources.trip_csv import read_trip_csv

MATCHES = "matches"


def compare_months(feed: Feed, archived: DataFrame, published: DataFrame) -> DataFrame:
    """Return archived and published row counts and revenue per file month, with a ``status``.

    The status is ``matches`` if both sides have the same records, including duplicate counts, and
    ``differs`` otherwise. It is ``not_archived`` or ``not_published`` if one side has no rows.
    """
    status = (
        F.when(F.isnull("archived_checksum"), "not_archived")
        .when(F.isnull("published_checksum"), "not_published")
        .when(F.col("archived_checksum") == F.col("published_checksum"), MATCHES)
        .otherwise("differs")
    )
    return (
        _summarize_months(feed, archived, "archived")
        .join(_summarize_months(feed, published, "published"), "file_month", "full")
        .select(
            F.lit(feed.name).alias("service_type"),
            "file_month",
            status.alias("status"),
            F.zeroifnull("archived_rows").alias("archived_rows"),
            F.zeroifnull("published_rows").alias("published_rows"),
            "archived_total",
            "published_total",
        )
    )


def find_stale_months(
    landing: LandingFolder, archive: RawArchive, feed: Feed
) -> list[date]:
    """Return the archived months that no longer match their landing file, oldest first.

    Reissued months are expected to differ from their file and are excluded.
    """
    reissued = get_latest_issue_times(archive.read_with_issue(feed))
    landing_files = landing.files(feed)
    months = [
        m
        for m in archive.complete_months(feed)
        if m in landing_files and m not in reissued
    ]
    published = read_trip_csv(
        landing.spark, feed, [landing_files[month] for month in months]
    )
    comparison = compare_months(feed, archive.read(feed, months), published)
    return sorted(
        row.file_month
        for row in comparison.filter(F.col("status") != MATCHES).collect()
    )


def _summarize_months(feed: Feed, df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("file_month").agg(
        F.count("*").alias(f"{prefix}_rows"),
        exact_sum("total_amount").alias(f"{prefix}_total"),
        checksum(feed.columns).alias(f"{prefix}_checksum"),
    )
