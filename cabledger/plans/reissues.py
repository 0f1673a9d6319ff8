"""Handle reissued monthly files. Each issue is a full snapshot of a month and supersedes earlier ones."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import Feed
from cabledger.functions.hashing import checksum
from cabledger.functions.literals import look_up
from cabledger.functions.money import to_hundredths, from_hundredths
from cabledger.operators.calendar import collect_file_months
from cabledger.operators.unify import union_by_name
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.sources.archive import RawArchive


def get_latest_issue_times(df: DataFrame) -> dict[date, datetime]:
    """Return the latest ``issued_at`` for each file month that has one."""
    reissued_df = df.filter("issued_at IS NOT NULL")
    return dict(reissued_df.groupBy("file_month").agg(F.max("issued_at")).collect())


def select_issue_rows(
    issues: DataFrame, issue_times: Mapping[date, datetime]
) -> DataFrame:
    """Return the rows of the issue that ``issue_times`` specifies for each month."""
    iso_times = {
        month: issued_at.isoformat() for month, issued_at in issue_times.items()
    }
    selected_time = look_up(iso_times, "file_month").cast("timestamp_ntz")
    in_selected_month = F.col("file_month").isin(list(issue_times))
    return issues.filter(in_selected_month & (F.col("issued_at") == selected_time))


def get_old_and_new_rows(
    feed_df: DataFrame, issues: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's rows in the reissued months, and the rows of those months' latest issues."""
    latest_times = get_latest_issue_times(issues)
    old_df = feed_df.filter(F.col("file_month").isin(list(latest_times)))
    return old_df, select_issue_rows(issues, latest_times).drop("issued_at")


def with_latest_issues(feed_df: DataFrame, issues: DataFrame) -> DataFrame:
    """Return a feed's rows with each reissued month replaced by its latest issue."""
    latest_times = get_latest_issue_times(issues)
    unchanged_df = feed_df.filter(~F.col("file_month").isin(list(latest_times)))
    return unchanged_df.unionByName(
        select_issue_rows(issues, latest_times).drop("issued_at")
    )


def apply_issues(archive: RawArchive, feed: Feed, issues: DataFrame) -> list[date]:
    """Overwrite each archived month for which ``issues`` contains a newer issue.

    This is idempotent and tolerates out-of-order issues. Returns the overwritten months.
    """
    incoming_times = get_latest_issue_times(issues)
    stored_times = get_latest_issue_times(
        archive.read_with_issue(feed, list(incoming_times))
    )
    newer_times = {
        month: ts
        for month, ts in incoming_times.items()
        if ts > stored_times.get(month, datetime.min)
    }
    return archive.store(feed, select_issue_rows(issues, newer_times))


def diff_records(feed: Feed, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each month's records whose occurrence count differs between ``old_df`` and ``new_df``.

    Trips have no primary key, so records are compared on all declared columns, and a correction
    appears as one removed and one added record. Counting both inputs in one aggregation needs a
    single shuffle, with duplicates already combined map-side.
    """
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    return (
        combined_df.groupBy("file_month", *feed.columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
        .filter("old_copies != new_copies")
    )


def summarize_changes(feed: Feed, diff_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`diff_records` by each trip's change type.

    Trips are keyed by vendor, pickup time and route. A trip with exactly one removed and one added
    record is ``corrected``, and ``changed_columns`` lists the columns that differ. Any other mix of
    removals and additions is ``ambiguous``; otherwise the trip is ``added`` or ``withdrawn``.
    """
    trip_key = ["vendorid", f"{feed.time_prefix}pickup_datetime", *ROUTE_COLUMNS]
    count_delta = F.col("new_copies") - F.col("old_copies")
    added_count = F.count_if(count_delta > 0)
    removed_count = F.count_if(count_delta < 0)
    is_corrected = (added_count == 1) & (removed_count == 1)
    change_type = (
        F.when(removed_count == 0, "added")
        .when(added_count == 0, "withdrawn")
        .when(is_corrected, "corrected")
        .otherwise("ambiguous")
    )
    changed_columns = (
        F.when(F.expr(f"count({name}) = 1 OR min({name}) != max({name})"), name)
        for name in feed.columns
        if name not in trip_key
    )
    return (
        diff_df.groupBy("file_month", *trip_key)
        .agg(
            change_type.alias("change"),
            F.when(is_corrected, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.sum(count_delta).alias("rows"),
            F.sum(count_delta * to_hundredths("total_amount")).alias("cents"),
        )
        .groupBy("file_month", "change", "changed_columns")
        .agg(
            F.count("*").alias("trips"),
            F.sum("rows").alias("row_change"),
            from_hundredths(F.zeroifnull(F.sum("cents"))).alias("total_change"),
        )
    )


def compare_issues(feed: Feed, feed_df: DataFrame, issues: DataFrame) -> DataFrame:
    """Compare each issue with the previous one, or with the month's original delivery in ``feed_df``.

    ``is_changed`` flags whether any record differs. It compares checksums, so unchanged issues are
    detected without shuffling trip rows.
    """
    original_df = feed_df.filter(F.col("file_month").isin(collect_file_months(issues)))
    issue_window = Window.partitionBy("file_month").orderBy(
        F.asc_nulls_first("issued_at")
    )

    def compute_delta(column: str) -> Column:
        return F.col(column) - F.lag(column, default=0).over(issue_window)

    return (
        union_by_name([issues, original_df])
        .groupBy("file_month", "issued_at")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(to_hundredths("total_amount"))).alias("cents"),
            checksum(feed.columns).alias("checksum"),
        )
        .select(
            "file_month",
            "issued_at",
            "row_count",
            from_hundredths("cents").alias("total_amount"),
            compute_delta("row_count").alias("row_change"),
            from_hundredths(compute_delta("cents")).alias("total_change"),
            (compute_delta("checksum") != 0).alias("is_changed"),
        )
        .filter("issued_at IS NOT NULL")
    )
