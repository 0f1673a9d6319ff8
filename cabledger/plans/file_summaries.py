"""Pre-aggregate each monthly file so the report can be built for any window and zone lookup.

The report depends on the files in the window and on the lookup, both of which change every month.
A summary depends on neither: it holds one file's totals per zone id pair and pickup month, so its
size scales with the number of zones rather than trips. Each file's trips are read only once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import TRIP_COLUMNS, Feed
from cabledger.functions.literals import create_literal_table
from cabledger.operators.revenue import (
    merge_totals,
    build_revenue_report,
    aggregate_route_totals,
)
from cabledger.operators.unify import FILE_KEY, normalize_feed
from cabledger.operators.zones import with_zones
from cabledger.session import map_concurrently
from cabledger.sources.archive import RawArchive
from cabledger.storage import COMMIT_MARKER, WRITE_COMMIT_MARKER, Storage


class FileSummaries:
    """Per-file summaries stored as Parquet under ``root``, partitioned by service and file month."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._storage = Storage(spark)
        self._storage.make_folder(root)

    def summarise(self, trips: DataFrame) -> None:
        """Overwrite the summaries of the files in ``trips``, which must contain all their rows."""
        writer = (
            aggregate_route_totals(trips)
            .hint("rebalance", *FILE_KEY)
            .write.partitionBy(*FILE_KEY)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, mode="overwrite"
        )

    def catch_up(
        self, archive: RawArchive, feed: Feed, months: Sequence[date]
    ) -> list[date]:
        """Summarize the archived ``months`` whose summary is missing or stale, and return them."""

        def get_partition_path(month: date) -> str:
            return f"{self.root}/service_type={feed.name}/file_month={month}"

        def write_summary(month: date) -> None:
            totals = aggregate_route_totals(
                normalize_feed(feed, archive.read(feed, [month]))
            ).drop(*FILE_KEY)
            totals.write.options(**WRITE_COMMIT_MARKER).parquet(
                get_partition_path(month), mode="overwrite"
            )

        archived = (month for month in archive.complete_months(feed) if month in months)
        stale = [
            m
            for m in archived
            if not self._is_newer(get_partition_path(m), archive.month_folder(feed, m))
        ]
        map_concurrently(self.spark, write_summary, stale)
        return stale

    def totals(
        self, lookup: DataFrame, months: Sequence[date] | None = None
    ) -> DataFrame:
        """Aggregate the report totals using ``lookup``, optionally filtered to the given file months."""
        schema = aggregate_route_totals(
            create_literal_table(self.spark, TRIP_COLUMNS, [])
        ).schema
        summaries = self.spark.read.schema(schema).parquet(self.root)
        if months is not None:
            summaries = summaries.filter(F.col("file_month").isin(list(months)))
        enriched_df = with_zones(summaries, lookup)
        return merge_totals(
            enriched_df.withColumnRenamed("pickup_zone", "revenue_zone")
        )

    def report(
        self, lookup: DataFrame, months: Sequence[date] | None = None
    ) -> DataFrame:
        """Build the same revenue report as a monthly run over ``months`` with ``lookup``."""
        return build_revenue_report(self.totals(lookup, months))

    def _is_newer(self, folder: str, other_folder: str) -> bool:
        marker = f"{folder}/{COMMIT_MARKER}"
        other_marker = f"{other_folder}/{COMMIT_MARKER}"
        written_at = self._storage.written_at
        return self._storage.exists(marker) and written_at(marker) > written_at(
            other_marker
        )
