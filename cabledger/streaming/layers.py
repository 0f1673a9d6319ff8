"""Streaming versions of the batch layers: raw tables, fact table and revenue report.

They use the same operators as the monthly run, are stateless, and accept arbitrarily late trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import Feed
from cabledger.operators.revenue import (
    merge_totals,
    aggregate_zone_name_totals,
    build_revenue_report,
)
from cabledger.operators.zones import build_trip_fact
from cabledger.sources.landing import LandingFolder, extract_month_from_path
from cabledger.sources.trip_csv import (
    BYTES_PER_TASK,
    stream_csv_lines,
    parse_micro_batch,
)
from cabledger.storage import Storage
from cabledger.streaming.inbox import drop_end_marker
from cabledger.streaming.job import AppendModeTable, StreamTable, UpdateModeTable
from cabledger.streaming.totals import MonthlyTotals


class RawTable(UpdateModeTable):
    """A feed's typed rows, partitioned by file month and ingested as files land, in any order.

    If a month has both an uncompressed and a gzipped file, only one is ingested: the first to be
    processed, or the gzipped one if both arrive in the same micro-batch.
    """

    partition_by = "file_month"

    def __init__(
        self,
        landing: LandingFolder,
        feed: Feed,
        root: str,
        bytes_per_task: int = BYTES_PER_TASK,
        **source_options: str,
    ) -> None:
        feed_dir = landing.feed_folder(feed)
        Storage(landing.spark).make_folder(feed_dir)
        lines = stream_csv_lines(
            landing.spark, feed_dir, bytes_per_task, **source_options
        )
        super().__init__(lines, root)
        self._landing = landing
        self._feed = feed
        self._bytes_per_task = bytes_per_task

    def _shaped(self, batch_df: DataFrame) -> DataFrame:
        landing_files = self._landing.files(self._feed).values()
        return parse_micro_batch(
            batch_df, self._feed, landing_files, self._bytes_per_task
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        for month in self._landing.months_in_both_forms(self._feed):
            partition_paths = Storage(self.spark).glob(
                f"{self.folder}/batch=*/file_month={month}"
            )
            is_duplicate = extract_month_from_path("path") == month
            if all(f"/batch={batch_id}/" in path for path in partition_paths):
                is_duplicate &= ~F.col("path").endswith(".gz")
            batch_df = batch_df.filter(~is_duplicate)
        super()._store(batch_df, batch_id)


def fact_table(stream: DataFrame, root: str, lookup: DataFrame) -> StreamTable:
    """Return the streaming trip fact table, which appends trips as they arrive."""
    return AppendModeTable(build_trip_fact(drop_end_marker(stream), lookup), root)


class RevenueReportTable(MonthlyTotals):
    """Incremental revenue report. Each micro-batch updates only the months it has trips for."""

    time_column = "revenue_month"

    def __init__(self, stream: DataFrame, root: str, lookup: DataFrame) -> None:
        super().__init__(drop_end_marker(stream), root)
        self._lookup = lookup

    def read(self) -> DataFrame:
        """Return the revenue report for all trips processed so far."""
        return build_revenue_report(self._current_totals())

    def _totals_of(self, rows: DataFrame) -> DataFrame:
        return aggregate_zone_name_totals(rows, self._lookup)

    def _added_up(self, totals: DataFrame) -> DataFrame:
        return merge_totals(totals)
