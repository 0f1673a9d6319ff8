"""The raw archive: every delivered row, unchanged, in one Parquet folder per feed and file month.

::

    <root>/<feed>/file_year=<yyyy>/file_month=<yyyy-mm-01>/

A month partition is complete once it contains a commit marker. Readers see only complete months,
so partial output from an interrupted write is ignored, and is replaced by the next write.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import INT, TIMESTAMP, Feed, to_ddl
from cabledger.functions.literals import create_literal_table
from cabledger.operators.layout import MonthLayout
from cabledger.operators.unify import union_feeds
from cabledger.session import map_concurrently
from cabledger.storage import COMMIT_MARKER, FAST_GZIP, Storage

MAX_ROWS_PER_FILE = 20_000_000
# Dynamic partition overwrite only replaces partitions that receive rows. A partition that still
# has this marker after the write received none.
OUTDATED_MARKER = "_OUTDATED"


class RawArchive:
    """A raw archive at ``root``. Supports only one writer at a time per month."""

    def __init__(
        self, spark: SparkSession, root: str, compression: str = "gzip"
    ) -> None:
        self.spark = spark
        self.root = root
        self.compression = compression
        self._storage = Storage(spark)

    def feed_folder(self, feed: Feed) -> str:
        """Return the root path of a feed's partitioned table."""
        return f"{self.root}/{feed.name}"

    def month_folder(self, feed: Feed, month: date) -> str:
        """Return the partition path for a file month."""
        return f"{self.feed_folder(feed)}/file_year={month.year}/file_month={month}"

    def complete_months(self, feed: Feed) -> list[date]:
        """Return the committed months, oldest first."""
        markers = self._storage.glob(
            f"{self.feed_folder(feed)}/file_year=*/file_month=*/{COMMIT_MARKER}"
        )
        return [
            date.fromisoformat(path.rpartition("file_month=")[2][:10])
            for path in markers
        ]

    def file_count(self, feed: Feed, month: date) -> int:
        """Return the number of data files in a month partition."""
        return self._storage.count(f"{self.month_folder(feed, month)}/*.parquet")

    def size(self, feed: Feed, month: date) -> int:
        """Return the size of a month partition in bytes."""
        return self._storage.size(self.month_folder(feed, month))

    def row_counts(
        self, feed: Feed, months: Sequence[date] | None = None
    ) -> dict[date, int]:
        """Return the row count of each non-empty month, read from the Parquet footers."""
        return dict(self.read(feed, months).groupBy("file_month").count().collect())

    def store(self, feed: Feed, df: DataFrame) -> list[date]:
        """Overwrite the month partitions present in ``df``, and return those months.

        Input already clustered by month is written as is. Other input is repartitioned first, to
        avoid each task writing a small file to every month.
        """
        layout = MonthLayout.of(df)
        self.replace_months(feed, layout.arrange(df), layout.months)
        return layout.months

    def replace_months(self, feed: Feed, df: DataFrame, months: Sequence[date]) -> None:
        """Overwrite only the partitions for ``months`` with their rows from ``df``, in one job.

        A month with no rows is committed as an empty partition. No shuffle is performed.
        """
        if not months:
            return
        folders = [self.month_folder(feed, month) for month in months]
        for folder in filter(self._storage.exists, folders):
            self._storage.touch(f"{folder}/{OUTDATED_MARKER}")
        (
            df.filter(F.col("file_month").isin(list(months)))
            .withColumn("file_year", F.year("file_month"))
            .write.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
            )
            .options(**FAST_GZIP)
            .partitionBy("file_year", "file_month")
            .parquet(
                self.feed_folder(feed), mode="overwrite", compression=self.compression
            )
        )

        def commit_partition(folder: str) -> None:
            is_outdated = self._storage.exists(f"{folder}/{OUTDATED_MARKER}")
            if is_outdated or not self._storage.exists(folder):
                df.drop("file_month").limit(0).write.parquet(folder, mode="overwrite")
            self._storage.touch(f"{folder}/{COMMIT_MARKER}")

        map_concurrently(self.spark, commit_partition, folders)

    def read(self, feed: Feed, months: Sequence[date] | None = None) -> DataFrame:
        """Read a feed's declared columns and ``file_month``, optionally limited to ``months``."""
        return self.read_with_issue(feed, months).drop("issued_at")

    def read_with_issue(
        self, feed: Feed, months: Sequence[date] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include ``issued_at``, which is null for months never reissued."""
        columns = {
            **feed.columns,
            "issued_at": TIMESTAMP,
            "file_year": INT,
            "file_month": "date",
        }
        folders = [
            self.month_folder(feed, month)
            for month in self.complete_months(feed)
            if months is None or month in months
        ]
        if folders:
            reader = self.spark.read.schema(to_ddl(columns)).option(
                "basePath", self.feed_folder(feed)
            )
            df = reader.parquet(*folders)
        else:
            df = create_literal_table(self.spark, columns, [])
        return df.selectExpr(*feed.columns, "file_month", "issued_at")

    def trips(self, months: Sequence[date] | None = None) -> DataFrame:
        """Read both feeds with a unified schema, optionally limited to ``months``."""
        return union_feeds(lambda feed: self.read(feed, months))
