"""The landing folder for monthly trip files and the zone lookup, prior to ingestion.

::

    raw/<feed>/<yyyy>/<feed>_tripdata_<yyyy>-<mm>.csv.gz    or .csv
    lookup/taxi_zone_lookup.csv

Any of these may also be a folder of part files, each starting with the header. This lets a month
that is too large for a single gzip stream be written and read in parallel.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS, Feed
from cabledger.functions.literals import look_up
from cabledger.storage import FAST_GZIP, Storage, staging_folder

FILE_NAME_PATTERN = r"([a-z]+)_tripdata_([0-9]{4}-[0-9]{2})\.csv"
LINES_PER_PART = 1_000_000


def get_monthly_file_path(feed: Feed, month: date) -> str:
    """Return the path of a feed's monthly gzip file, relative to the landing folder."""
    return f"raw/{feed.name}/{month:%Y}/{feed.name}_tripdata_{month:%Y-%m}.csv.gz"


def extract_feed_from_path(path: str | Column) -> Column:
    """Extract the feed name from a monthly file path."""
    return F.regexp_extract(path, FILE_NAME_PATTERN, 1)


def extract_month_from_path(path: str | Column) -> Column:
    """Extract the month from a monthly file path as a date."""
    return F.substring(F.substring_index(path, "_tripdata_", -1), 1, 7).cast("date")


def filter_lines(
    lines_df: DataFrame, months: Iterable[date], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Filter a table of CSV lines to the files of the given months and feeds."""
    paths = [get_monthly_file_path(feed, month) for month in months for feed in feeds]
    return lines_df.filter(F.col("file_path").isin(paths))


def filter_lines_by_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter a table of CSV lines to the files of one feed."""
    return lines_df.filter(F.col("file_path").startswith(f"raw/{feed.name}/"))


class LandingFolder:
    """Lists and writes the files in a landing folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._storage = Storage(spark)

    @property
    def lookup_path(self) -> str:
        """The path of the zone lookup CSV."""
        return f"{self.root}/lookup/taxi_zone_lookup.csv"

    def feed_folder(self, feed: Feed) -> str:
        """Return the root folder for a feed's files."""
        return f"{self.root}/raw/{feed.name}"

    def files(self, feed: Feed) -> dict[date, str]:
        """Map each month to its landed file, preferring gzip over plain CSV if both exist."""
        return self._files(feed, ".csv") | self._files(feed, ".csv.gz")

    def months_in_both_forms(self, feed: Feed) -> set[date]:
        """Return the months that have both a plain CSV file and a gzip file."""
        return self._files(feed, ".csv").keys() & self._files(feed, ".csv.gz").keys()

    def absent_files(self, months: Sequence[date]) -> list[str]:
        """Return the relative paths of the files missing from either feed for ``months``."""
        files_by_feed = {feed: self.files(feed) for feed in FEEDS}
        return [
            get_monthly_file_path(feed, m)
            for feed in FEEDS
            for m in months
            if m not in files_by_feed[feed]
        ]

    def receive(
        self, lines_df: DataFrame, lines_per_part: int = LINES_PER_PART
    ) -> list[str]:
        """Write a table of ``file_path``, ``line_no`` and ``line`` as files in the landing folder.

        Existing files are skipped. New files are staged and then renamed into place, so readers
        never see a partial file. A file longer than ``lines_per_part`` becomes a folder of part
        files whose names sort in line order. Returns the relative paths of the new files.
        """
        file_stats = (
            lines_df.groupBy("file_path").agg(F.count("*"), F.max("line_no")).collect()
        )
        part_counts, max_line_nos = {}, []
        for path, line_count, max_line_no in sorted(file_stats):
            if not self._storage.exists(f"{self.root}/{path}"):
                part_counts[path] = ceil(line_count / lines_per_part)
                max_line_nos.append(max_line_no)
        if not part_counts:
            return []
        with staging_folder(self.spark, self.root) as staging:
            output_path = f"{staging}/files"
            partitioned_df = _partition_file_lines(lines_df, part_counts, max_line_nos)
            partitioned_df.write.options(**FAST_GZIP).partitionBy("file_no").text(
                output_path, "gzip"
            )
            for file_no, path in enumerate(part_counts):
                source = f"{output_path}/file_no={file_no}"
                if part_counts[path] == 1:
                    [source] = self._storage.glob(f"{source}/part-*")
                self._storage.move(source, f"{self.root}/{path}")
        return list(part_counts)

    def _files(self, feed: Feed, suffix: str) -> dict[date, str]:
        prefix = f"{feed.name}_tripdata_"
        pattern = (
            f"{self.feed_folder(feed)}/*/{prefix}[0-9][0-9][0-9][0-9]-[01][0-9]{suffix}"
        )
        return {
            date.fromisoformat(path.rpartition(prefix)[2][:7] + "-01"): path
            for path in self._storage.glob(pattern)
        }


def _partition_file_lines(
    lines_df: DataFrame, part_counts: dict[str, int], max_line_nos: list[int]
) -> DataFrame:
    """Create one partition per part file, holding the header and an evenly sized line range."""
    file_numbers = {path: file_no for file_no, path in enumerate(part_counts)}
    partition_offsets = list(accumulate(part_counts.values(), initial=0))
    part_count = F.get(F.lit(list(part_counts.values())), "file_no")
    relative_position = F.col("line_no") / F.get(F.lit(max_line_nos), "file_no")
    target_parts = F.when(
        F.col("line_no") == 1, F.sequence(F.lit(0), part_count - 1)
    ).otherwise(F.array(F.ceil(relative_position * part_count).cast("int") - 1))
    return (
        lines_df.withColumn("file_no", look_up(file_numbers, "file_path"))
        .filter("file_no IS NOT NULL")
        .withColumn("part", F.explode(target_parts))
        .withColumn("part", F.get(F.lit(partition_offsets), "file_no") + F.col("part"))
        .drop("file_path")
        .repartitionById(partition_offsets[-1], "part")
        .sortWithinPartitions("file_no", "line_no")
        .select("file_no", "line")
    )
