"""Readers for the typed Parquet tables in a data folder, used by the named queries.

Each table is a file or folder called ``<name>.parquet``. Schemas are explicit, so opening a table
reads no Parquet footers and triggers no Spark job.

The output folder of the monthly run can also be used as a data folder. Its feeds are read from the
raw archive, and it has the zone lookup but none of the other tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS, LOOKUP_COLUMNS, YELLOW, Feed, to_ddl
from cabledger.operators.unify import union_feeds
from cabledger.operators.zones import with_zones
from cabledger.outputs import OutputPaths
from cabledger.sources.archive import RawArchive
from cabledger.storage import Storage


class SourceTables:
    """Reads the source tables in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._storage = Storage(spark)
        archive_path = OutputPaths(data_dir).archive
        self._archive = (
            RawArchive(spark, archive_path)
            if self._storage.exists(archive_path)
            else None
        )

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records with its declared columns and ``file_month``."""
        if self._archive:
            return self._archive.read(feed)
        return self._read(f"{feed.name}_trips", f"{feed.schema}, file_month date")

    def trips(self, own_columns: Sequence[str] = ()) -> DataFrame:
        """Read both feeds in a common schema; see :func:`cabledger.operators.unify.union_feeds`."""
        return union_feeds(self.feed, own_columns)

    def positioned_trips(self) -> DataFrame:
        """Read trips with ``position``, a hash of each row's feed, relative path and row index."""

        def read_with_position(feed: Feed) -> DataFrame:
            df = self.feed(feed)
            relative_path = F.substring_index(
                "_metadata.file_path", f"/{feed.name}", -1
            )
            position = F.xxhash64(
                F.lit(feed.name), relative_path, "_metadata.row_index"
            )
            return df.withColumn("position", position if df.inputFiles() else F.lit(0))

        return union_feeds(read_with_position, ["position"])

    def zoned_trips(self) -> DataFrame:
        """Read trips between known zones, enriched with pickup and dropoff zone names."""
        return with_zones(self.trips(), self.zone_lookup())

    def trip_bytes(self) -> int:
        """Return the total on-disk size of both feeds in bytes."""
        if self._archive:
            return self._storage.size(self._archive.root)
        return sum(
            self._storage.size(self._path(f"{feed.name}_trips")) for feed in FEEDS
        )

    def reissues(self) -> DataFrame:
        """Read the yellow files that were reissued in full, each with its issue timestamp."""
        schema = f"{YELLOW.schema}, file_month date, issued_at timestamp_ntz"
        return self._read("yellow_reissues", schema)

    def csv_lines(self) -> DataFrame:
        """Read the raw CSV files, one row per line. Line 1 of each file is its header."""
        return self._read(
            "trip_csv_lines", "file_path string, line_no bigint, line string"
        )

    def zone_lookup(self) -> DataFrame:
        """Read the current zone lookup with every column as a string."""
        return self._read("zone_lookup", to_ddl(LOOKUP_COLUMNS))

    def lookup_fetches(self) -> DataFrame:
        """Read the full snapshots of the zone lookup, one per fetch."""
        return self._read(
            "zone_lookup_fetches", f"fetched_at timestamp_ntz, {to_ddl(LOOKUP_COLUMNS)}"
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
