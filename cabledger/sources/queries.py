"""Named queries that land a data folder's source data as CSV files and read them back."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import GREEN, YELLOW, Feed
from cabledger.operators.zone_history import newest_fetch
from cabledger.sources.landing import LandingFolder, filter_lines_by_feed
from cabledger.sources.tables import SourceTables
from cabledger.sources.trip_csv import read_trip_csv
from cabledger.sources.zone_csv import read_text_csv, write_lookup_csv
from cabledger.storage import new_scratch_path


def yellow_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all yellow CSV files with the declared schema; malformed fields become null."""
    return _read_landed_feed(spark, data_dir, YELLOW)


def green_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all green CSV files with the declared schema; malformed fields become null."""
    return _read_landed_feed(spark, data_dir, GREEN)


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest zone lookup snapshot to CSV and read it back as string columns."""
    path = LandingFolder(spark, new_scratch_path(spark, "landing")).lookup_path
    write_lookup_csv(newest_fetch(SourceTables(spark, data_dir).lookup_fetches()), path)
    return read_text_csv(spark, path)


def _read_landed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    landing.receive(
        filter_lines_by_feed(SourceTables(spark, data_dir).csv_lines(), feed)
    )
    return read_trip_csv(spark, feed, list(landing.files(feed).values()))
