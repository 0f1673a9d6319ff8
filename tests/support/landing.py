"""Helpers for building a landing folder with a few synthetic trips."""

import gzip
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from cabledger.feeds import FEEDS, Feed
from cabledger.sources.landing import LandingFolder, get_monthly_file_path
from cabledger.sources.zone_csv import write_lookup_csv
from tests.support.rows import (
    LINE_COLUMNS,
    format_csv_header,
    format_csv_line,
    make_df,
    make_lookup_df,
    make_line_rows,
    make_trip,
)


def make_month_trips(month: date) -> list[Mapping]:
    """Return a file's trips: two duplicates that reach the fact table and one in an unknown zone."""
    pickup = f"{month} 12:00:00"
    return [make_trip(pickup), make_trip(pickup), make_trip(pickup, dolocationid=999)]


def create_landing_folder(
    spark: SparkSession, root: str, months: Iterable[date]
) -> LandingFolder:
    """Create a landing folder with the zone lookup and one file per feed and month."""
    files = {
        get_monthly_file_path(feed, month): [
            format_csv_header(feed),
            *(format_csv_line(feed, t) for t in make_month_trips(month)),
        ]
        for month in months
        for feed in FEEDS
    }
    landing = LandingFolder(spark, root)
    landing.receive(make_df(spark, LINE_COLUMNS, make_line_rows(files)))
    write_lookup_csv(make_lookup_df(spark), landing.lookup_path)
    return landing


def write_file(path: Path, lines: list[str], newline: str = "\n") -> str:
    """Write lines to a file, gzip-compressed if its suffix is ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + newline for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def overwrite_landed_file(
    landing: LandingFolder, feed: Feed, month: date, trips: Iterable[Mapping]
) -> None:
    """Overwrite a landed file with ``trips`` and delete its stale Hadoop checksum file."""
    path = Path(landing.root, get_monthly_file_path(feed, month))
    lines = [format_csv_header(feed), *(format_csv_line(feed, trip) for trip in trips)]
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
