"""Builders for small test inputs. All trips and zones in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import (
    FEEDS,
    LOOKUP_COLUMNS,
    TIMESTAMP,
    TRIP_COLUMNS,
    YELLOW,
    Feed,
    to_ddl,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    TIMESTAMP: pa.timestamp("us"),
}
LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line": "string"}
FETCH_COLUMNS = {"fetched_at": TIMESTAMP, **LOOKUP_COLUMNS}

# Zones 2 and 3 share a name, zone 4's name differs by a trailing space, and two IDs are non-integer.
ZONES = [
    ("1", "North", "Harbour", "Core"),
    ("2", "North", "Old Town", "Core"),
    ("3", "South", "Old Town", "Outer"),
    ("4", "south", "Old Town ", "N/A"),
    ("5", "East", 'Field "A", Café', "Airport"),
    ("6", None, None, None),
    ("7", "East", "Unvisited", "Airport"),
    ("tbd", "West", "Planned", "Outer"),
    ("17-b", "West", "Annex", "Outer"),
]


def month(year_month: str) -> date:
    """Parse a ``yyyy-mm`` file month into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def make_trip(
    pickup: str | datetime | None = "2021-01-15 12:00:00",
    seconds: int = 600,
    **values: object,
) -> dict:
    """Build a valid yellow trip in its pickup month's file, with ``values`` overriding defaults."""
    pickup_ts = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "service_type": "yellow",
        "file_month": (
            pickup_ts.date().replace(day=1) if pickup_ts else month("2021-01")
        ),
        "vendorid": 2,
        "pickup_datetime": pickup_ts,
        "dropoff_datetime": (
            pickup_ts + timedelta(seconds=seconds) if pickup_ts else None
        ),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 13.3,
        "payment_type": 1,
        "congestion_surcharge": 0.0,
    } | values


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from mappings or positional rows; missing values become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_trips_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of trips with the unified schema."""
    return make_df(spark, TRIP_COLUMNS, trips)


def make_lookup_df(spark: SparkSession, zones: Iterable[Sequence] = ZONES) -> DataFrame:
    return make_df(spark, LOOKUP_COLUMNS, zones)


def make_feed_table(
    feed: Feed, trips: Iterable[Mapping], **extra_columns: str
) -> pa.Table:
    """Build a table of trips with the feed's schema plus ``file_month`` and ``extra_columns``."""
    columns = {**feed.columns, "file_month": "date", **extra_columns}
    rows = (
        {name: trip.get(feed.plain_name(name)) for name in columns} for trip in trips
    )
    return make_arrow_table(columns, rows)


def make_feed_df(
    spark: SparkSession, feed: Feed, trips: Iterable[Mapping], **extra_columns: str
) -> DataFrame:
    columns = {**feed.columns, "file_month": "date", **extra_columns}
    return spark.createDataFrame(
        make_feed_table(feed, trips, **extra_columns), to_ddl(columns)
    )


def format_csv_line(
    feed: Feed, trip: Mapping, columns: Iterable[str] | None = None
) -> str:
    """Format a trip as a CSV line using ``columns``, or the feed's declared columns by default."""
    values = (
        trip.get(feed.plain_name(name.lower())) for name in columns or feed.columns
    )
    return ",".join("" if value is None else str(value) for value in values)


def format_csv_header(feed: Feed) -> str:
    return ",".join(feed.columns).replace("vendorid", "VendorID")


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Flatten files into ``LINE_COLUMNS`` rows. Line numbers have gaps after the header."""
    return [
        (path, 1 + 2 * i, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]


def write_tables(
    data_dir: Path,
    trips: Sequence[Mapping] = (),
    reissues: Sequence[Mapping] = (),
    files: Mapping[str, Sequence[str]] | None = None,
    zones: Sequence[Sequence] = ZONES,
    zone_snapshots: Sequence[Sequence] = (),
) -> str:
    """Write the source tables to ``data_dir`` as Parquet and return its path."""
    tables = {
        f"{feed.name}_trips": make_feed_table(
            feed, (t for t in trips if t["service_type"] == feed.name)
        )
        for feed in FEEDS
    } | {
        "yellow_reissues": make_feed_table(YELLOW, reissues, issued_at=TIMESTAMP),
        "trip_csv_lines": make_arrow_table(LINE_COLUMNS, make_line_rows(files or {})),
        "zone_lookup": make_arrow_table(LOOKUP_COLUMNS, zones),
        "zone_lookup_fetches": make_arrow_table(FETCH_COLUMNS, zone_snapshots),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
