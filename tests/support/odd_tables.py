"""A synthetic edge-case dataset. Its malformed lines are deliberately corrupted test input.

Timestamps cluster around midnight, month ends and DST transitions, with offsets at the thresholds
that the jobs check. Every column has nulls, and a third of the trips are duplicates of one record.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from cabledger.feeds import COMMON_COLUMNS, FEEDS, GREEN, YELLOW, Feed
from cabledger.months import add_months, month_window
from cabledger.sources.landing import get_monthly_file_path
from tests.support.rows import (
    ZONES,
    format_csv_header,
    format_csv_line,
    month,
    make_trip,
    write_tables,
)

BASE_TIMESTAMPS = (
    "2020-01-31 23:50:00",
    "2020-02-29 08:00:00",
    "2020-03-08 01:55:00",
    "2020-09-30 23:45:00",
    "2020-10-07 17:55:00",
    "2020-10-14 17:55:00",
    "2020-11-01 01:30:00",
    "2020-12-31 23:30:00",
    "2021-02-28 23:55:00",
    "2021-03-14 02:15:00",
    "2021-05-31 23:00:00",
    "2021-06-15 06:59:00",
)
CLOCK_RESET_TIMESTAMPS = (
    "1969-12-31 23:59:30",
    "2001-01-01 00:00:00",
    "2064-02-29 23:59:00",
)
OFFSETS = (
    0,
    0,
    1,
    60,
    61,
    299,
    300,
    301,
    600,
    900,
    901,
    1800,
    2400,
    2401,
    3600,
    4200,
    4201,
    5100,
)
DURATIONS = (
    -60,
    0,
    1,
    59,
    60,
    300,
    300,
    600,
    600,
    600,
    900,
    1800,
    10_800,
    10_801,
    86_400,
    86_401,
)
FARES = (
    -4.5,
    0.0,
    0.01,
    7.1,
    7.2,
    7.3,
    7.3,
    7.3,
    7.45,
    7.6,
    52.0,
    99.99,
    100.0,
    999_999.99,
)
DELAYS = (0,) * 12 + (1, 1, 2, 3, -1, -2, 12, 13)
ZONE_IDS = (1, 1, 1, 1, 2, 2, 2, 3, 4, 5, 5, 6, 0, 999)
FIRST_FILE = month("2020-01")
LAST_FILE = month("2021-06")
ABSENT_GREEN_FILE = month("2021-04")
AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

MALFORMED_FIELDS = (
    "1.0",
    "two",
    "2147483648",
    "-2147483648",
    "+7",
    "007",
    "$7.5",
    " 7",
    "7 ",
    "NaN",
    "1e3",
    ".5",
    "5.",
    "-",
    "٣",
    "2021-02-30 10:00:00",
    "2021-01-05 24:00:00",
    "2021-01-05T10:00:00",
    "2021-01-05",
    "01/05/2021 10:00:00",
    "\\",
)
JUNK_LINES = ("", "", " ", ",,,", "# a remark", "x" * 20_000, "x," * 10_000)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(7)
    trips = make_edge_case_trips(rng, 900)
    trips += [make_trip("2020-10-14 18:00:00")] * (len(trips) // 2)
    rng.shuffle(trips)
    return write_tables(
        data_dir,
        trips,
        _generate_reissues(rng, trips),
        _files(rng),
        ZONES,
        _build_zone_snapshots(),
    )


def make_edge_case_trips(rng: Random, count: int) -> list[dict]:
    """Generate up to ``count`` trips plus their resent duplicates, updates and reversals."""
    originals = [_make_edge_case_trip(rng) for _ in range(count)]
    trips = originals + [
        resent
        for original in originals
        for resent in _generate_resent_records(rng, original)
    ]
    return [
        row
        for row in trips
        if (row["service_type"], row["file_month"]) != (GREEN.name, ABSENT_GREEN_FILE)
    ]


def _make_edge_case_trip(rng: Random) -> dict:
    base_timestamp = rng.choice(
        CLOCK_RESET_TIMESTAMPS if rng.random() < 0.03 else BASE_TIMESTAMPS
    )
    pickup = datetime.fromisoformat(base_timestamp) + timedelta(
        seconds=rng.choice(OFFSETS)
    )
    fare = rng.choice(FARES)
    tip = rng.choice((0.0, -0.0, 1.1, 2.2, -1.0))
    row = make_trip(
        pickup,
        rng.choice(DURATIONS),
        service_type=rng.choice(FEEDS).name,
        file_month=_get_file_month(pickup.date().replace(day=1), rng.choice(DELAYS)),
        vendorid=rng.choice((1, 2, 2, 2, 5)),
        store_and_fwd_flag=rng.choice(("N", "N", "Y", "n", " y ", "?", "")),
        ratecodeid=rng.choice((1, 1, 1, 2, 99)),
        pulocationid=rng.choice(ZONE_IDS),
        dolocationid=rng.choice(ZONE_IDS),
        passenger_count=rng.choice((0, 1, 1, 6)),
        trip_distance=rng.choice(
            (-1.0, 0.0, 0.99, 1.0, 2.0, 4.99, 20.0, 100.0, 100.01)
        ),
        fare_amount=fare,
        tip_amount=tip,
        congestion_surcharge=rng.choice((0.0, 2.5)),
        total_amount=round(fare + tip + rng.choice((1.3, 3.8, 3.81)), 2),
        payment_type=rng.choice((1, 1, 2, 4)),
        ehail_fee=rng.choice((None, None, 1.95)),
        trip_type=rng.choice((None, 1, 2)),
    )
    return row | {name: None for name in COMMON_COLUMNS if rng.random() < 0.03}


def _generate_resent_records(rng: Random, row: dict) -> Iterator[dict]:
    def make_resent_record(**overrides: object) -> dict:
        delay_months = rng.choice((0, 0, 1, 2, 3))
        return (
            row
            | overrides
            | {"file_month": _get_file_month(row["file_month"], delay_months)}
        )

    random_value = rng.random()
    if random_value < 0.1:
        yield from (make_resent_record() for _ in range(rng.choice((1, 3))))
    elif random_value < 0.15:
        yield make_resent_record(tip_amount=5.0, total_amount=20.0)
    elif random_value < 0.25:
        negated_amounts = {
            name: -row[name] for name in AMOUNTS if row[name] is not None
        }
        yield from (
            make_resent_record(**negated_amounts) for _ in range(rng.choice((1, 1, 2)))
        )
    elif random_value < 0.32 and row["pickup_datetime"] and row["dropoff_datetime"]:
        timestamps = {
            name: row[name] for name in ("pickup_datetime", "dropoff_datetime")
        }
        for _ in range(rng.choice((1, 4, 9))):
            offsets = (
                timedelta(seconds=rng.choice((-30, 0, 45, 60, 60, 61)))
                for _ in timestamps
            )
            timestamps = {
                name: ts + offset
                for (name, ts), offset in zip(timestamps.items(), offsets)
            }
            yield make_resent_record(**timestamps)


def _get_file_month(base_month: date, delay_months: int) -> date:
    return min(max(add_months(base_month, delay_months), FIRST_FILE), LAST_FILE)


def _generate_reissues(rng: Random, trips: list[dict]) -> list[dict]:
    """Generate reissues for one month corrected twice, one resent unchanged and one new month."""

    def generate_reissue(
        file_month: str, issued_at: str, change_rate: float
    ) -> Iterator[dict]:
        metadata = {
            "file_month": month(file_month),
            "issued_at": datetime.fromisoformat(issued_at),
        }
        for row in trips:
            if (row["service_type"], row["file_month"]) != (
                YELLOW.name,
                metadata["file_month"],
            ):
                continue
            if rng.random() >= change_rate:
                yield row | metadata
            elif rng.random() < 0.7:
                yield row | metadata | rng.choice(
                    ({"tip_amount": 9.0}, {"total_amount": None})
                )
        if change_rate:
            yield from (row | metadata for row in make_edge_case_trips(rng, 10))

    return [
        *generate_reissue("2020-10", "2021-03-14 02:30:00", 0.2),
        *generate_reissue("2020-10", "2021-01-01 00:00:00", 0.2),
        *generate_reissue("2021-01", "2021-03-14 02:30:00", 0.0),
        *generate_reissue("2021-07", "2021-08-01 00:00:00", 0.2),
    ]


def _files(rng: Random) -> dict[str, list[str]]:
    """Generate seven monthly CSVs per feed, five with schema drift; one green CSV is header-only."""
    files = {}
    for feed in FEEDS:
        columns = format_csv_header(feed).split(",")
        drifted_columns = {
            month("2020-09"): columns[:-1],
            month("2020-10"): [*columns, "airport_fee", "VendorID"],
            month("2020-11"): [columns[3], *columns[1:3], columns[0], *columns[4:]],
            month("2021-01"): [name.lower() for name in columns],
            month("2021-03"): [f" {columns[0]}", *columns[1:]],
        }
        for file_month in month_window(7, 2021, 3):
            file_columns = drifted_columns.get(file_month, columns)
            files[get_monthly_file_path(feed, file_month)] = _generate_csv_lines(
                rng, feed, file_columns
            )
    files[get_monthly_file_path(GREEN, month("2021-02"))] = [format_csv_header(GREEN)]
    return files


def _generate_csv_lines(rng: Random, feed: Feed, columns: list[str]) -> list[str]:
    header = ",".join(columns)
    lines = [header, *JUNK_LINES]
    for row in make_edge_case_trips(rng, 40):
        fields = format_csv_line(feed, row, columns).split(",")
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        lines.append(",".join(fields[: rng.choice((None,) * 9 + (5,))]))
    rng.shuffle(lines)
    return [header, *lines]


def _build_zone_snapshots() -> list[tuple]:
    """Build snapshots: zone 1 is renamed and reverted, zone 2 is missing once, two share a date."""
    renamed_zones = [("1", "North", "New Harbour", "Core"), *ZONES[1:]]
    latest_zones = [
        *ZONES[:3],
        ("5", "East", None, "Airport"),
        ZONES[5],
        ("999", "", " Pier", "N/A"),
    ]
    snapshots = {
        "2020-02-29 08:00:00": ZONES,
        "2020-10-07 18:00:00": renamed_zones * 2,
        "2020-10-07 18:10:00": [renamed_zones[0], *ZONES[2:]],
        "2021-01-01 00:00:00": ZONES,
        "2021-03-14 02:30:00": renamed_zones,
        "2021-06-01 00:00:00": [*latest_zones, *latest_zones, ZONES[-1]],
    }
    return [
        (datetime.fromisoformat(ts), *zone)
        for ts, zones in snapshots.items()
        for zone in zones
    ]
