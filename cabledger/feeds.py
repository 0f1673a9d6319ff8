"""The yellow and green trip feeds and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

INT = "int"
DOUBLE = "double"
STRING = "string"
TIMESTAMP = "timestamp_ntz"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A taxi service that publishes one file of trips per month.

    ``columns`` maps each declared column to its type, in file order. All columns are nullable.
    ``time_prefix`` is the prefix of the feed's pickup and dropoff timestamp column names.
    """

    name: str
    time_prefix: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The declared columns as a Spark DDL schema string."""
        return to_ddl(self.columns)

    @property
    def plain_columns(self) -> dict[str, str]:
        """The declared columns, with names normalized across both feeds."""
        return {self.plain_name(name): dtype for name, dtype in self.columns.items()}

    def plain_name(self, column: str) -> str:
        """Strip the feed's timestamp prefix from a column name."""
        return column.removeprefix(self.time_prefix)


# The published file schemas of the two feeds.
YELLOW = Feed(
    name="yellow",
    time_prefix="tpep_",
    columns={
        "vendorid": INT,
        "tpep_pickup_datetime": TIMESTAMP,
        "tpep_dropoff_datetime": TIMESTAMP,
        "passenger_count": INT,
        "trip_distance": DOUBLE,
        "ratecodeid": INT,
        "store_and_fwd_flag": STRING,
        "pulocationid": INT,
        "dolocationid": INT,
        "payment_type": INT,
        "fare_amount": DOUBLE,
        "extra": DOUBLE,
        "mta_tax": DOUBLE,
        "tip_amount": DOUBLE,
        "tolls_amount": DOUBLE,
        "improvement_surcharge": DOUBLE,
        "total_amount": DOUBLE,
        "congestion_surcharge": DOUBLE,
    },
)
GREEN = Feed(
    name="green",
    time_prefix="lpep_",
    columns={
        "vendorid": INT,
        "lpep_pickup_datetime": TIMESTAMP,
        "lpep_dropoff_datetime": TIMESTAMP,
        "store_and_fwd_flag": STRING,
        "ratecodeid": INT,
        "pulocationid": INT,
        "dolocationid": INT,
        "passenger_count": INT,
        "trip_distance": DOUBLE,
        "fare_amount": DOUBLE,
        "extra": DOUBLE,
        "mta_tax": DOUBLE,
        "tip_amount": DOUBLE,
        "tolls_amount": DOUBLE,
        "ehail_fee": DOUBLE,
        "improvement_surcharge": DOUBLE,
        "total_amount": DOUBLE,
        "payment_type": INT,
        "trip_type": INT,
        "congestion_surcharge": DOUBLE,
    },
)
FEEDS = (YELLOW, GREEN)

# ``payment_type`` codes.
CARD_PAYMENT = 1
CASH_PAYMENT = 2

# The published header of the zone lookup file; all columns are strings.
LOOKUP_HEADER = ("LocationID", "Borough", "Zone", "service_zone")
LOOKUP_COLUMNS = {name.lower(): STRING for name in LOOKUP_HEADER}


def get_shared_columns(left: Feed, right: Feed) -> dict[str, str]:
    """Return the columns common to both feeds, in the column order of ``left``."""
    return {
        name: dtype
        for name, dtype in left.plain_columns.items()
        if name in right.plain_columns
    }


COMMON_COLUMNS = get_shared_columns(GREEN, YELLOW)
TRIP_COLUMNS = {**COMMON_COLUMNS, "service_type": STRING, "file_month": "date"}
