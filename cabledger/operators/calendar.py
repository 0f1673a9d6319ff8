"""Calendar helpers for the months and days covered by the loaded files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_file_months(df: DataFrame) -> list[date]:
    """Collect the distinct file months in ``df``, oldest first."""
    return sorted(
        row.file_month for row in df.select("file_month").distinct().collect()
    )


def get_file_date_range(trips: DataFrame) -> DataFrame:
    """Return one row: ``first_day`` of the earliest file month and ``last_day`` of the latest.

    The range uses file months because clock resets produce pickup times that are decades off.
    """
    return trips.agg(
        F.min("file_month").alias("first_day"),
        F.last_day(F.max("file_month")).alias("last_day"),
    )


def build_date_spine(trips: DataFrame) -> DataFrame:
    """Build a date spine with one row per ``day`` in :func:`get_file_date_range`."""
    return get_file_date_range(trips).select(
        F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
