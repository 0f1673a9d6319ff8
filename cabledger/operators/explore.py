"""Ad hoc queries: SQL over the unified trips, vendor filtering and deterministic previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIPS_VIEW = "trips_data"


def ask(trips: DataFrame, sql: str) -> DataFrame:
    """Register ``trips`` as the ``trips_data`` temp view and run the SQL query."""
    trips.createOrReplaceTempView(TRIPS_VIEW)
    return trips.sparkSession.sql(sql)


def count_by_service(trips: DataFrame) -> DataFrame:
    """Count trips by service type."""
    return trips.groupBy("service_type").agg(F.count("*").alias("trips"))


def validate_against(
    actual: DataFrame, expected: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the ``key`` and ``value`` columns of ``actual``, validated against ``expected``.

    The check is lazy: a mismatch raises an error when the result is evaluated.
    """
    joined = actual.join(expected.withColumnRenamed(value, "expected"), key, "full")
    error_message = F.format_string(f"two answers disagree on {value} of %s", key)
    is_match = F.equal_null(value, "expected")
    validated_value = F.when(is_match, F.col(value)).otherwise(
        F.raise_error(error_message)
    )
    return joined.select(key, validated_value.alias(value))


def filter_by_vendor(df: DataFrame, vendor: int) -> DataFrame:
    """Return the rows recorded by the given vendor's meters."""
    return df.filter(F.col("vendorid") == vendor)


def preview(df: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows sorted by ``columns``, nulls last, with a 1-based ``row_no``.

    Unlike ``head`` or ``show``, the result does not depend on how the input is partitioned. Each
    task keeps only its own top rows, which avoids a full sort.
    """
    order = [F.asc_nulls_last(name) for name in columns]
    top_rows = df.select(*columns).orderBy(order).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(order)).alias("row_no"), *columns
    )
