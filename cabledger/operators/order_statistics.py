"""Exact quantiles per group, without shuffling all of a group's rows to one task.

Rows are first counted per distinct value, which uses map-side aggregation even for skewed groups.
A cumulative count over the sorted values then locates the value at each requested position.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.operators.joins import join_null_safe

Position = Callable[[Column], Column]


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function from ``n`` to the 1-based rank ``ceil(n * numerator / denominator)``."""
    return lambda n: F.call_function(
        "div", n * numerator + denominator - 1, F.lit(denominator)
    )


def upper_middle(n: Column) -> Column:
    """Return the upper median position, which equals the lower one if ``n`` is odd."""
    return F.call_function("div", n, F.lit(2)) + 1


def value_counts(
    df: DataFrame, keys: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the ``frequency`` of each ``value`` per group, along with ``extra_aggs``."""
    return df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("frequency"), *extra_aggs
    )


def column_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`value_counts` for several columns in one pass, keyed by ``column_name``.

    Values are grouped by column index, which is far cheaper to hash than the column name.
    """
    unpivoted = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("column_no", "value")
    )
    counts = value_counts(unpivoted, [*keys, "column_no"], F.col("value"))
    column_name = F.get(F.lit(list(columns)), "column_no").alias("column_name")
    return counts.select(*keys, column_name, "value", "frequency")


def order_statistics(
    counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Position]
) -> DataFrame:
    """Return each group's size ``n`` and its value at each named position.

    ``counts`` is the output of :func:`value_counts`. A single task processes all of a group's
    distinct values, so use this only for values in a known, bounded range.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "n": F.sum("frequency").over(group_window),
            "reached": F.sum("frequency").over(group_window.orderBy("value")),
        }
    )
    return _get_values_at_positions(cumulative_counts, keys, positions)


def wide_order_statistics(
    counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Position]
) -> DataFrame:
    """Compute :func:`order_statistics` for integers of any magnitude; reads ``counts`` twice.

    Values are bucketed into bands, and only bands that contain a requested position are searched.
    Bucketing by square root keeps both the number of bands and their width near the square root of
    the largest value.
    """
    banded = counts.withColumn(
        "band", F.rint(F.signum("value") * F.sqrt(F.abs("value")))
    )
    group_window = Window.partitionBy(*keys)
    bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("frequency").alias("in_band"))
        .withColumns(
            {
                "n": F.sum("in_band").over(group_window),
                "below": F.sum("in_band").over(group_window.orderBy("band"))
                - F.col("in_band"),
            }
        )
    )
    contains_position = (
        (position(F.col("n")) - F.col("below")).between(1, F.col("in_band"))
        for position in positions.values()
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    cumulative_counts = join_null_safe(
        banded, bands.filter(reduce(or_, contains_position)), [*keys, "band"]
    ).withColumn("reached", F.col("below") + F.sum("frequency").over(band_window))
    return _get_values_at_positions(cumulative_counts, keys, positions)


def _get_values_at_positions(
    cumulative_counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Position]
) -> DataFrame:
    return cumulative_counts.groupBy(*keys, "n").agg(
        *(
            F.min(
                F.when(F.col("reached") >= position(F.col("n")), F.col("value"))
            ).alias(name)
            for name, position in positions.items()
        )
    )
