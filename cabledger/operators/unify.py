"""Union two feeds with different schemas into one trips table."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import COMMON_COLUMNS, FEEDS, Feed

# Composite key that identifies a monthly source file in the unified trips.
FILE_KEY = ("service_type", "file_month")


def normalize_feed(feed: Feed, df: DataFrame) -> DataFrame:
    """Strip the feed's prefix from the timestamp column names and add ``service_type``."""
    renames = {
        name: feed.plain_name(name) for name in feed.columns if feed.time_prefix in name
    }
    return df.withColumnsRenamed(renames).withColumn("service_type", F.lit(feed.name))


def union_feeds(
    read_feed: Callable[[Feed], DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union both feeds, keeping the common columns, ``service_type`` and ``file_month``.

    ``read_feed`` returns a feed's batch or streaming DataFrame, including ``file_month``. Columns
    are matched by name and duplicate rows are kept. ``extra_columns`` lists additional columns to
    keep; they are null for a feed that lacks them.
    """

    def prepare_feed(feed: Feed) -> DataFrame:
        df = normalize_feed(feed, read_feed(feed))
        available_extras = (name for name in extra_columns if name in df.columns)
        return df.selectExpr(*COMMON_COLUMNS, *FILE_KEY, *available_extras)

    return union_by_name([prepare_feed(feed) for feed in FEEDS])


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
