"""Audits of delivered CSV files, given as a table of ``file_path``, ``line_no`` and ``line``.

Line 1 of a file is its header. Data lines are the non-empty lines after it, so a repeated header
counts as data. Every audit scans all lines without shuffling them: header metadata comes from a
lookup table with one row per file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import COMMON_COLUMNS, DOUBLE, FEEDS, INT, STRING, TIMESTAMP, Feed
from cabledger.functions.fields import is_valid_value, parse_field, split_fields
from cabledger.operators.joins import materialize_lookup
from cabledger.operators.unify import union_by_name
from cabledger.sources.landing import (
    extract_feed_from_path,
    filter_lines_by_feed,
    extract_month_from_path,
)

TYPE_LABELS = {INT: "int", DOUBLE: "double", TIMESTAMP: "timestamp", STRING: "string"}
# Candidate types for schema inference, narrowest first.
PROPOSED_TYPES = (INT, DOUBLE, TIMESTAMP)


def headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` line and lowercased column ``names``."""
    return lines.filter("line_no = 1").select(
        "file_path",
        F.col("line").alias("header"),
        split_fields(F.lower("line")).alias("names"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines, each split into ``fields``."""
    return lines.filter("line_no > 1 AND line != ''").withColumn(
        "fields", split_fields("line")
    )


def extract_declared_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Extract a feed's declared columns by position as strings; empty or missing fields are null."""
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(feed.columns)
    )
    return data_lines(filter_lines_by_feed(lines, feed)).selectExpr("*", *field_exprs)


def is_type_mismatch(column: str, dtype: str) -> Column:
    """Flag non-null values from :func:`extract_declared_fields` that are invalid for ``dtype``."""
    return F.isnotnull(column) & ~is_valid_value(column, dtype)


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's declared columns and count its data lines."""
    line_counts = (
        data_lines(lines).groupBy("file_path").agg(F.count("*").alias("data_lines"))
    )
    service = extract_feed_from_path("file_path")
    declared = F.coalesce(
        *(F.when(service == feed.name, _literal_array(feed.columns)) for feed in FEEDS)
    )
    column_diffs = {
        "missing_columns": F.filter(
            "declared", lambda name: ~F.array_contains("names", name)
        ),
        "extra_columns": F.filter(
            "names", lambda name: ~F.array_contains("declared", name)
        ),
        "misplaced_columns": F.filter(
            "declared",
            lambda name, index: F.array_contains("names", name)
            & ~F.get("names", index).eqNullSafe(name),
        ),
    }
    return (
        headers(lines)
        .withColumn("declared", declared)
        .join(line_counts, "file_path", "left")
        .select(
            "file_path",
            (F.col("names") == F.col("declared")).alias("header_ok"),
            *(
                F.array_join(names, ",").alias(label)
                for label, names in column_diffs.items()
            ),
            F.zeroifnull("data_lines").alias("data_lines"),
        )
    )


def check_declared_types(lines: DataFrame) -> DataFrame:
    """Count non-null values, type mismatches and affected files per feed and declared column."""
    return (
        union_by_name([_count_type_mismatches_per_file(lines, feed) for feed in FEEDS])
        .groupBy("service_type", "column_name", "declared_type")
        .agg(
            F.sum("non_null").alias("non_null"),
            F.sum("bad").alias("bad"),
            F.count_if(F.col("bad") > 0).alias("bad_files"),
        )
    )


def infer_schema(lines: DataFrame, min_valid_percent: int = 95) -> DataFrame:
    """Infer a type for each column in any of a feed's headers, using all of its values.

    Picks the narrowest type for which at least ``min_valid_percent`` of the values are valid, so a
    few malformed lines do not widen a numeric column to string.
    """
    # Every field is aggregated by file, and grouping by a numeric hash is faster than by a path.
    file_key = F.xxhash64("file_path")
    position_counts = (
        data_lines(lines)
        .withColumn("file_key", file_key)
        .select("file_key", F.posexplode("fields").alias("position", "field"))
        .filter("field != ''")
        .withColumn(f"is_{INT}", is_valid_value("field", INT))
        .withColumn(
            f"is_{DOUBLE}", F.col(f"is_{INT}") | is_valid_value("field", DOUBLE)
        )
        .withColumn(
            f"is_{TIMESTAMP}",
            ~F.col(f"is_{DOUBLE}") & is_valid_value("field", TIMESTAMP),
        )
        .groupBy("file_key", "position")
        .agg(
            F.count("*").alias("filled"),
            *(
                F.count_if(f"is_{dtype}").alias(f"fit_{dtype}")
                for dtype in PROPOSED_TYPES
            ),
        )
    )
    value_count = F.zeroifnull(F.sum("filled"))
    candidates = (
        F.when(
            F.sum(f"fit_{dtype}") * 100 >= value_count * min_valid_percent,
            TYPE_LABELS[dtype],
        )
        for dtype in PROPOSED_TYPES
    )
    return (
        headers(lines)
        .select("file_path", F.posexplode("names").alias("position", "column_name"))
        .withColumn("file_key", file_key)
        .join(position_counts, ["file_key", "position"], "left")
        .groupBy(
            extract_feed_from_path("file_path").alias("service_type"), "column_name"
        )
        .agg(
            F.count_distinct("file_path").alias("files"),
            value_count.alias("value_count"),
            F.coalesce(*candidates, F.lit(TYPE_LABELS[STRING])).alias("proposed_type"),
        )
    )


def read_by_header(lines: DataFrame) -> DataFrame:
    """Parse data lines into unified trips, resolving columns by name from each file's header.

    Handles schema drift (added, dropped or reordered columns) that would break a positional read.
    Case and the feeds' time prefixes are ignored; for duplicate names, the first column is used.
    """
    prefixes = "|".join(feed.time_prefix for feed in FEEDS)
    normalized_names = F.transform(
        "names", lambda name: F.regexp_replace(name, f"^({prefixes})", "")
    )
    column_positions = (
        headers(lines)
        .withColumn("names", normalized_names)
        .selectExpr(
            "file_path",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in COMMON_COLUMNS
            ),
        )
    )
    return (
        data_lines(lines)
        .join(materialize_lookup(column_positions, "file-layouts"), "file_path")
        .selectExpr(
            "file_path",
            *(f"get(fields, {name}_at) AS {name}" for name in COMMON_COLUMNS),
        )
        .select(
            *(
                parse_field(name, dtype).alias(name)
                for name, dtype in COMMON_COLUMNS.items()
            ),
            extract_feed_from_path("file_path").alias("service_type"),
            extract_month_from_path("file_path").alias("file_month"),
        )
    )


def _count_type_mismatches_per_file(lines: DataFrame, feed: Feed) -> DataFrame:
    column_stats = [
        F.struct(
            F.expr(f"'{name}' AS column_name"),
            F.expr(f"'{TYPE_LABELS[dtype]}' AS declared_type"),
            F.expr(f"count({name}) AS non_null"),
            F.count_if(is_type_mismatch(name, dtype)).alias("bad"),
        )
        for name, dtype in feed.columns.items()
    ]
    return (
        extract_declared_fields(lines, feed)
        .groupBy("file_path")
        .agg(F.array(column_stats).alias("tallies"))
        .select(F.lit(feed.name).alias("service_type"), F.inline("tallies"))
    )


def _literal_array(names: Sequence[str]) -> Column:
    return split_fields(F.lit(",".join(names)))
