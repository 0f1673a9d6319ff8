"""Strict loading: load lines whose fields are all valid, and quarantine the rest with a reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS, STRING, Feed
from cabledger.functions.fields import is_well_formed_line
from cabledger.operators.joins import materialize_lookup
from cabledger.operators.unify import union_by_name
from cabledger.quality.deliveries import (
    check_headers,
    extract_declared_fields,
    headers,
    is_type_mismatch,
)
from cabledger.session import map_concurrently
from cabledger.sinks.folders import overwrite_folder
from cabledger.sources.landing import extract_month_from_path

QUARANTINE_REASONS = (
    "repeated_header",
    "too_few_fields",
    "too_many_fields",
    "bad_value",
)


@dataclass(frozen=True)
class StrictLoadResult:
    """The stored result of a strict load: a typed table per feed, and the quarantined lines."""

    loaded: dict[Feed, DataFrame]
    quarantine: DataFrame


def load_with_quarantine(lines: DataFrame, root: str) -> StrictLoadResult:
    """Validate every data line and write it to ``<root>/<feed>`` or ``<root>/quarantine``.

    A single write per feed partitions its lines into valid and invalid, so each line ends up in
    exactly one result table. Only the few invalid lines are then checked field by field.
    """
    spark = lines.sparkSession
    header_lookup = _build_header_lookup(lines)

    def write_feed(feed: Feed) -> DataFrame:
        df = _parse_and_validate_lines(lines, header_lookup, feed)
        return overwrite_folder(df, f"{root}/{feed.name}", partition_by=["verdict"])

    written_by_feed = dict(zip(FEEDS, map_concurrently(spark, write_feed, FEEDS)))
    invalid_dfs = [
        _with_rejection_reason(df.filter("verdict = 'damaged'"), header_lookup, feed)
        for feed, df in written_by_feed.items()
    ]
    return StrictLoadResult(
        loaded={
            feed: df.filter("verdict = 'sound'").selectExpr(*feed.columns, "file_month")
            for feed, df in written_by_feed.items()
        },
        quarantine=overwrite_folder(union_by_name(invalid_dfs), f"{root}/quarantine"),
    )


def validate_files(lines: DataFrame, max_invalid_percent: int = 5) -> DataFrame:
    """Count the lines a strict load would quarantine, by file and reason, without loading anything.

    A file is ``loadable`` if it has the declared header, so that its columns can be mapped by
    position, and at most ``max_invalid_percent`` of its data lines are invalid.
    """
    header_lookup = _build_header_lookup(lines)
    rejection_counts = (
        union_by_name(
            [_with_rejection_reason(lines, header_lookup, feed) for feed in FEEDS]
        )
        .groupBy("file_path")
        .agg(
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in QUARANTINE_REASONS
            )
        )
    )
    is_within_limit = (
        sum(map(F.col, QUARANTINE_REASONS)) * 100
        <= F.col("data_lines") * max_invalid_percent
    )
    return (
        check_headers(lines)
        .select("file_path", "header_ok", "data_lines")
        .join(rejection_counts, "file_path", "left")
        .fillna(0, QUARANTINE_REASONS)
        .withColumn("loadable", F.col("header_ok") & is_within_limit)
    )


def _build_header_lookup(lines: DataFrame) -> DataFrame:
    return materialize_lookup(headers(lines).drop("names"), "headers")


def _parse_and_validate_lines(
    lines: DataFrame, header_lookup: DataFrame, feed: Feed
) -> DataFrame:
    """Add a ``verdict`` to a feed's data lines; cast valid ones and keep invalid ones as text."""
    column_types = feed.columns
    is_well_formed = is_well_formed_line("line", column_types.values()) & (
        F.col("line") != F.col("header")
    )
    cast_exprs = (
        f"CASE WHEN spelled_right THEN try_cast({name} AS {dtype}) END AS {name}"
        for name, dtype in column_types.items()
    )
    # Overflowing numbers and nonexistent dates pass the format check but cast to null.
    is_valid = F.col("spelled_right") & (
        _count_non_null_columns(feed) == F.col("filled_fields")
    )
    return (
        extract_declared_fields(lines, feed)
        .join(header_lookup, "file_path")
        .withColumns(
            {
                "spelled_right": is_well_formed,
                "filled_fields": _count_non_null_columns(feed),
            }
        )
        .selectExpr(
            "file_path",
            "line_no",
            "line",
            "spelled_right",
            "filled_fields",
            *cast_exprs,
        )
        .withColumn("verdict", F.when(is_valid, "sound").otherwise("damaged"))
        .select(
            *column_types,
            extract_month_from_path("file_path").alias("file_month"),
            "file_path",
            "line_no",
            F.when(F.col("verdict") == "damaged", F.col("line")).alias("line"),
            "verdict",
        )
    )


def _count_non_null_columns(feed: Feed) -> Column:
    """Count the feed's non-null columns in each row."""
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in feed.columns))


def _with_rejection_reason(
    lines: DataFrame, header_lookup: DataFrame, feed: Feed
) -> DataFrame:
    """Add the first matching rejection ``reason``, if any, and ``bad_column`` to a feed's data lines."""
    structural_error = (
        F.when(F.col("line") == F.col("header"), "repeated_header")
        .when(F.size("fields") < len(feed.columns), "too_few_fields")
        .when(F.size("fields") > len(feed.columns), "too_many_fields")
    )
    non_string_columns = {
        name: dtype for name, dtype in feed.columns.items() if dtype != STRING
    }
    first_bad_column = F.coalesce(
        *(
            F.when(is_type_mismatch(name, dtype), name)
            for name, dtype in non_string_columns.items()
        )
    )
    return (
        extract_declared_fields(lines.select("file_path", "line_no", "line"), feed)
        .join(header_lookup, "file_path")
        .withColumn("bad_column", F.when(structural_error.isNull(), first_bad_column))
        .withColumn(
            "reason", structural_error.when(F.isnotnull("bad_column"), "bad_value")
        )
        .select("file_path", "line_no", "reason", "bad_column", "line")
    )
