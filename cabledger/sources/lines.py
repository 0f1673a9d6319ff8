"""Read landed files into a table of ``file_path``, ``line_no`` and ``line`` for the audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.feeds import FEEDS
from cabledger.operators.joins import materialize_lookup
from cabledger.sources.landing import FILE_NAME_PATTERN, LandingFolder
from cabledger.storage import materialize

RELATIVE_PATH_PATTERN = rf"raw/[a-z]+/[0-9]{{4}}/{FILE_NAME_PATTERN}(\.gz)?"
# Identifies an input split by its file (or part file) and starting byte offset.
SPLIT_KEY = ["part", "first_byte"]


def read_landed_lines(
    landing: LandingFolder, months: Sequence[date] | None = None
) -> DataFrame:
    """Read the lines of both feeds, numbered from 1 per file and optionally limited to ``months``.

    A line's number is its position in its input split plus the line count of the preceding splits,
    so no file has to be sorted or collected. The lines are materialized first, which decompresses
    gzip files once for all audits and keeps the splits stable even if executors are added or
    removed. In a multipart file, only the first part keeps its header.
    """
    paths = [
        path
        for feed in FEEDS
        for month, path in landing.files(feed).items()
        if months is None or month in months
    ]
    lines_df = materialize(
        landing.spark.read.text(paths).selectExpr(
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS first_byte",
            "monotonically_increasing_id() AS place",
            "value AS line",
        ),
        "landed-lines",
    )
    file_window = Window.partitionBy("file_path").orderBy(SPLIT_KEY)
    splits_df = (
        lines_df.groupBy(SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.min("place").alias("first_place"))
        .withColumn("file_path", F.regexp_extract("part", RELATIVE_PATH_PATTERN, 0))
        .withColumn(
            "parts_before", F.count_if(F.col("first_byte") == 0).over(file_window) - 1
        )
        .withColumn("lines_before", F.sum("lines").over(file_window) - F.col("lines"))
    )
    is_repeated_header = F.expr(
        "first_byte = 0 AND place = first_place AND parts_before > 0"
    )
    line_no_expr = "lines_before - parts_before + place - first_place + 1 AS line_no"
    return (
        lines_df.join(materialize_lookup(splits_df, "landed-splits"), SPLIT_KEY)
        .filter(~is_repeated_header)
        .selectExpr("file_path", line_no_expr, "line")
    )
