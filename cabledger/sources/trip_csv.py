"""Read monthly trip CSV files with their feed's declared schema.

The header and empty lines are skipped, and fields map to columns by position. A missing, empty or
unparseable field becomes null without affecting other fields; extra fields are ignored.

Both batch and streaming reads use Spark's text source, regardless of file size or codec. Spark's
CSV reader would drop whitespace-only lines and fail on a malformed line with too many commas.
"""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import Feed
from cabledger.functions.fields import is_well_formed_line, parse_field, split_fields
from cabledger.session import clone_session
from cabledger.sources.landing import extract_month_from_path
from cabledger.storage import Storage

BYTES_PER_TASK = 64 * 1024 * 1024
# Downloads often keep their original mtime, and streams ignore files over a week old by default.
STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{gz,csv}",
    "maxFileAge": "36500d",
}


def read_trip_csv(
    spark: SparkSession,
    feed: Feed,
    paths: Sequence[str],
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read gzip or plain monthly files into the feed's declared columns plus ``file_month``.

    Plain files are read in splits of ``bytes_per_task``. A gzip file must be decompressed by a
    single task, so if it exceeds that size, its lines are repartitioned to parallelize parsing and
    downstream processing.
    """
    reader = _create_split_per_task_session(spark, bytes_per_task).read
    large_files = _find_large_gzip_files(spark, paths, bytes_per_task)
    lines_df = _filter_data_lines(
        _with_file_metadata(
            reader.text([path for path in paths if path not in large_files])
        )
    )
    if large_files:
        gzip_lines_df = _filter_data_lines(
            _with_file_metadata(reader.text(list(large_files)))
        )
        lines_df = lines_df.union(
            _repartition_lines(gzip_lines_df, sum(large_files.values()), bytes_per_task)
        )
    # A union uses the session of its left side, so this rebinds the lines to the caller's session.
    return _parse_lines(
        spark.read.schema(lines_df.schema).parquet().limit(0).union(lines_df), feed
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercased column names from a file's header."""
    header_row = spark.read.text(path).filter("_metadata.file_block_start = 0").first()
    return header_row.value.lower().split(",") if header_row else []


def stream_csv_lines(
    spark: SparkSession,
    folder: str,
    bytes_per_task: int = BYTES_PER_TASK,
    **options: str,
) -> DataFrame:
    """Stream the lines of monthly files arriving anywhere under ``folder``, with their ``path``.

    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    reader = _create_split_per_task_session(spark, bytes_per_task).readStream
    return _with_file_metadata(reader.options(**STREAM_OPTIONS | options).text(folder))


def parse_micro_batch(
    lines_df: DataFrame,
    feed: Feed,
    paths: Iterable[str],
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Parse a micro-batch from :func:`stream_csv_lines` the same way as :func:`read_trip_csv`.

    ``paths`` lists the files it may contain. If any is a large gzip file, it is repartitioned.
    """
    num_partitions = sum(
        _find_large_gzip_files(lines_df.sparkSession, paths, bytes_per_task).values()
    )
    lines_df = _filter_data_lines(lines_df)
    return _parse_lines(
        (
            _repartition_lines(lines_df, num_partitions, bytes_per_task)
            if num_partitions
            else lines_df
        ),
        feed,
    )


def _find_large_gzip_files(
    spark: SparkSession, paths: Iterable[str], bytes_per_task: int
) -> dict:
    """Map each non-splittable gzip file over ``bytes_per_task`` to the number of tasks it needs."""
    storage = Storage(spark)
    gzip_paths = [
        path for path in paths if path.endswith(".gz") and storage.is_file(path)
    ]
    task_counts = {
        path: ceil(storage.size(path) / bytes_per_task) for path in gzip_paths
    }
    return {path: num_tasks for path, num_tasks in task_counts.items() if num_tasks > 1}


def _create_split_per_task_session(
    spark: SparkSession, bytes_per_task: int
) -> SparkSession:
    """Create a session that scans one split per task, so a header is always a task's first row."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(bytes_per_task),
        "spark.sql.files.openCostInBytes": str(bytes_per_task),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    return clone_session(spark, settings)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("first_byte"),
        F.col("_metadata.file_block_length").alias("split_bytes"),
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    # The ID's low 33 bits are the row index in the partition. A split's row order is deterministic.
    row_index = F.monotonically_increasing_id() % 2**33
    return (
        lines_df.withColumns(
            {"place": row_index, "file_month": extract_month_from_path("path")}
        )
        .filter("line != '' AND (first_byte > 0 OR place > 0)")
        .drop("path")
    )


def _repartition_lines(
    lines_df: DataFrame, num_partitions: int, bytes_per_task: int
) -> DataFrame:
    salt = F.col("place") % F.ceil(F.col("split_bytes") / bytes_per_task)
    return lines_df.repartition(
        num_partitions, "file_month", "first_byte", "split_bytes", salt
    )


def _parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines into typed columns, validating each field only if the whole-line check fails."""
    is_well_formed = is_well_formed_line("line", feed.columns.values())
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(feed.columns)
    )
    parsed_columns = (
        parse_field(name, dtype, "sound").alias(name)
        for name, dtype in feed.columns.items()
    )
    return (
        lines_df.withColumns({"fields": split_fields("line"), "sound": is_well_formed})
        .selectExpr(*field_exprs, "sound", "file_month")
        .select(*parsed_columns, "file_month")
    )
