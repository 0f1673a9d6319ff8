"""Partitioning of rows across tasks, and hence output files, before aggregations and writes."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.functions.literals import look_up

ROWS_PER_SLICE = 100_000
# A month is split across write tasks in chunks of about this many rows.
ROWS_PER_CHUNK = 20_000
MAX_ROWS_PER_TASK = 5_000_000
# When grouping keys are nearly unique, a task holds all of its rows in memory.
ROWS_PER_GROUPING_TASK = 300_000


@dataclass(frozen=True)
class MonthLayout:
    """The distribution of a DataFrame's file months across its input tasks.

    ``sizes`` holds each month's row count, oldest month first. ``pieces`` counts the distinct
    (task, month) pairs, each of which becomes a file if written without repartitioning.
    """

    sizes: dict[date, int]
    tasks: int
    pieces: int

    @classmethod
    def of(cls, rows: DataFrame) -> "MonthLayout":
        """Measure the layout in one pass over the ``file_month`` column."""
        stats_df = (
            rows.groupBy("file_month", F.spark_partition_id().alias("task"))
            .count()
            .rollup("file_month")
            .agg(F.sum("count"), F.count_distinct("task"), F.count("*"))
        )
        month_stats = {month: counts for month, *counts in stats_df.collect()}
        _, tasks, pieces = month_stats.pop(None, (0, 0, 0))
        return cls(
            {month: month_stats[month][0] for month in sorted(month_stats)},
            tasks,
            pieces,
        )

    @property
    def months(self) -> list[date]:
        """The months that have rows, oldest first."""
        return list(self.sizes)

    def suits_writing(self, cores: int) -> bool:
        """Return whether the tasks keep ``cores`` busy and mostly hold one or two months each."""
        return self.tasks >= cores and self.pieces <= 2 * self.tasks + len(self.sizes)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition the measured ``rows`` so a write by month has balanced tasks and few files.

        The input is returned unchanged if its layout is already suitable. Otherwise it is split
        into equal-sized ranges in month order, so a large month spans many tasks and small months
        share one. A row's offset within its month comes from a hash of its values and input
        partition id, which also spreads duplicates and is deterministic across task retries.
        """
        chunk_counts = {
            month: ceil(size / ROWS_PER_CHUNK) for month, size in self.sizes.items()
        }
        cores = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            sum(chunk_counts.values()),
        )
        if self.suits_writing(cores):
            return rows
        *month_offsets, total_rows = accumulate(self.sizes.values(), initial=0)
        tasks = max(cores, ceil(total_rows / MAX_ROWS_PER_TASK))
        month_offset, size, chunk_count = (
            look_up(by_month, "file_month")
            for by_month in (
                dict(zip(self.sizes, month_offsets)),
                self.sizes,
                chunk_counts,
            )
        )
        chunk_id = F.pmod(F.xxhash64(F.spark_partition_id(), "*"), chunk_count)
        row_offset = month_offset + (chunk_id + 0.5) / chunk_count * size
        return (
            rows.withColumn("_task", (row_offset / total_rows * tasks).cast("int"))
            .repartitionById(tasks, "_task")
            .drop("_task")
        )


def cluster_by_month(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` for a write by month if needed; see :meth:`MonthLayout.arrange`."""
    return MonthLayout.of(rows).arrange(rows)


def estimate_aggregation_tasks(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to use all cores and aggregate ``rows`` rows in bounded memory."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_GROUPING_TASK)
    )


def get_parallelism_settings(tasks: int) -> dict[str, str]:
    """Return the Spark SQL settings that split every scan and shuffle into ``tasks`` partitions."""
    return {
        "spark.sql.files.minPartitionNum": str(tasks),
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column. Counts must be positive.

    Large counts are first split into slices so that multiple tasks can explode them in parallel.
    """
    repeat_count = F.col(count_column)
    slices = rows.withColumn(
        "_done",
        F.explode(F.sequence(F.lit(0), repeat_count - 1, F.lit(ROWS_PER_SLICE))),
    )
    slice_size = F.least(repeat_count - F.col("_done"), F.lit(ROWS_PER_SLICE))
    return (
        slices.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), slice_size)))
        .drop(count_column, "_done", "_copy")
    )
