"""The input folder from which streaming jobs read unified trips.

Producers must deliver in file-month order; within a month, trips can be ordered and batched freely.
Columns missing from a delivery are read as null. A producer closes the inbox when it is done, which
lets jobs flush the results they were buffering for late trips.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cabledger.feeds import TRIP_COLUMNS, to_ddl
from cabledger.functions.literals import look_up
from cabledger.operators import layout
from cabledger.operators.calendar import collect_file_months
from cabledger.session import temporary_settings
from cabledger.storage import Storage, staging_folder

# True on the end-of-feed marker row, whose other columns are null; null on trip rows.
END_OF_FEED = "end_of_feed"
# With a single file writer, Spark first sorts all of a task's trips by delivery. With concurrent
# writers, it only sorts the remaining rows once a task reaches this many deliveries.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def drop_end_marker(stream: DataFrame) -> DataFrame:
    """Remove the end-of-feed marker row and column from an inbox stream."""
    return stream.filter(F.isnull(END_OF_FEED)).drop(END_OF_FEED)


class TripInbox:
    """A single-producer inbox. Each delivery is a Parquet folder published by a rename."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._deliveries = f"{root}/deliveries"
        self._storage = Storage(spark)
        self._storage.make_folder(self._deliveries)

    def stream(self, **options: str) -> DataFrame:
        """Read all deliveries as a stream. ``options`` are passed to Spark's file source."""
        schema = to_ddl({**TRIP_COLUMNS, END_OF_FEED: "boolean"})
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup="true", **options
        )
        return reader.parquet(self._deliveries)

    def deliver(self, trips_df: DataFrame) -> None:
        """Publish trips to the inbox as one delivery."""
        with self._staging() as folder:
            _create_small_file_writer(trips_df).parquet(folder)
            self._publish(folder)

    def close(self) -> None:
        """Publish the end-of-feed marker to signal that no more trips will arrive."""
        self.deliver(
            self.spark.range(1, numPartitions=1).select(F.lit(True).alias(END_OF_FEED))
        )

    def replay(self, trips_df: DataFrame, max_deliveries: int) -> Iterator[None]:
        """Replay trips in up to ``max_deliveries`` batches of consecutive months, then close.

        The trips are read once and written directly to their delivery files. The iterator yields
        whenever jobs have new data to process; the last delivery and the end-of-feed marker are
        both published before the final yield.
        """
        months = collect_file_months(trips_df)
        delivery_by_month = {
            month: index * max_deliveries // len(months)
            for index, month in enumerate(months)
        }
        with self._staging() as folder:
            deliveries_df = trips_df.withColumn(
                "delivery", look_up(delivery_by_month, "file_month").cast("int")
            )
            with temporary_settings(trips_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
                _create_small_file_writer(deliveries_df).partitionBy(
                    "delivery"
                ).parquet(folder)
            for index, delivery_id in enumerate(
                sorted(set(delivery_by_month.values()))
            ):
                if index:
                    yield
                self._publish(f"{folder}/delivery={delivery_id}")
        self.close()
        yield

    @contextmanager
    def _staging(self) -> Iterator[str]:
        with staging_folder(self.spark, self.root) as staging:
            yield f"{staging}/trips"

    def _publish(self, folder: str) -> None:
        delivery_id = self._storage.count(f"{self._deliveries}/*")
        self._storage.move(folder, f"{self._deliveries}/{delivery_id:09d}")


def _create_small_file_writer(trips_df: DataFrame) -> DataFrameWriter:
    """Cap rows per file, since a row group is not splittable and can hold millions of trips."""
    return trips_df.write.option("maxRecordsPerFile", layout.ROWS_PER_GROUPING_TASK)
