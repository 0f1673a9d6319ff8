from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabledger.feeds import GREEN, YELLOW
from cabledger.sources.archive import RawArchive
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.rows import make_feed_df, month, make_trip

DECEMBER = month("2020-12")
JANUARY = month("2021-01")
TRIPS = [
    make_trip("2020-12-31 23:00:00", ehail_fee=1.95),
    make_trip("2020-12-31 23:00:00", file_month=JANUARY),
    *[make_trip(None)] * 2,
]


@pytest.fixture
def archive(spark, folder):
    archive = RawArchive(spark, folder)
    archive.store(GREEN, make_feed_df(spark, GREEN, TRIPS))
    return archive


def test_stores_rows_unchanged_as_gzip_parquet_partitioned_by_file_month(
    spark, archive
):
    assert to_multiset(archive.read(GREEN)) == to_multiset(
        make_feed_df(spark, GREEN, TRIPS)
    )
    assert archive.row_counts(GREEN) == {DECEMBER: 1, JANUARY: 3}
    assert archive.read(YELLOW).collect() == []

    [path] = get_file_mtimes(archive.month_folder(GREEN, DECEMBER))
    metadata = pq.read_metadata(path)
    assert metadata.schema.names == list(GREEN.columns)
    assert metadata.row_group(0).column(0).compression == "GZIP"


def test_rewriting_month_overwrites_only_its_partition(spark, archive):
    december_mtimes = get_file_mtimes(archive.month_folder(GREEN, DECEMBER))
    archive.store(GREEN, make_feed_df(spark, GREEN, [make_trip()]))

    assert archive.row_counts(GREEN) == {DECEMBER: 1, JANUARY: 1}
    assert get_file_mtimes(archive.month_folder(GREEN, DECEMBER)) == december_mtimes


def test_month_replaced_with_empty_input_is_complete_and_empty(spark, archive):
    archive.replace_months(
        GREEN, make_feed_df(spark, GREEN, []), [JANUARY, month("2021-02")]
    )

    assert archive.complete_months(GREEN) == [DECEMBER, JANUARY, month("2021-02")]
    assert archive.row_counts(GREEN) == {DECEMBER: 1}


def test_failed_write_preserves_existing_partition(spark, archive):
    failing_df = make_feed_df(spark, GREEN, [make_trip()]).repartition(2)
    failing_df = failing_df.withColumn("vendorid", F.raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        archive.replace_months(GREEN, failing_df, [JANUARY])
    assert archive.row_counts(GREEN) == {DECEMBER: 1, JANUARY: 3}


def test_skips_partition_without_success_marker(archive):
    Path(archive.month_folder(GREEN, JANUARY), "_SUCCESS").unlink()
    assert archive.row_counts(GREEN) == {DECEMBER: 1}


def test_reads_only_requested_month_partitions(archive):
    input_files = archive.trips([JANUARY, month("2021-05")]).inputFiles()
    assert input_files
    assert all(f"file_month={JANUARY}" in path for path in input_files)
    assert archive.trips([]).collect() == []
