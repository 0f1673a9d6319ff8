"""Tests for landing and reading CSV files. Malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from cabledger.feeds import GREEN, LOOKUP_COLUMNS, YELLOW
from cabledger.session import temporary_settings
from cabledger.sources.landing import LandingFolder, get_monthly_file_path
from cabledger.sources.trip_csv import read_trip_csv
from cabledger.sources.zone_csv import read_text_csv, write_lookup_csv
from cabledger.streaming.job import catch_up
from cabledger.streaming.layers import RawTable
from tests.support.compare import to_multiset, get_physical_plan
from tests.support.landing import write_file
from tests.support.rows import (
    LINE_COLUMNS,
    ZONES,
    format_csv_header,
    format_csv_line,
    make_feed_df,
    make_df,
    make_lookup_df,
    month,
    make_line_rows,
    make_trip,
)

JANUARY = month("2021-01")


@pytest.mark.parametrize("feed", [YELLOW, GREEN], ids=lambda feed: feed.name)
@pytest.mark.parametrize(("suffix", "newline"), [(".csv", "\n"), (".csv.gz", "\r\n")])
def test_trips_round_trip_through_csv_with_file_month_from_filename(
    spark, tmp_path, feed, suffix, newline
):
    trips = [
        make_trip("2020-06-30 23:59:59", file_month=JANUARY),
        make_trip(None, store_and_fwd_flag=" y "),
    ]
    lines = [
        format_csv_header(feed),
        *(format_csv_line(feed, row) for row in trips * 2),
    ]
    path = write_file(
        tmp_path / f"{feed.name}_tripdata_2021-01{suffix}", lines, newline
    )

    trips_df = read_trip_csv(spark, feed, [path])
    expected_df = make_feed_df(spark, feed, trips * 2)
    assert trips_df.dtypes == expected_df.dtypes
    assert to_multiset(trips_df) == to_multiset(expected_df)


@pytest.mark.parametrize("suffix", [".csv", ".csv.gz"])
def test_malformed_field_does_not_affect_other_fields_or_drop_row(
    spark, tmp_path, suffix
):
    header = format_csv_header(YELLOW)
    valid_line = format_csv_line(YELLOW, make_trip())
    lines = [
        header,
        format_csv_line(
            YELLOW, make_trip(passenger_count="1.0", store_and_fwd_flag='"Y')
        ),
        "",
        f"{valid_line},surplus",
        "1,not a time",
        header,
        " ",
        "5" + "," * 200_000,
        format_csv_line(YELLOW, make_trip(store_and_fwd_flag="\0N\0")),
    ]
    path = write_file(tmp_path / f"yellow_tripdata_2021-01{suffix}", lines)

    trips_df = read_trip_csv(spark, YELLOW, [path])
    assert to_multiset(
        trips_df.select(
            "vendorid", "passenger_count", "store_and_fwd_flag", "tip_amount"
        )
    ) == {
        (2, None, '"Y', 2.0): 1,
        (2, 1, "N", 2.0): 1,
        (1, None, None, None): 1,
        (None, None, "store_and_fwd_flag", None): 1,
        (None, None, None, None): 1,
        (5, None, None, None): 1,
        (2, 1, "\0N\0", 2.0): 1,
    }


@pytest.mark.parametrize("bytes_per_task", [2**20, 100])
@pytest.mark.parametrize("is_streamed", [False, True])
def test_parsing_is_consistent_across_file_formats_and_read_modes(
    spark, tmp_path, bytes_per_task, is_streamed
):
    header = format_csv_header(YELLOW)
    nonchar_line = format_csv_line(YELLOW, make_trip(store_and_fwd_flag="\uffff"))
    lines = [" ", "\t", "", header, nonchar_line] * 3
    first_line_by_file = {
        "01.csv": header,
        "02.csv.gz": header,
        "03.csv": nonchar_line,
        "04.csv.gz": "",
    }
    paths = [
        write_file(
            tmp_path / f"raw/yellow/2021/yellow_tripdata_2021-{name}",
            [first_line, *lines],
        )
        for name, first_line in first_line_by_file.items()
    ]
    if is_streamed:
        table = RawTable(
            LandingFolder(spark, str(tmp_path)),
            YELLOW,
            f"{tmp_path}/out",
            bytes_per_task,
        )
        catch_up([table])
        trips_df = table.read()
    else:
        with temporary_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
            trips_df = read_trip_csv(spark, YELLOW, paths, bytes_per_task)
        assert trips_df.sparkSession is spark

    expected_per_file = {
        (None, None): 6,
        ("store_and_fwd_flag", None): 3,
        ("\uffff", 13.3): 3,
    }
    assert to_multiset(
        trips_df.selectExpr("month(file_month)", "store_and_fwd_flag", "total_amount")
    ) == {
        (month_num, *row): count
        for month_num in (1, 2, 3, 4)
        for row, count in expected_per_file.items()
    }


def test_empty_path_list_returns_no_rows(spark):
    assert read_trip_csv(spark, GREEN, []).collect() == []


def test_large_gzip_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    lines = [
        format_csv_header(YELLOW),
        *(format_csv_line(YELLOW, make_trip(vendorid=n)) for n in range(2000)),
    ]
    path = write_file(tmp_path / "yellow_tripdata_2021-01.csv.gz", lines)

    trips_df = read_trip_csv(spark, YELLOW, [path], bytes_per_task=500)
    rows = trips_df.select("vendorid", F.spark_partition_id()).collect()
    assert sorted(vendor_id for vendor_id, _ in rows) == list(range(2000))
    assert len({partition_id for _, partition_id in rows}) > 3


def test_large_gzip_file_is_streamed_across_multiple_partitions(spark, tmp_path):
    lines = [
        format_csv_header(YELLOW),
        *(format_csv_line(YELLOW, make_trip(vendorid=n)) for n in range(2000)),
    ]
    write_file(tmp_path / get_monthly_file_path(YELLOW, JANUARY), lines)

    table = RawTable(
        LandingFolder(spark, str(tmp_path)),
        YELLOW,
        f"{tmp_path}/out",
        bytes_per_task=500,
    )
    catch_up([table])
    assert sorted(row.vendorid for row in table.read().collect()) == list(range(2000))
    assert len(table.read().inputFiles()) > 3


def test_large_uncompressed_file_is_split_and_read_with_small_gzip_without_shuffle(
    spark, tmp_path
):
    lines = [
        format_csv_header(YELLOW),
        *(format_csv_line(YELLOW, make_trip(vendorid=n)) for n in range(200)),
    ]
    large_path = write_file(tmp_path / "yellow_tripdata_2021-01.csv", lines)
    small_path = write_file(tmp_path / "yellow_tripdata_2021-02.csv.gz", lines[:2])

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        trips_df = read_trip_csv(
            spark, YELLOW, [large_path, small_path], bytes_per_task=4000
        )
        rows = trips_df.select("vendorid", F.spark_partition_id()).collect()
    assert sorted(vendor_id for vendor_id, _ in rows) == [0, *range(200)]
    assert len({partition_id for _, partition_id in rows}) > 3
    assert "Exchange" not in get_physical_plan(trips_df)


def test_landed_file_preserves_line_order(spark, tmp_path):
    path = get_monthly_file_path(GREEN, JANUARY)
    lines = ["header", "b", "", " a", "b"]
    shuffled_df = make_df(
        spark, LINE_COLUMNS, reversed(make_line_rows({path: lines}))
    ).repartition(3)

    assert LandingFolder(spark, str(tmp_path)).receive(shuffled_df) == [path]
    assert (
        gzip.decompress((tmp_path / path).read_bytes()).decode().splitlines() == lines
    )


def test_landing_skips_existing_file(spark, tmp_path):
    path = get_monthly_file_path(GREEN, JANUARY)
    write_file(tmp_path / path, ["earlier"])
    lines_df = make_df(spark, LINE_COLUMNS, make_line_rows({path: ["later"]}))

    assert LandingFolder(spark, str(tmp_path)).receive(lines_df) == []
    assert gzip.decompress((tmp_path / path).read_bytes()) == b"earlier\n"


def test_large_files_are_split_into_parts_and_read_as_one_file(spark, folder):
    lines = [
        format_csv_header(YELLOW),
        *(format_csv_line(YELLOW, make_trip(vendorid=n)) for n in range(100)),
    ]
    months = [JANUARY, month("2021-02")]
    files = {get_monthly_file_path(YELLOW, file_month): lines for file_month in months}
    landing = LandingFolder(spark, folder)
    landing.receive(
        make_df(spark, LINE_COLUMNS, make_line_rows(files)), lines_per_part=30
    )

    trips_df = read_trip_csv(spark, YELLOW, list(landing.files(YELLOW).values()))
    assert len(trips_df.inputFiles()) == 8
    assert to_multiset(trips_df.select("file_month", "vendorid")) == {
        (file_month, n): 1 for file_month in months for n in range(100)
    }


def test_prefers_gzip_over_uncompressed_file_for_same_month(spark, tmp_path):
    gzip_path = tmp_path / get_monthly_file_path(YELLOW, JANUARY)
    for path in (
        gzip_path,
        gzip_path.with_suffix(""),
        gzip_path.with_suffix(".gz.partial"),
    ):
        write_file(path, ["header"])
    assert LandingFolder(spark, str(tmp_path)).files(YELLOW) == {
        JANUARY: f"file:{gzip_path}"
    }


def test_lookup_text_round_trips_through_csv(spark, folder):
    edge_cases = [
        ("8", " lead", "back\\slash", "#1"),
        ("9", "two\nlines", "x" * 10_000, '"'),
    ]
    write_lookup_csv(
        make_lookup_df(spark, [*ZONES, *edge_cases, ("10", "", "", "")]), folder
    )

    lookup_df = read_text_csv(spark, folder)
    assert lookup_df.dtypes == list(LOOKUP_COLUMNS.items())
    assert to_multiset(lookup_df) == dict.fromkeys(
        [*ZONES, *edge_cases, ("10", None, None, None)], 1
    )
