"""Per-task row counts when stored trips are replayed through a streaming job."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cabledger.definitions import load_sql_definition
from cabledger.operators import layout
from cabledger.streaming import queries
from cabledger.streaming.inbox import TripInbox
from tests.support.compare import assert_matches_sql
from tests.support.events import recorded_work
from tests.support.rows import make_trip, make_trips_df, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a skewed dataset: a large month with a few reversals and a month with one trip."""
    january_trips = [
        make_trip(datetime(2021, 1, 1) + timedelta(minutes=i)) for i in range(1200)
    ]
    reversals = [trip | {"total_amount": -13.3} for trip in january_trips[::200]]
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        [*january_trips, *reversals, make_trip("2021-02-01")],
    )


def collect_query_metrics(query, spark, data_dir, scratch_dir):
    with recorded_work(spark, scratch_dir) as metrics:
        result_df = query(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, load_sql_definition(query)) > 0
    return metrics


@pytest.mark.parametrize(
    "query", [queries.stream_reversal_match, queries.stream_trip_dedup]
)
def test_large_batch_is_grouped_across_multiple_tasks(
    spark, data_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(layout, "ROWS_PER_GROUPING_TASK", 100, raising=False)
    assert (
        collect_query_metrics(query, spark, data_dir, tmp_path).most_shuffled_rows()
        <= 150
    )


def test_large_batch_is_split_into_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_GROUPING_TASK", 100, raising=False)
    inbox = TripInbox(spark, str(tmp_path))
    trips_df = make_trips_df(spark, [make_trip()] * 250).coalesce(1)
    inbox.deliver(trips_df)
    list(inbox.replay(trips_df, 1))
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("deliveries/*/*.parquet")
    ]
    assert sorted(row_counts) == [1, 50, 50, 100, 100, 100, 100]
