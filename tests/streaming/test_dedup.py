"""Tests for the cost and correctness of streaming trip deduplication. All trips are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cabledger.streaming import dedup
from cabledger.streaming.job import UpdateModeTable
from tests.streaming.test_streams import FEBRUARY, StreamJobHarness
from tests.support.compare import to_multiset
from tests.support.events import recorded_work
from tests.support.rows import make_trip, make_trips_df


@pytest.fixture
def feeder(spark, folder):
    return StreamJobHarness(spark, folder, dedup.first_copies)


def test_batch_is_scanned_once_for_fingerprints_and_once_for_trips(feeder, tmp_path):
    trips = [make_trip(datetime(2021, 1, 1) + timedelta(minutes=i)) for i in range(500)]
    first_batch = trips[:10]
    feeder.deliver(*first_batch)
    with recorded_work(feeder.spark, tmp_path) as metrics:
        deduped_df = feeder.deliver(*trips)

    assert to_multiset(deduped_df) == to_multiset(make_trips_df(feeder.spark, trips))
    assert metrics.rows_read() <= 2 * len(trips) + len(first_batch)


def test_duplicates_do_not_cause_shuffle_skew(feeder, tmp_path):
    with recorded_work(feeder.spark, tmp_path) as metrics:
        feeder.deliver(*[make_trip()] * 1000)
        deduped_df = feeder.deliver(*[make_trip(file_month=FEBRUARY)] * 1000)

    assert to_multiset(deduped_df) == to_multiset(
        make_trips_df(feeder.spark, [make_trip()])
    )
    assert metrics.most_shuffled_rows() <= 20


def test_dedup_handles_nulls_empty_batches_and_out_of_order_months(feeder):
    unique_trips = [
        make_trip(vendorid=None, ratecodeid=1),
        make_trip(vendorid=1, ratecodeid=None),
        make_trip(store_and_fwd_flag=None),
        make_trip(store_and_fwd_flag=""),
        make_trip(dropoff_datetime=None, pulocationid=None),
    ]
    feeder.deliver(make_trip(None))
    feeder.deliver(*unique_trips[::2] * 2)
    feeder.deliver()
    feeder.deliver(make_trip("2021-06-01"))
    deduped_df = feeder.deliver(*unique_trips * 2)
    assert to_multiset(deduped_df) == to_multiset(
        make_trips_df(feeder.spark, [*unique_trips, make_trip("2021-06-01")])
    )


def test_recovers_without_data_loss_from_failure_before_sink_write(feeder, monkeypatch):
    def failing_store(*_):
        raise OSError("made-up failure")

    trips = [make_trip(), make_trip(vendorid=1)]
    feeder.deliver(make_trip())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(UpdateModeTable, "_store", failing_store)
        feeder.deliver(*trips)
    assert to_multiset(feeder.catch_up()) == to_multiset(
        make_trips_df(feeder.spark, trips)
    )
