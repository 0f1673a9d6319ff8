from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from cabledger.analytics import fleet
from cabledger.operators import layout
from cabledger.sources.tables import SourceTables
from tests.support.compare import query_duckdb, to_multiset
from tests.support.events import recorded_work
from tests.support.rows import make_trip, make_trips_df


def count_min_chains(rides: list[tuple]) -> int:
    """Return the minimum path cover size: the ride count minus the maximum matching size.

    Rides are matched to their successors using augmenting paths over all compatible pairs.
    """
    successors = [
        [
            i
            for i, (pickup, _, origin, _) in enumerate(rides)
            if origin == destination
            and timedelta(0) <= pickup - dropoff <= timedelta(minutes=30)
        ]
        for _, dropoff, _, destination in rides
    ]
    predecessors = {}

    def try_augment(ride: int, visited: set) -> bool:
        for successor in successors[ride]:
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessors or try_augment(
                    predecessors[successor], visited
                ):
                    predecessors[successor] = ride
                    return True
        return False

    return len(rides) - sum(try_augment(ride, set()) for ride in range(len(rides)))


@pytest.mark.parametrize("data", ["odd", "medium"])
def test_minimum_fleet_agrees_with_maximum_matching_reference(spark, data_dirs, data):
    rides_by_day = defaultdict(list)
    for service, *ride in query_duckdb(
        data_dirs[data],
        """SELECT DISTINCT service_type, pickup_datetime, dropoff_datetime,
                           pulocationid, dolocationid
           FROM trips
           WHERE dropoff_datetime > pickup_datetime
             AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL""",
    ):
        rides_by_day[service, ride[0].date()].append(ride)
    expected = {
        (*key, len(rides), count_min_chains(rides))
        for key, rides in rides_by_day.items()
    }

    assert any(num_chains < num_rides for *_, num_rides, num_chains in expected)
    assert (
        set(
            to_multiset(
                fleet.minimum_fleet(SourceTables(spark, data_dirs[data]).trips())
            )
        )
        == expected
    )


def test_peak_concurrency_counts_overnight_trip_on_both_days_with_exclusive_end(spark):
    trips = [
        make_trip("2021-01-01 23:50:00", 1200),
        make_trip("2021-01-01 23:55:00", 300),
        make_trip("2021-01-02 00:10:00", 60),
    ]
    assert set(
        to_multiset(
            fleet.compute_peak_concurrency(make_trips_df(spark, trips)).drop(
                "service_type"
            )
        )
    ) == {
        (date(2021, 1, 1), 2, datetime(2021, 1, 1, 23, 55)),
        (date(2021, 1, 2), 1, datetime(2021, 1, 2)),
    }


def test_waits_match_dropoff_to_next_day_pickup(spark):
    trips = [
        make_trip("2021-01-01 23:00:00", 1800, dolocationid=5),
        make_trip("2021-01-01 23:30:00", pulocationid=5, dolocationid=None),
        make_trip("2021-01-02 00:30:00", pulocationid=5, dolocationid=None),
    ]
    assert fleet.waits_after_dropoff(make_trips_df(spark, trips)).collect() == [
        (5, 23, 1, 1, 3600)
    ]


def test_pooling_matches_across_months_and_feeds_but_ignores_duplicates(spark):
    trips = [
        *[make_trip("2021-01-31 23:58:00")] * 3,
        make_trip("2021-02-01 00:03:00", service_type="green"),
        make_trip("2021-02-01 00:08:01"),
    ]
    assert set(
        to_multiset(
            fleet.pooling_potential(make_trips_df(spark, trips)).drop("pulocationid")
        )
    ) == {
        (datetime(2021, 1, 1), 1, 1, 1),
        (datetime(2021, 2, 1), 2, 1, 1),
    }


@pytest.mark.parametrize("summary", [fleet.minimum_fleet, fleet.pooling_potential])
def test_task_size_stays_bounded_as_ride_count_grows(
    spark, tmp_path, monkeypatch, summary
):
    monkeypatch.setattr(layout, "ROWS_PER_GROUPING_TASK", 100, raising=False)
    rides = [
        make_trip(datetime(2021, 1, 1) + timedelta(minutes=20 * i), pulocationid=i % 5)
        for i in range(2000)
    ]
    trips = make_trips_df(spark, rides)
    original_settings = spark.conf.getAll
    with recorded_work(spark, tmp_path) as metrics:
        assert sum(row.rides for row in summary(trips).collect()) == len(rides)
    # Each ride is shuffled as a departure and an arrival, and hash partitioning is uneven.
    assert metrics.most_shuffled_rows() <= 500
    assert spark.conf.getAll == original_settings


def make_steady_rides(count: int) -> list[dict]:
    """Generate one ride per minute, cycling through five pickup zones."""
    return [
        make_trip(datetime(2021, 1, 1) + timedelta(minutes=i), 90, pulocationid=i % 5)
        for i in range(count)
    ]


def test_minimum_fleet_shuffles_each_ride_pickup_and_dropoff_once(spark, tmp_path):
    trips = make_trips_df(spark, make_steady_rides(2000))
    with recorded_work(spark, tmp_path) as metrics:
        assert sum(row.rides for row in fleet.minimum_fleet(trips).collect()) == 2000
    assert metrics.rows_shuffled() <= 3 * 2000 + 100


@pytest.mark.parametrize("crowded_above", [0, 5, 1000])
def test_minimum_fleet_chains_same_second_rides_and_excludes_invalid_rides(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(fleet, "CROWDED_ABOVE", crowded_above, raising=False)
    trips = [
        *(make_trip(pulocationid=zone) for zone in (1, 1, 3)),
        *(
            make_trip("2021-01-15 12:10:00", pulocationid=2, dolocationid=zone)
            for zone in (4, 5, 6)
        ),
        make_trip("2021-01-15 12:10:00", pulocationid=7, dolocationid=4),
        *(
            make_trip("2021-01-15 12:50:00", pulocationid=4, dolocationid=zone)
            for zone in (8, 9)
        ),
        *(
            make_trip(**{column: None})
            for column in ("pulocationid", "dolocationid", "dropoff_datetime")
        ),
        make_trip(None),
        make_trip(seconds=0),
    ]
    fleet_df = fleet.minimum_fleet(make_trips_df(spark, trips))
    assert fleet_df.collect() == [("yellow", date(2021, 1, 15), 8, 4)]


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("summary", [fleet.minimum_fleet, fleet.waits_after_dropoff])
def test_results_are_independent_of_skew_threshold(
    spark, data_dirs, monkeypatch, summary, data
):
    trips = SourceTables(spark, data_dirs[data]).trips()
    expected = to_multiset(summary(trips))
    assert bool(expected) == (data == "odd")
    for skew_threshold in (0, 20):
        monkeypatch.setattr(fleet, "CROWDED_ABOVE", skew_threshold, raising=False)
        assert to_multiset(summary(trips)) == expected


@pytest.mark.parametrize("summary", [fleet.minimum_fleet, fleet.waits_after_dropoff])
def test_skewed_keys_are_preaggregated_before_shuffle(
    spark, tmp_path, monkeypatch, summary
):
    monkeypatch.setattr(fleet, "CROWDED_ABOVE", 200, raising=False)
    monkeypatch.setattr(layout, "ROWS_PER_GROUPING_TASK", 100)
    departures = [
        make_trip(dolocationid=10 + i % 100, seconds=1 + i) for i in range(1000)
    ]
    arrivals = [
        make_trip(
            datetime(2021, 2, 1, 12) - timedelta(seconds=i),
            i,
            pulocationid=10 + i % 100,
        )
        for i in range(1, 1000)
    ]
    trips = make_trips_df(
        spark, [*departures, *arrivals, *[make_trip("2021-03-01")] * 1000]
    )
    with recorded_work(spark, tmp_path) as metrics:
        assert summary(trips).collect()
    assert metrics.most_shuffled_rows() <= 600


def test_waits_shuffle_each_pickup_and_dropoff_once_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_GROUPING_TASK", 200)
    days = [datetime(2021, 1, 1, 12) + timedelta(days=i) for i in range(200)]
    rides = [
        make_trip(day + timedelta(minutes=i), 90) for day in days for i in range(10)
    ]
    trips = make_trips_df(spark, rides)
    with recorded_work(spark, tmp_path) as metrics:
        assert fleet.waits_after_dropoff(trips).collect() == [
            (2, 12, len(rides), 0, None)
        ]
    # Besides pickups and dropoffs, allow for daily counts for both zones and a few totals.
    assert metrics.rows_shuffled() <= 2 * len(rides) + 2 * len(days) + 100
    assert metrics.most_shuffled_rows() <= 500


@pytest.mark.parametrize("crowded_above", [0, 5, 1000])
def test_waits_are_equal_for_duplicates_and_ignore_same_second_pickups(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(fleet, "CROWDED_ABOVE", crowded_above, raising=False)
    same_second_pickup = make_trip(
        "2021-01-15 12:10:00", pulocationid=2, dolocationid=None
    )
    trips = [
        *[same_second_pickup, make_trip(), same_second_pickup] * 2,
        make_trip(pickup_datetime=None, pulocationid=None),
        make_trip("2021-01-15 12:10:07", pulocationid=2, dropoff_datetime=None),
        make_trip(seconds=-60, pulocationid=3, dolocationid=3),
        make_trip(dolocationid=999),
        make_trip(None),
    ]
    assert to_multiset(fleet.waits_after_dropoff(make_trips_df(spark, trips))) == {
        (2, 12, 3, 3, 7): 1,
        (3, 11, 1, 1, 60): 1,
        (999, 12, 1, 0, None): 1,
    }
