"""Test analytics queries against hand-calculated results. All trips are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.support.rows import month, make_trip
from tests.support.worked_examples import Example, run_examples


def make_revenue_trips(*rows: tuple[str, int, float]) -> list[dict]:
    return [
        make_trip(day, pulocationid=zone, total_amount=total)
        for day, zone, total in rows
    ]


EXAMPLES = {
    "dashboard_revenue_cube": Example(
        trips=[
            make_trip(),
            make_trip(pulocationid=2, trip_distance=3.5),
            make_trip(None, pulocationid=6),
        ]
        + [make_trip(dolocationid=99)],
        columns="total_level, pickup_borough, trips, pickup_zones, total_amount, avg_trip_distance",
        where="total_level IN (3, 7)",
        expected=[(3, "North", 2, 2, 26.6, 3), (3, None, 1, 1, 13.3, 2.5)]
        + [(7, None, 3, 3, 39.9, 2.833333)],
    ),
    "top_zones_by_month": Example(
        trips=[
            make_trip(pulocationid=zone, total_amount=total)
            for zone, total in ((1, 20), (2, 15), (3, 5), (4, 60), (6, 9))
        ],
        columns="zone_rank, revenue_zone, total_amount, share",
        expected=[
            (1, "Old Town ", 60, 0.6),
            (2, "Harbour", 20, 0.2),
            (3, "Old Town", 20, 0.2),
        ],
    ),
    "zone_revenue_growth": Example(
        trips=make_revenue_trips(
            ("2020-02-01", 1, 10), ("2021-01-01", 1, 20), ("2021-02-01", 1, 30)
        ),
        columns="date(revenue_month), total_amount, month_ratio, year_ratio, year_to_date",
        expected=[
            (month("2020-02"), 10, None, None, 10),
            (month("2021-01"), 20, None, None, 20),
            (month("2021-02"), 30, 1.5, 3, 50),
        ],
    ),
    # Volume: one extra trip at the previous mean of 20. Mix: a shift to the higher-priced zone.
    # Price: an increase of 2 in the lower-priced zone.
    "revenue_change_bridge": Example(
        trips=make_revenue_trips(
            ("2021-01-01", 1, 10), ("2021-01-01", 5, 30), ("2021-02-01", 1, 12)
        )
        + make_revenue_trips(("2021-02-01", 5, 30)) * 2,
        columns="previous_total, volume_effect, mix_effect, price_effect, total_amount",
        expected=[(40, 20, 10, 2, 72)],
    ),
    "daily_revenue_trend": Example(
        trips=make_revenue_trips(("2021-01-02", 1, 14), ("2021-01-08", 1, 7)),
        columns="day(trip_date), trips, total_amount, avg_7_days, running_total",
        where="service_type = 'yellow' AND day(trip_date) IN (1, 2, 8, 9, 31)",
        expected=[
            (1, 0, 0, 0, 0),
            (2, 1, 14, 7, 14),
            (8, 1, 7, 3, 21),
            (9, 0, 0, 1, 21),
        ]
        + [(31, 0, 0, 0, 21)],
    ),
    "payment_tip_mix": Example(
        trips=[make_trip(), make_trip(tip_amount=0.0), make_trip(fare_amount=0.0)]
        + [make_trip(payment_type=None, tip_amount=None)],
        columns="payment_type, trips, trip_share, total_amount, tipped_trips, tip_rate",
        expected=[(1, 3, 0.75, 39.9, 2, 0.1), (None, 1, 0.25, 13.3, 0, None)],
    ),
    "distance_band_fares": Example(
        trips=[
            make_trip(trip_distance=miles, fare_amount=fare)
            for miles, fare in ((0.5, 4), (2, 8), (4, 13), (0, 5), (3, -9))
        ],
        columns="band_from, trips, median_fare, fare_per_mile",
        expected=[(0, 1, 4, 8), (2, 2, 10.5, 3.5)],
    ),
    "hour_of_week_demand": Example(
        trips=[
            make_trip(),
            make_trip(seconds=1200),
            make_trip(seconds=59),
            make_trip(None),
        ]
        + [make_trip("2021-01-17 23:59", passenger_count=None, trip_distance=0.0)],
        columns="pickup_borough, pickup_weekday, pickup_hour, trips, passengers, avg_mph",
        expected=[("North", 5, 12, 3, 3, 10), ("North", 7, 23, 1, 0, None)],
    ),
    "service_share_by_zone": Example(
        trips=[make_trip(dolocationid=None)] * 3
        + [make_trip(service_type="green", total_amount=None)],
        columns="* EXCEPT (borough, zone)",
        where="locationid IN ('1', 'tbd')",
        expected=[("1", 3, 1, 39.9, 0, 0.25), ("tbd", 0, 0, 0, 0, None)],
    ),
    "zone_net_flow": Example(
        trips=[make_trip(), make_trip("2021-01-15 23:55", dolocationid=1)],
        columns="locationid, hour(hour_start), arrivals, departures, net_flow, day_balance",
        expected=[(1, 12, 0, 1, -1, -1), (1, 23, 0, 1, -1, -2), (1, 0, 1, 0, 1, 1)]
        + [(2, 12, 1, 0, 1, 1)],
    ),
    "zone_demand_spikes": Example(
        trips=[make_trip("2021-01-01")] * 8
        + [make_trip("2021-02-19", pulocationid=2)] * 16
        + [
            make_trip("2021-02-26", pulocationid=zone)
            for zone in [1] * 5 + [2] * 6 + [3] * 4
        ],
        columns="*",
        expected=[(1, date(2021, 2, 26), 5, 1)],
    ),
    "airport_traffic": Example(
        trips=[make_trip(pulocationid=5, dolocationid=7), make_trip()]
        + [make_trip(dolocationid=5, fare_amount=fare) for fare in (10.0, 20.0)],
        columns="airport_id, direction, other_borough, trips, total_amount, avg_fare",
        expected=[
            (5, "from", "East", 1, 13.3, 10),
            (7, "to", "East", 1, 13.3, 10),
            (5, "to", "North", 2, 26.6, 15),
        ],
    ),
    "zone_pair_flows": Example(
        trips=[make_trip(dolocationid=zone) for zone in (3, 2, 6, 6, 99)],
        columns="dolocationid, dropoff_zone, trips, total_amount, origin_share, destination_rank",
        expected=[
            (6, None, 2, 26.6, 0.5, 1),
            (2, "Old Town", 1, 13.3, 0.25, 2),
            (3, "Old Town", 1, 13.3, 0.25, 3),
        ],
    ),
    "route_duration_percentiles": Example(
        trips=[
            make_trip("2021-01-15 18:59", seconds=60 * minutes) for minutes in range(11)
        ]
        + [
            make_trip("2021-01-16 08:00", seconds=seconds)
            for seconds in (10_800, 10_801)
        ],
        columns="rush_hour, trips, p50_seconds, p90_seconds, p99_seconds",
        expected=[(True, 10, 300, 540, 600), (False, 1, 10_800, 10_800, 10_800)],
    ),
    "warehouse_sql_questions": Example(
        trips=[
            make_trip(pulocationid=origin, dolocationid=destination, total_amount=total)
            for origin, destination, total in (
                (2, 1, 30),
                (3, 1, 10),
                (6, 6, 5),
                (1, 6, -2),
            )
        ],
        columns="* EXCEPT (revenue_month, service_type)",
        expected=[
            ("Old Town", 2, 2, 1, 40, 10, 0.25),
            (None, 1, 1, 0, 5, None, 0),
            ("Harbour", 1, 1, 1, -2, -2, None),
        ],
    ),
    "revenue_zones_report": Example(
        trips=[make_trip(passenger_count=2**31 - 1), make_trip()],
        columns="revenue_zone, revenue_monthly_total_amount, avg_monthly_passenger_count",
        expected=[("Harbour", 26.6, 2**30)],
    ),
    "approx_frequent_routes": Example(
        trips=[make_trip()] * 2996
        + [make_trip(dolocationid=99)] * 3
        + [make_trip(dolocationid=3), make_trip(None)],
        columns="dolocationid, pickup_hour, estimated_trips, service_trips",
        expected=[(2, 12, 2996, 3000), (99, 12, 3, 3000)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_examples(spark, EXAMPLES, tmp_path_factory)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(results, name):
    assert results[name].result() == Counter(EXAMPLES[name].expected)
