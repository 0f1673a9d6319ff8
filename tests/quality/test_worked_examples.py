"""Test audits against hand-calculated results. All trips and malformed lines are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from cabledger.feeds import YELLOW
from cabledger.sources.landing import get_monthly_file_path
from tests.support.rows import format_csv_header, month, make_trip
from tests.support.worked_examples import Example, run_examples

JANUARY = month("2021-01")
FEBRUARY = month("2021-02")
MARCH = month("2021-03")
FIRST_FILE = get_monthly_file_path(YELLOW, JANUARY)
SECOND_FILE = get_monthly_file_path(YELLOW, FEBRUARY)
HEADER = format_csv_header(YELLOW)
DRIFTED_HEADER = HEADER.replace("extra,mta_tax", "mta_tax,extra").replace(
    "VendorID", "Cab"
)

EXAMPLES = {
    "null_profile": Example(
        trips=[
            make_trip(None),
            make_trip(extra=None),
            make_trip(extra=None),
            make_trip(store_and_fwd_flag=""),
        ],
        columns="column_name, row_count, null_count, null_rate",
        where="null_count > 0 OR column_name = 'store_and_fwd_flag'",
        expected=[
            ("pickup_datetime", 4, 1, 0.25),
            ("dropoff_datetime", 4, 1, 0.25),
            ("extra", 4, 2, 0.5),
            ("store_and_fwd_flag", 4, 0, 0),
        ],
    ),
    "duplicate_trips": Example(
        trips=[
            make_trip(),
            make_trip(file_month=MARCH),
            make_trip(tip_amount=3.0),
            make_trip(vendorid=1),
        ]
        + [make_trip(vendorid=None)] * 2,
        columns="vendorid, copies, versions, first_file_month, last_file_month",
        expected=[(2, 3, 2, JANUARY, MARCH), (None, 2, 1, JANUARY, JANUARY)],
    ),
    "zone_join_loss": Example(
        trips=[
            make_trip(pulocationid=pickup_id, dolocationid=dropoff_id)
            for pickup_id, dropoff_id in (
                (1, 2),
                (None, 99),
                (17, None),
                (17, 1),
                (6, None),
                (6, 99),
            )
        ],
        columns="reason, locationid, trips, total_amount",
        expected=[
            ("null_pickup", None, 1, 13.3),
            ("unknown_pickup", 17, 2, 26.6),
            ("null_dropoff", None, 1, 13.3),
            ("unknown_dropoff", 99, 1, 13.3),
        ],
    ),
    "csv_type_conformance": Example(
        files={
            FIRST_FILE: [
                HEADER,
                "1,2021-02-30 00:00:00",
                "1.0,2021-01-01 00:00:00",
                "",
                ",",
            ],
            SECOND_FILE: [HEADER, "2147483648", "+7"],
        },
        columns="column_name, declared_type, non_null, bad, bad_files",
        where="non_null > 0",
        expected=[
            ("vendorid", "int", 4, 2, 2),
            ("tpep_pickup_datetime", "timestamp", 2, 1, 1),
        ],
    ),
    "csv_schema_proposal": Example(
        files={
            FIRST_FILE: [
                "A,b,c,d,e",
                *["1,1,2021-01-01 00:00:00,1"] * 18,
                "1,1.5,,x",
                "x,2.5,,y",
            ],
            SECOND_FILE: ["a"],
        },
        columns="column_name, files, value_count, proposed_type",
        expected=[
            ("a", 2, 20, "int"),
            ("b", 1, 20, "double"),
            ("c", 1, 18, "timestamp"),
            ("d", 1, 20, "string"),
            ("e", 1, 0, "string"),
        ],
    ),
    "csv_header_check": Example(
        files={
            FIRST_FILE: [HEADER.upper(), "1", "", "1"],
            SECOND_FILE: [DRIFTED_HEADER],
        },
        columns="header_ok, missing_columns, extra_columns, misplaced_columns, data_lines",
        expected=[
            (True, "", "", "", 2),
            (False, "vendorid", "cab", "extra,mta_tax", 0),
        ],
    ),
    "csv_read_by_header": Example(
        files={
            FIRST_FILE: ["Extra,x,VendorID", "0.5,9,1", "$1,9,2"],
            SECOND_FILE: ["vendorid", "5"],
        },
        columns="vendorid, extra, total_amount, file_month",
        expected=[
            (1, 0.5, None, JANUARY),
            (2, None, None, JANUARY),
            (5, None, None, FEBRUARY),
        ],
    ),
    "numeric_profile": Example(
        trips=[
            make_trip(extra=value, mta_tax=None)
            for value in (-1.0, 0.0, -0.0, 3.0, 3.0, None)
        ],
        columns="* EXCEPT (service_type)",
        where="column_name IN ('extra', 'mta_tax')",
        expected=[
            ("extra", 5, 3, 2, 1, -1, 3, 1, round((14 / 4) ** 0.5, 6)),
            ("mta_tax", 0, 0, 0, 0, None, None, None, None),
        ],
    ),
    "code_value_frequencies": Example(
        trips=[
            make_trip(),
            make_trip(file_month=MARCH),
            *(make_trip(store_and_fwd_flag=flag) for flag in ("n", None)),
        ],
        columns="code, trips, share, first_file_month, last_file_month",
        where="column_name IN ('store_and_fwd_flag', 'trip_type')",
        expected=[
            ("N", 2, 0.5, JANUARY, MARCH),
            ("n", 1, 0.25, JANUARY, JANUARY),
            (None, 1, 0.25, JANUARY, JANUARY),
        ],
    ),
    "late_arrival_matrix": Example(
        trips=[
            make_trip(day, file_month=JANUARY)
            for day in ("2019-12-31", "2021-02-01", None)
        ]
        + [make_trip()] * 2,
        columns="months_late, trips, file_share, total_amount",
        expected=[
            (13, 1, 0.2, 13.3),
            (-1, 1, 0.2, 13.3),
            (None, 1, 0.2, 13.3),
            (0, 2, 0.4, 26.6),
        ],
    ),
    "late_revenue_outlook": Example(
        trips=[
            make_trip(total_amount=100.0),
            make_trip(total_amount=7.0, file_month=month("2022-06")),
            make_trip("2021-02-01", total_amount=5.0, file_month=JANUARY),
            make_trip("2020-12-01", total_amount=3.0, file_month=JANUARY),
            make_trip(None, total_amount=1.0),
        ],
        columns="date(revenue_month), on_time_total, late_total, files_awaited",
        expected=[
            (JANUARY, 100, 7, 12),
            (FEBRUARY, 5, 0, None),
            (month("2020-12"), 0, 3, None),
            (None, 1, 0, None),
            (month("2022-06"), 0, 0, 12),
        ],
    ),
    "vendor_reporting_gaps": Example(
        trips=[make_trip(f"2021-01-{day}") for day in (10, 11, 11, 15)]
        + [
            make_trip("2021-01-13", file_month=FEBRUARY),
            make_trip("2021-01-13", vendorid=1),
        ],
        columns="vendorid, day(gap_start), day(gap_end), gap_days, trips_day_before",
        expected=[(2, 12, 14, 3, 2)],
    ),
    "fare_total_check": Example(
        trips=[
            make_trip(),
            make_trip(total_amount=None),
            make_trip(congestion_surcharge=2.5),
            make_trip(extra=None),
        ],
        columns="trips, no_total, mismatched, surcharge_left_out, net_gap, absolute_gap",
        expected=[(4, 1, 2, 1, -2, 3)],
    ),
    "reversal_netting": Example(
        trips=[
            make_trip(total_amount=total)
            for total in (5.0, 5.0, -5.0, 7.0, -7.0, -7.0, -7.0, 9.0)
        ],
        columns="amount, charges, reversals, cancelled, orphans, net_amount",
        expected=[(5, 2, 1, 1, 0, 5), (7, 1, 3, 1, 2, -14)],
    ),
    "revenue_overstatement": Example(
        trips=[
            make_trip(),
            make_trip(),
            make_trip(total_amount=None),
            make_trip(dolocationid=99),
        ]
        + [make_trip(None)] * 2,
        columns="month(revenue_month), reported_rows, settled_rows, reported_total, overstatement",
        expected=[(1, 3, 2, 26.6, 13.3), (None, 2, 2, 26.6, 0)],
    ),
    "fare_outliers": Example(
        trips=[
            make_trip(fare_amount=fare)
            for fare in (6.99, 7, 10, 11, 11, 11, 11, 12, 15, 15.01, -50)
        ]
        + [make_trip(dolocationid=3, fare_amount=fare) for fare in [10] * 8 + [500]],
        columns="fare_amount, q1, q3",
        expected=[(6.99, 10, 12), (15.01, 10, 12)],
    ),
    "fare_distribution_drift": Example(
        trips=[make_trip(fare_amount=fare) for fare in (10.0, 10.9, 100.0, None)]
        + [make_trip(fare_amount=fare, file_month=MARCH) for fare in (10.5, 250.0)],
        columns="file_month, previous_month, trips, previous_trips, drift",
        expected=[(MARCH, JANUARY, 2, 4, 0.25)],
    ),
    "surcharge_audit": Example(
        trips=[make_trip()] * 30
        + [
            make_trip(vendorid=1, mta_tax=0.8),
            make_trip("2021-01-16 03:00", vendorid=1, mta_tax=0.0),
        ]
        + [make_trip(vendorid=1, ratecodeid=5)],
        columns="vendorid, judged_trips, unjudged_trips, overcharged_amount, undercharged_amount",
        where="surcharge = 'mta_tax'",
        expected=[(2, 30, 0, 0, 0), (1, 2, 1, 0.3, 0.5)],
    ),
    "cleaning_impact": Example(
        trips=[
            make_trip(),
            make_trip(),
            make_trip(store_and_fwd_flag="n"),
            make_trip(seconds=0),
        ]
        + [make_trip(dolocationid=99)],
        columns="verdict, trips, total_amount, trip_share",
        expected=[
            ("clean", 1, 13.3, 0.2),
            ("surplus_copy", 2, 26.6, 0.4),
            ("implausible_duration", 1, 13.3, 0.2),
            ("unknown_dropoff", 1, 13.3, 0.2),
        ],
    ),
    # complete_total sums to 51, the total revenue of the input trips.
    "lost_revenue_allocation": Example(
        trips=[
            make_trip(
                pulocationid=pickup_id, dolocationid=dropoff_id, total_amount=total
            )
            for pickup_id, dropoff_id, total in [(1, 2, 10), (1, 2, 10), (3, 2, 10)]
            + [(99, 2, 9), (1, 99, 5), (0, 4, 7)]
        ],
        columns="pulocationid, reported_total, recovered_total, allocated_total, complete_total",
        expected=[(1, 20, 5, 6, 31), (3, 10, 0, 3, 13), (None, 0, 0, 7, 7)],
    ),
    "zone_name_conflicts": Example(
        trips=[
            make_trip(pulocationid=2, total_amount=30.0),
            make_trip(pulocationid=3, total_amount=10.0),
        ],
        columns="locationid, conflicts, trips, name_share",
        expected=[
            (2, "shared,across_boroughs,respelled", 1, 0.75),
            (3, "shared,across_boroughs,respelled", 1, 0.25),
            (4, "respelled", 0, None),
            (6, "unnamed", 0, None),
        ],
    ),
    "reissue_history": Example(
        trips=[make_trip(), make_trip(vendorid=1), make_trip(file_month=MARCH)],
        reissues=[
            make_trip(total_amount=20.0, issued_at=datetime(2021, month_num, 1))
            for month_num in (4, 5)
        ],
        columns="month(issued_at), row_count, total_amount, row_change, total_change, is_changed",
        expected=[(4, 1, 20, -1, -6.6, True), (5, 1, 20, 0, 0, False)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_examples(spark, EXAMPLES, tmp_path_factory)


@pytest.mark.parametrize("name", EXAMPLES)
def test_audit_matches_hand_calculated_result(results, name):
    assert results[name].result() == Counter(EXAMPLES[name].expected)
