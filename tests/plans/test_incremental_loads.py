from datetime import datetime

import pytest

from cabledger.feeds import TIMESTAMP, YELLOW
from cabledger.months import month_window
from cabledger.operators.revenue import revenue_by_zone_name
from cabledger.operators.zones import with_zones
from cabledger.plans.lookup_refresh import refresh_lookup, with_affected_trips
from cabledger.plans.reissues import apply_issues, diff_records, summarize_changes
from cabledger.plans.stored_report import StoredReport
from cabledger.sinks.versioned import VersionedTable
from cabledger.sources.archive import RawArchive
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.rows import (
    make_feed_df,
    make_lookup_df,
    month,
    make_trip,
    make_trips_df,
)

FEBRUARY, JANUARY, DECEMBER = month_window(3, 2021, 2)
EARLIER = datetime(2021, 3, 1)
LATER = datetime(2021, 4, 1)


@pytest.mark.parametrize("order", [(EARLIER, LATER, LATER), (LATER, EARLIER)])
def test_keeps_latest_issue_regardless_of_arrival_order(spark, folder, order):
    archive = RawArchive(spark, folder)
    archive.store(
        YELLOW,
        make_feed_df(spark, YELLOW, [make_trip(), make_trip(file_month=DECEMBER)]),
    )
    december_mtimes = get_file_mtimes(archive.month_folder(YELLOW, DECEMBER))
    trips_by_issue = {
        EARLIER: [make_trip(issued_at=EARLIER)] * 3
        + [make_trip(file_month=FEBRUARY, issued_at=EARLIER)],
        LATER: [make_trip(issued_at=LATER)] * 2,
    }
    for issued_at in order:
        incoming_df = make_feed_df(
            spark, YELLOW, trips_by_issue[issued_at], issued_at=TIMESTAMP
        )
        apply_issues(archive, YELLOW, incoming_df)

    assert to_multiset(
        archive.read_with_issue(YELLOW).select("file_month", "issued_at")
    ) == {
        (DECEMBER, None): 1,
        (JANUARY, LATER): 2,
        (FEBRUARY, EARLIER): 1,
    }
    assert get_file_mtimes(archive.month_folder(YELLOW, DECEMBER)) == december_mtimes


def test_diff_classifies_withdrawn_corrected_and_added_trips(spark):
    old = [
        make_trip(None),
        make_trip(vendorid=1),
        make_trip(vendorid=1),
        make_trip(vendorid=5),
    ]
    new = [
        make_trip(None),
        make_trip(vendorid=1),
        make_trip(vendorid=5, extra=None, total_amount=12.8),
        make_trip(),
    ]
    diff_df = diff_records(
        YELLOW, *(make_feed_df(spark, YELLOW, rows) for rows in (old, new))
    )

    assert set(to_multiset(summarize_changes(YELLOW, diff_df).drop("file_month"))) == {
        ("withdrawn", None, 1, -1, -13.3),
        ("corrected", "extra,total_amount", 1, 0, -0.5),
        ("added", None, 1, 1, 13.3),
    }


def test_stored_report_matches_full_recompute_after_merge_and_restatement(
    spark, lookup, folder
):
    def compute_expected_report(trips):
        return to_multiset(
            revenue_by_zone_name(with_zones(make_trips_df(spark, trips), lookup))
        )

    initial_trips = [
        make_trip(),
        make_trip(None, pulocationid=6),
        make_trip(pulocationid=5),
    ]
    late_trips = [
        make_trip(file_month=FEBRUARY, passenger_count=4),
        make_trip(None, pulocationid=6),
    ]
    reissued_trips = [
        make_trip(file_month=month("2020-06"), pulocationid=2, tip_amount=None)
    ]
    report = StoredReport(spark, folder, lookup)

    report.merge("first", make_trips_df(spark, initial_trips))
    assert [
        report.merge("late", make_trips_df(spark, late_trips)) for _ in range(2)
    ] == [True, False]
    assert to_multiset(report.read()) == compute_expected_report(
        initial_trips + late_trips
    )
    report.restate(
        "reissue",
        make_trips_df(spark, initial_trips),
        make_trips_df(spark, reissued_trips),
    )
    assert to_multiset(report.read()) == compute_expected_report(
        late_trips + reissued_trips
    )


def test_refresh_syncs_stored_lookup_with_fetched_snapshot(spark, folder):
    stored = [
        ("1", "N", "Kept", None),
        ("2", "N", "Old", None),
        ("3", None, None, None),
    ]
    fetched = [
        ("1", "N", "Kept", None),
        ("2", "N", "old", None),
        ("tbd", None, None, None),
    ]
    table = VersionedTable(spark, folder)
    table.replace("in-use", make_lookup_df(spark, stored))
    trips = [
        make_trip(pulocationid=a, dolocationid=b)
        for a, b in ((2, 2), (1, 2), (None, 3))
    ]

    changes_df = refresh_lookup(table, "fetch", make_lookup_df(spark, fetched))
    impact_df = with_affected_trips(changes_df, make_trips_df(spark, trips))

    assert to_multiset(table.read()) == dict.fromkeys(fetched, 1)
    assert set(
        to_multiset(impact_df.select("locationid", "merge_action", "affected_trips"))
    ) == {
        ("1", "unchanged", 0),
        ("2", "updated", 2),
        ("3", "deleted", 1),
        ("tbd", "inserted", 0),
    }
