from datetime import datetime

from cabledger.feeds import TIMESTAMP, YELLOW
from cabledger.months import month_window
from cabledger.plans.backfill import rearchive_months
from cabledger.plans.reissues import apply_issues
from cabledger.plans.verification import compare_months, find_stale_months
from cabledger.sources.archive import RawArchive
from tests.support.compare import to_multiset
from tests.support.landing import overwrite_landed_file, create_landing_folder
from tests.support.rows import make_feed_df, make_trip

MONTHS = JANUARY, FEBRUARY, MARCH, APRIL, MAY = month_window(5, 2021, 5)[::-1]


def test_rearchiving_preserves_reissued_month(spark, folder):
    landing = create_landing_folder(spark, f"{folder}/landing", MONTHS[:2])
    archive = RawArchive(spark, folder)
    reissued_trips = [make_trip(total_amount=99.0, issued_at=datetime(2021, 3, 1))]
    apply_issues(
        archive,
        YELLOW,
        make_feed_df(spark, YELLOW, reissued_trips, issued_at=TIMESTAMP),
    )

    rearchive_months(landing, archive, YELLOW, MONTHS)
    totals_df = archive.read(YELLOW).select("file_month", "total_amount")
    assert to_multiset(totals_df) == {(JANUARY, 99.0): 1, (FEBRUARY, 13.3): 3}


def test_comparison_ignores_row_order_but_not_duplicate_counts_or_null_positions(spark):
    trip_a = make_trip(vendorid=None, ratecodeid=1)
    trip_b = make_trip(vendorid=1, ratecodeid=None)
    cases = {
        JANUARY: ([trip_a, trip_b, make_trip(None)], [make_trip(None), trip_b, trip_a]),
        FEBRUARY: ([trip_a, trip_a], [trip_b, trip_b]),
        MARCH: ([trip_a, trip_a, trip_b], [trip_a, trip_b, trip_b]),
        APRIL: ([trip_a], []),
        MAY: ([], [trip_a]),
    }
    archived_df, published_df = (
        make_feed_df(
            spark,
            YELLOW,
            [row | {"file_month": m} for m in cases for row in cases[m][side]],
        )
        for side in (0, 1)
    )
    statuses_df = compare_months(YELLOW, archived_df, published_df).select(
        "file_month", "status"
    )
    assert dict(statuses_df.collect()) == {
        JANUARY: "matches",
        FEBRUARY: "differs",
        MARCH: "differs",
        APRIL: "not_published",
        MAY: "not_archived",
    }


def test_stale_months_include_corrected_files_but_not_reissued_or_unloaded_months(
    spark, folder
):
    landing = create_landing_folder(spark, f"{folder}/landing", MONTHS)
    archive = RawArchive(spark, f"{folder}/archive")
    rearchive_months(landing, archive, YELLOW, [JANUARY, FEBRUARY, MARCH, APRIL])
    reissued_trips = [make_trip(file_month=MARCH, issued_at=datetime(2021, 6, 1))]
    apply_issues(
        archive,
        YELLOW,
        make_feed_df(spark, YELLOW, reissued_trips, issued_at=TIMESTAMP),
    )
    overwrite_landed_file(landing, YELLOW, FEBRUARY, [make_trip()] * 3)
    overwrite_landed_file(landing, YELLOW, APRIL, [])

    assert find_stale_months(landing, archive, YELLOW) == [FEBRUARY, APRIL]
    rearchive_months(landing, archive, YELLOW, [FEBRUARY, APRIL])
    assert find_stale_months(landing, archive, YELLOW) == []
