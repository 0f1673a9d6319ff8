import pytest

from cabledger.feeds import YELLOW
from cabledger.months import month_window
from cabledger.outputs import OutputPaths
from cabledger.plans.backfill import backfill_year, find_missing_months
from cabledger.sources.archive import RawArchive
from tests.support.compare import to_multiset, get_file_mtimes
from tests.support.landing import create_landing_folder
from tests.support.rows import make_feed_df, month, make_trip, make_trips_df

JANUARY, DECEMBER, NOVEMBER = month_window(3, 2021, 1)


@pytest.fixture
def landing(spark, folder):
    return create_landing_folder(
        spark, f"{folder}/landing", [JANUARY, DECEMBER, NOVEMBER]
    )


@pytest.fixture
def outputs(folder):
    return OutputPaths(f"{folder}/outputs")


def test_backfill_overwrites_only_months_in_target_year(spark, landing, outputs):
    archive = RawArchive(spark, outputs.archive)
    stale_trips = [
        make_trip(file_month=file_month) for file_month in (DECEMBER, JANUARY)
    ]
    archive.store(YELLOW, make_feed_df(spark, YELLOW, stale_trips))

    report_df = backfill_year(spark, landing.root, outputs.root, 2020)

    assert archive.row_counts(YELLOW) == {NOVEMBER: 3, DECEMBER: 3, JANUARY: 1}
    assert to_multiset(
        report_df.select("revenue_zone", "revenue_monthly_total_amount")
    ) == {(1, 39.9): 4}
    assert len(get_file_mtimes(outputs.revenue)) == 1


def test_missing_months_are_based_on_file_month_not_pickup_time(spark):
    trips_df = make_trips_df(
        spark, [make_trip("2020-12-31 23:00:00", file_month=JANUARY)]
    )
    assert set(to_multiset(find_missing_months(trips_df, [JANUARY, DECEMBER]))) == {
        ("yellow", DECEMBER, 1),
        ("green", JANUARY, 0),
        ("green", DECEMBER, 1),
    }
    assert find_missing_months(trips_df, []).collect() == []
