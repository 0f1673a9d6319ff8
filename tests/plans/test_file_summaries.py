from cabledger.feeds import YELLOW
from cabledger.months import month_window
from cabledger.operators.revenue import revenue_by_zone_name
from cabledger.operators.zone_history import newest_fetch
from cabledger.operators.zones import with_zones
from cabledger.plans.file_summaries import FileSummaries
from cabledger.sources.archive import RawArchive
from cabledger.sources.tables import SourceTables
from tests.support.compare import to_multiset
from tests.support.rows import make_feed_df, make_trip

WINDOW = FEBRUARY, JANUARY, DECEMBER = month_window(3, 2021, 2)


def test_window_report_from_summaries_matches_full_recompute_for_each_lookup(
    spark, data_dirs, folder
):
    tables = SourceTables(spark, data_dirs["odd"])
    trips_df = tables.trips()
    summaries = FileSummaries(spark, folder)
    summaries.summarise(trips_df)

    for lookup in (tables.zone_lookup(), newest_fetch(tables.lookup_fetches())):
        expected_df = revenue_by_zone_name(
            with_zones(trips_df[trips_df.file_month.isin(WINDOW)], lookup)
        )
        assert (
            to_multiset(summaries.report(lookup, WINDOW))
            == to_multiset(expected_df)
            != {}
        )


def test_catch_up_processes_only_months_with_missing_or_stale_summaries(
    spark, lookup, folder
):
    archive = RawArchive(spark, f"{folder}/archive")
    summaries = FileSummaries(spark, f"{folder}/summaries")
    archive.store(
        YELLOW, make_feed_df(spark, YELLOW, [make_trip(file_month=m) for m in WINDOW])
    )
    assert summaries.report(lookup).collect() == []
    assert summaries.catch_up(archive, YELLOW, [JANUARY]) == [JANUARY]
    assert summaries.catch_up(archive, YELLOW, WINDOW) == [DECEMBER, FEBRUARY]

    corrected_df = make_feed_df(
        spark, YELLOW, [make_trip(None), make_trip(total_amount=7.0)]
    )
    archive.replace_months(YELLOW, corrected_df, [JANUARY, FEBRUARY])

    assert summaries.catch_up(archive, YELLOW, WINDOW) == [JANUARY, FEBRUARY]
    expected_df = revenue_by_zone_name(with_zones(archive.trips(), lookup))
    assert to_multiset(summaries.report(lookup)) == to_multiset(expected_df)
