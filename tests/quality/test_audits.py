"""Tests for data quality audits that persist their results. Malformed lines are synthetic."""

from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from cabledger.feeds import GREEN, YELLOW
from cabledger.operators.revenue import revenue_by_zone_name
from cabledger.operators.zones import build_trip_fact
from cabledger.quality import cleaning
from cabledger.quality.duplicates import cluster_near_duplicates, measure_overstatement
from cabledger.quality.quarantine import load_with_quarantine
from cabledger.quality.reconciliation import reconcile_layers
from cabledger.quality.scorecard import QualityThresholds, score_files
from cabledger.quality.timeliness import forecast_late_revenue
from cabledger.sources.landing import get_monthly_file_path
from cabledger.sources.tables import SourceTables
from tests.support.compare import to_multiset
from tests.support.rows import (
    LINE_COLUMNS,
    format_csv_header,
    format_csv_line,
    make_feed_df,
    make_df,
    month,
    make_line_rows,
    make_trip,
    make_trips_df,
)

JANUARY = month("2021-01")
FEBRUARY = month("2021-02")
MARCH = month("2021-03")


def test_loads_valid_lines_and_quarantines_malformed_lines_with_first_error(
    spark, folder
):
    valid_trips = [make_trip(), make_trip(), make_trip(None, vendorid=None)]
    line = format_csv_line(GREEN, make_trip())
    malformed_lines = {
        format_csv_header(GREEN): ("repeated_header", None),
        "1.0,x": ("too_few_fields", None),
        f"{line},": ("too_many_fields", None),
        format_csv_line(GREEN, make_trip(ratecodeid="1.0", extra="$1")): (
            "bad_value",
            "ratecodeid",
        ),
        format_csv_line(GREEN, make_trip(trip_type=2**31)): ("bad_value", "trip_type"),
        line.replace("01-15", "02-30", 1): ("bad_value", "lpep_pickup_datetime"),
    }
    lines = [
        format_csv_header(GREEN),
        "",
        *malformed_lines,
        *(format_csv_line(GREEN, row) for row in valid_trips),
    ]
    lines_df = make_df(
        spark,
        LINE_COLUMNS,
        make_line_rows({get_monthly_file_path(GREEN, JANUARY): lines}),
    )

    result = load_with_quarantine(lines_df, folder)

    assert to_multiset(result.loaded[GREEN]) == to_multiset(
        make_feed_df(spark, GREEN, valid_trips)
    )
    assert result.loaded[YELLOW].collect() == []
    assert to_multiset(result.quarantine.select("line", "reason", "bad_column")) == {
        (text, *error): 1 for text, error in malformed_lines.items()
    }


def test_cleaning_keeps_first_occurrence_and_quarantines_rejects_with_reason(
    spark, lookup, folder
):
    trips = [
        make_trip(file_month=FEBRUARY, store_and_fwd_flag=" n"),
        make_trip(file_month=MARCH),
        make_trip(file_month=MARCH),
        make_trip(file_month=month("2020-11")),
        make_trip(seconds=0, store_and_fwd_flag="?"),
        make_trip(trip_distance=None),
        *[make_trip(total_amount=-0.01)] * 2,
        make_trip(dolocationid=999),
    ]
    result = cleaning.clean_and_store(make_trips_df(spark, trips), lookup, folder)

    assert to_multiset(result.clean) == to_multiset(
        make_trips_df(spark, [make_trip(file_month=FEBRUARY)])
    )
    assert set(
        to_multiset(result.quarantine.select("reason", "store_and_fwd_flag", "copies"))
    ) == {
        ("surplus_copy", "N", 2),
        ("implausible_pickup_time", "N", 1),
        ("implausible_duration", "?", 1),
        ("implausible_distance", "N", 1),
        ("implausible_total", "N", 2),
        ("unknown_dropoff", "N", 1),
    }


def test_cleaning_is_idempotent(spark, data_dirs, lookup, folder):
    trips_df = SourceTables(spark, data_dirs["odd"]).trips()
    first_pass = cleaning.clean_and_store(trips_df, lookup, f"{folder}/once")
    second_pass = cleaning.clean_and_store(first_pass.clean, lookup, f"{folder}/twice")
    assert to_multiset(second_pass.clean) == to_multiset(first_pass.clean)
    assert second_pass.quarantine.collect() == []


def test_cleaning_raises_on_row_count_mismatch(spark, lookup, folder, monkeypatch):
    with_verdicts = cleaning.with_verdicts
    monkeypatch.setattr(
        cleaning, "with_verdicts", lambda *args: with_verdicts(*args).limit(1)
    )
    with pytest.raises(RuntimeError, match="received 2 rows but accounts for 1"):
        cleaning.clean_and_store(
            make_trips_df(spark, [make_trip(), make_trip(None)]), lookup, folder
        )


def test_reconciliation_flags_months_with_mismatched_layers(spark, lookup):
    days = ["2021-01-15", "2021-02-15", "2021-03-15"]
    trips_df = make_trips_df(
        spark,
        [make_trip(day, dolocationid=zone_id) for day in days for zone_id in (2, 999)],
    )
    fact_df = build_trip_fact(trips_df, lookup).filter("month(pickup_datetime) != 2")
    total_col = "revenue_monthly_total_amount"
    report_df = revenue_by_zone_name(fact_df).withColumn(
        total_col, F.expr(f"{total_col} + if(month(revenue_month) = 3, 0.01, 0)")
    )

    reconciliation_df = reconcile_layers(trips_df, lookup, fact_df, report_df)
    assert dict(
        reconciliation_df.selectExpr("month(revenue_month)", "balanced").collect()
    ) == {
        1: True,
        2: False,
        3: False,
    }


@pytest.mark.parametrize("span", [400, 2500])
def test_near_duplicate_clusters_match_brute_force_pairwise_comparison(spark, span):
    rng = Random(span)
    start = datetime(1969, 12, 31, 23, 58)
    points = [
        (rng.randrange(span), rng.randrange(span // 3)) for _ in range(span // 14)
    ]
    points += points[:10]

    clusters = [{i} for i in range(len(points))]
    for a, b in combinations(range(len(points)), 2):
        if all(abs(p - q) <= 60 for p, q in zip(points[a], points[b])):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    cluster_points = (
        sorted(points[i] for i in cluster) for cluster in set(map(frozenset, clusters))
    )
    expected = {
        (
            *(start + timedelta(seconds=s) for s in (*offsets[0], offsets[-1][0])),
            len(offsets),
        )
        for offsets in cluster_points
        if len(set(offsets)) > 1
    }

    trips = [
        make_trip(start + timedelta(seconds=x), y - x, vendorid=None) for x, y in points
    ]
    clusters_df = cluster_near_duplicates(make_trips_df(spark, trips))
    assert expected
    assert to_multiset(
        clusters_df.select("first_pickup", "first_dropoff", "last_pickup", "records")
    ) == (dict.fromkeys(expected, 1))


def test_overstatement_uses_latest_trip_version_and_counts_reversal_once(spark):
    trips = [
        *[make_trip(total_amount=30.0)] * 2,
        make_trip(total_amount=12.0, file_month=FEBRUARY),
        *[make_trip(total_amount=-12.0, file_month=MARCH)] * 2,
    ]
    [row] = measure_overstatement(make_trips_df(spark, trips)).collect()
    assert row[2:] == (5, 2, 48.0, 0.0, 48.0)


def test_late_revenue_forecast_uses_historical_share(spark):
    trips = [
        make_trip("2021-01-15", total_amount=100.0),
        make_trip("2021-01-15", total_amount=10.0, file_month=FEBRUARY),
        make_trip("2021-02-15", total_amount=300.0),
    ]
    forecast_df = forecast_late_revenue(make_trips_df(spark, trips), horizon=2).orderBy(
        "revenue_month"
    )
    assert [row[2:] for row in forecast_df.collect()] == [
        (100, 10, 1, 0),
        (300, 0, 2, 30),
    ]


def test_file_fails_checks_when_thresholds_are_exceeded(spark, lookup):
    january = [make_trip()] * 9 + [make_trip(total_amount=-1.0)]
    february = [
        make_trip("2021-02-15", pulocationid=None),
        make_trip(file_month=FEBRUARY),
    ]
    scores_df = score_files(
        make_trips_df(spark, january + february),
        lookup,
        QualityThresholds(negative=0.1),
    )
    assert set(
        to_multiset(scores_df.select("file_month", "failed_checks", "passed"))
    ) == {
        (JANUARY, "", True),
        (FEBRUARY, "off_month,unzoned,volume", False),
    }
