"""Tests for the physical plan properties that keep the core jobs efficient at scale."""

import re

import pytest

from cabledger.analytics.sampling import sample_files
from cabledger.feeds import FEEDS
from cabledger.operators import queries
from cabledger.operators.joins import BROADCAST_LIMIT_SETTING
from cabledger.operators.revenue import (
    revenue_by_zone_name,
    revenue_by_zone_name_from_trips,
)
from cabledger.operators.zones import build_trip_fact
from cabledger.quality import deliveries, duplicates, fares
from cabledger.session import temporary_settings
from cabledger.sources.tables import SourceTables
from tests.support.compare import get_physical_plan


@pytest.fixture
def tables(spark, data_dirs):
    return SourceTables(spark, data_dirs["small"])


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_fact_table_is_built_without_shuffle(tables):
    operators = get_plan_operators(
        build_trip_fact(tables.trips(), tables.zone_lookup())
    )
    assert operators.count("BroadcastHashJoin") == 2
    assert "Exchange" not in operators


def test_in_memory_lookup_is_broadcast_without_shuffling_trips(spark, tables, lookup):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = get_plan_operators(build_trip_fact(tables.trips(), lookup))
    assert not lookup.inputFiles()
    assert operators.count("BroadcastHashJoin") == 2
    assert "Exchange" not in operators


def test_revenue_report_shuffles_only_partial_aggregates_once(tables):
    operators = get_plan_operators(revenue_by_zone_name(tables.zoned_trips()))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not [name for name in operators if "Python" in name]


def test_revenue_report_from_trips_joins_zone_names_after_aggregation(tables):
    report_df = revenue_by_zone_name_from_trips(tables.trips(), tables.zone_lookup())
    operators = get_plan_operators(report_df)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"

    pre_shuffle, post_shuffle = get_physical_plan(report_df).split(
        ") Exchange", maxsplit=1
    )
    assert re.findall(r"Join type: (\w+)", pre_shuffle) == ["LeftSemi"] * len(FEEDS)
    assert re.findall(r"Join type: (\w+)", post_shuffle) == ["Inner"]


def test_revenue_report_prunes_unused_columns(tables):
    scans = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(revenue_by_zone_name(tables.zoned_trips())),
    )
    assert scans
    assert not [
        scan for scan in scans if re.search("dropoff_datetime|vendorid|borough", scan)
    ]


def test_vendor_filter_is_pushed_down_to_scan(spark, data_dirs):
    assert "EqualTo(vendorid,2)" in get_physical_plan(
        queries.vendor_trips(spark, data_dirs["small"])
    )


def test_preview_avoids_full_sort(spark, data_dirs):
    operators = get_plan_operators(
        queries.vendor_trips_preview(spark, data_dirs["small"])
    )
    assert "TakeOrderedAndProject" in operators
    assert "Sort" not in operators


@pytest.mark.parametrize(
    "audit",
    [
        duplicates.find_duplicates,
        duplicates.cluster_near_duplicates,
        fares.net_reversals,
    ],
)
def test_duplicate_audits_aggregate_before_shuffle_without_broadcast(
    spark, tables, audit, monkeypatch
):
    materialized_dfs = []
    original_materialize = duplicates.materialize
    monkeypatch.setattr(
        duplicates,
        "materialize",
        lambda df, label: materialized_dfs.append(df)
        or original_materialize(df, label),
    )
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_broadcast_conf):
        result_df = audit(tables.trips())
        operators = get_plan_operators([*materialized_dfs, result_df][0])
    shuffle_inputs = {
        prev for prev, name in zip(operators, operators[1:]) if name == "Exchange"
    }
    assert shuffle_inputs and all(name.endswith("Aggregate") for name in shuffle_inputs)


def test_sample_is_filtered_before_single_shuffle(tables):
    sample_df = sample_files(tables.positioned_trips())
    assert get_plan_operators(sample_df).count("Exchange") == 1
    assert "< 2200" in get_physical_plan(sample_df).split(") Exchange")[0]


def test_read_by_header_does_not_shuffle_lines(tables):
    assert "Exchange" not in get_plan_operators(
        deliveries.read_by_header(tables.csv_lines())
    )
