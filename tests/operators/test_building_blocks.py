from collections import defaultdict
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from cabledger.operators.components import connected_components
from cabledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_null_safe,
)
from cabledger.operators.layout import (
    ROWS_PER_SLICE,
    MonthLayout,
    cluster_by_month,
    repeat_rows,
)
from cabledger.operators.order_statistics import (
    quantile_position,
    order_statistics,
    value_counts,
    wide_order_statistics,
)
from cabledger.session import temporary_settings
from cabledger.storage import materialize
from tests.support.compare import to_multiset, get_physical_plan
from tests.support.events import recorded_work
from tests.support.rows import make_df


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000000", True), ("10", False)])
def test_table_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    materialized_df = materialize(spark.range(100), "numbers")
    settings = {
        BROADCAST_LIMIT_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        plan = get_physical_plan(
            spark.range(1000).join(broadcast_if_small(materialized_df), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_dataframe_of_unknown_size_gets_no_broadcast_hint(spark):
    df = spark.range(3)
    assert broadcast_if_small(df) is df


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, {"key": "int", "a": "int"}, [(None, 1), (1, 2)])
    right_df = make_df(spark, {"key": "int", "b": "int"}, [(None, 3)])
    assert set(to_multiset(join_null_safe(left_df, right_df, ["key"], "left"))) == {
        (None, 1, 3),
        (1, 2, None),
    }


@pytest.mark.parametrize("statistics", [order_statistics, wide_order_statistics])
def test_order_statistics_match_sorted_list_reference(spark, statistics):
    rng = Random(1)
    groups = {
        None: [rng.randint(-(10**9), 10**9) for _ in range(101)],
        1: [5],
        2: [0] * 50 + [rng.randint(-30, 30) for _ in range(50)],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    counts_df = value_counts(
        make_df(spark, {"key": "int", "x": "bigint"}, pairs), ["key"], F.col("x")
    )
    percentiles = (1, 50, 75, 100)

    actual_df = statistics(
        counts_df, ["key"], {f"p{p}": quantile_position(p, 100) for p in percentiles}
    )
    assert set(to_multiset(actual_df)) == {
        (
            key,
            len(values),
            *(sorted(values)[ceil(len(values) * p / 100) - 1] for p in percentiles),
        )
        for key, values in groups.items()
    }


def test_components_span_long_chains_and_separate_disconnected_subgraphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1050)]
    edges_df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [*chain, *star, *star, (2000, 2000)]
    )

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1050)),
        {2000},
    ]


def test_chain_requiring_many_contraction_steps_is_one_component(spark):
    chain_df = spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert [size for _, size in sizes_df.collect()] == [200_001]


def test_large_node_set_is_not_broadcast_despite_small_file_size(spark, tmp_path):
    edges_df = spark.range(60_000).selectExpr("2 * id AS a", "2 * id + 1 AS b")
    with recorded_work(spark, tmp_path) as execution_log:
        labels_df = connected_components(edges_df)
    assert not execution_log.nodes("BroadcastExchange")
    sizes_df = (
        labels_df.where("node div 2 = component div 2").groupBy("component").count()
    )
    assert to_multiset(sizes_df.select("count")) == {(2,): 60_000}


def test_repeat_rows_handles_counts_spanning_multiple_slices(spark):
    counts = {1: 1, 2: ROWS_PER_SLICE, 3: 2 * ROWS_PER_SLICE + 1}
    df = make_df(spark, {"key": "int", "copies": "bigint"}, counts.items())
    assert dict(repeat_rows(df, "copies").groupBy("key").count().collect()) == counts


@pytest.mark.parametrize(
    ("month_no", "suits"), [("id DIV 100", True), ("id % 12", False)]
)
def test_write_skips_shuffle_only_when_rows_are_clustered_by_month(
    spark, month_no, suits
):
    month_expr = f"add_months(DATE '2020-01-01', int({month_no})) AS file_month"
    layout = MonthLayout.of(spark.range(1200, numPartitions=8).selectExpr(month_expr))

    assert len(layout.months) == 12
    assert layout.suits_writing(cores=8) == suits
    assert not layout.suits_writing(cores=9)


def test_cluster_by_month_splits_skewed_month_evenly_and_keeps_small_months_intact(
    spark,
):
    month_expr = "add_months(DATE '2020-01-01', int(if(id % 3 = 0, id DIV 3 % 12, 5))) AS file_month"
    skewed_df = spark.range(600_000, numPartitions=2).selectExpr("id", month_expr)

    splits = cluster_by_month(skewed_df).groupBy(
        "file_month", F.spark_partition_id().alias("task")
    )
    splits = splits.count().toArrow().to_pandas()

    cores = spark.sparkContext.defaultParallelism
    assert splits["count"].sum() == 600_000
    assert splits.groupby("task")["count"].sum().max() < 1.2 * 600_000 / cores
    assert len(splits) < 12 + cores
