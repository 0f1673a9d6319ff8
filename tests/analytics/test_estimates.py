from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabledger.analytics import queries, sketches
from cabledger.analytics.sampling import sample_files
from cabledger.feeds import TRIP_COLUMNS
from cabledger.sources.tables import SourceTables
from tests.support.compare import query_duckdb, to_multiset
from tests.support.rows import make_df, make_trip


@pytest.mark.parametrize("data", ["odd", "medium"])
def test_quantiles_are_source_file_values_within_rank_tolerance(spark, data_dirs, data):
    reference_rows = query_duckdb(
        data_dirs[data],
        """SELECT service_type, file_month, measure, list(value ORDER BY value)
           FROM (UNPIVOT trips ON total_amount, trip_distance INTO NAME measure VALUE value)
           GROUP BY ALL""",
    )
    values_by_group = {row[:3]: row[3] for row in reference_rows}
    rows = queries.approx_amount_quantiles(spark, data_dirs[data]).collect()

    assert Counter(row[:3] for row in rows) == dict.fromkeys(
        values_by_group, len(sketches.PERCENTS)
    )
    for row in rows:
        values = values_by_group[row[:3]]
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.001 * len(values) + 1
        assert row.value_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent / 100
            <= max_rank + tolerance
        )


def test_quantile_rank_error_stays_bounded_when_merging_many_sketches(spark):
    num_rows = 400_000
    trips = spark.range(num_rows, numPartitions=40).selectExpr(
        "'yellow' AS service_type",
        "DATE '2021-01-01' AS file_month",
        f"double(id * 7919 % {num_rows} + 1) AS total_amount",
        "double(NULL) AS trip_distance",
    )
    rows = sketches.estimate_amount_quantiles(trips).collect()
    assert [row.percent for row in rows] == list(sketches.PERCENTS)
    assert all(
        abs(row.estimate - num_rows * row.percent / 100) <= 0.001 * num_rows
        for row in rows
    )


@pytest.mark.parametrize("data", ["odd", "medium"])
def test_distinct_counts_are_within_five_percent_per_file_and_overall(
    spark, data_dirs, data
):
    exact_counts = query_duckdb(
        data_dirs[data],
        """SELECT service_type, file_month, count(*),
                  count(DISTINCT (vendorid, pickup_datetime, pulocationid, dolocationid)),
                  count(DISTINCT (pulocationid, dolocationid))
           FROM trips GROUP BY service_type, ROLLUP (file_month)""",
    )
    rows = queries.approx_distinct_trips(spark, data_dirs[data]).collect()
    estimates = {row[:3]: row[3:] for row in rows}

    assert len(rows) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_sample_is_subset_of_source_file_with_expected_size_and_weight(
    spark, data_dirs
):
    trips = SourceTables(spark, data_dirs["odd"]).positioned_trips()
    assert max(to_multiset(trips.select("position")).values()) == 1
    sample = sample_files(trips, size=20)
    row_counts = to_multiset(trips.select("service_type", "file_month"))

    assert to_multiset(sample.drop("weight")) <= to_multiset(trips.drop("position"))
    assert to_multiset(sample.select("service_type", "file_month", "weight")) == {
        (*file_key, n / min(n, 20)): min(n, 20) for file_key, n in row_counts.items()
    }


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    rows = [make_trip(vendorid=n % 150, position=n) for n in range(300)]
    trips = make_df(spark, {**TRIP_COLUMNS, "position": "bigint"}, rows)
    sample = to_multiset(sample_files(trips, size=30))
    assert to_multiset(sample_files(trips.repartition(7), size=30)) == sample
    assert to_multiset(sample_files(trips, size=30, seed=1)) != sample


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    # Three equal groups: one heavily duplicated record, records repeated five times, unique records.
    trips = spark.range(90_000).selectExpr(
        "'yellow' AS service_type",
        "DATE '2021-01-01' AS file_month",
        "id AS position",
        "id % 3 AS kind",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 15 ELSE id END AS record",
    )
    sample_shares = (
        sample_files(trips, size=3000).groupBy("kind").agg(F.count("*") / 3000)
    )
    assert dict(sample_shares.collect()) == pytest.approx(
        dict.fromkeys(range(3), 1 / 3), abs=0.035
    )
