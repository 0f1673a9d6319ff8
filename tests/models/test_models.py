"""Evaluate models on held-out trips or against dense reference implementations."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cabledger.models import (
    anomalies,
    duration,
    forecast,
    payment,
    queries,
    tariff,
    tipping,
)
from cabledger.models.zone_profiles import cluster_profiles, build_hourly_profiles
from cabledger.operators.unify import union_by_name
from cabledger.sinks.folders import overwrite_folder
from cabledger.sources.tables import SourceTables
from tests.support.compare import query_duckdb, to_multiset
from tests.support.rows import month, make_trip, make_trips_df
from tests.support.sessions import submit_jobs

MODELS = (
    "fare_tariff_fit",
    "trip_duration_model",
    "tip_propensity_model",
    "payment_type_imputation",
    "zone_demand_forecast",
    "zone_profile_clusters",
    "trip_anomaly_scores",
)
SAMPLES = ("small", "medium")
ALL_DATASETS = (*SAMPLES, "odd")
DURATION_SECONDS_SQL = "date_diff('second', pickup_datetime, dropoff_datetime)"
PLAUSIBLE_TRIP_FILTER = f"trip_distance > 0 AND trip_distance <= 100 AND {DURATION_SECONDS_SQL} BETWEEN 60 AND 10800"


@pytest.fixture(scope="module")
def result(spark, data_dirs):
    def run_query(session, name, data):
        return getattr(queries, name)(session, data_dirs[data]).toArrow().to_pandas()

    futures = submit_jobs(spark, run_query, product(MODELS, ALL_DATASETS))
    return lambda name, data: futures[name, data].result()


@pytest.fixture
def figure(data_dirs):
    """Return a function that runs a scalar DuckDB query against a dataset."""
    return lambda data, sql: query_duckdb(data_dirs[data], sql)[0][0]


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_tariffs_match_dense_least_squares_fit(result, data_dirs, data):
    groups = query_duckdb(
        data_dirs[data],
        f"""SELECT service_type, year(file_month), list([1, trip_distance, {DURATION_SECONDS_SQL} / 60]),
                   list(fare_amount)
            FROM trips
            WHERE ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500 AND {PLAUSIBLE_TRIP_FILTER}
            GROUP BY ALL""",
    )
    fits = result("fare_tariff_fit", data).set_index(["service_type", "file_year"])

    assert len(fits) == len(groups) > 0
    for service, year, features, fares in groups:
        coefficients, [sse], *_ = np.linalg.lstsq(
            np.array(features), np.array(fares), rcond=None
        )
        expected = [len(fares), *coefficients, np.sqrt(sse / len(fares))]
        np.testing.assert_allclose(fits.loc[service, year], expected, rtol=1e-8)


def test_tariff_is_exact_for_linear_fares_and_null_for_collinear_features(spark):
    def make_metered_trip(service, miles, minutes):
        fields = {
            "trip_distance": miles,
            "fare_amount": 2.5 + 2 * miles + 0.5 * minutes,
        }
        return make_trip(seconds=60 * minutes, service_type=service, **fields)

    varied_speed_trips = [
        make_metered_trip("yellow", *args)
        for args in ((1.0, 5), (2.1, 7), (7.0, 9), (0.3, 30))
    ]
    constant_speed_trips = [
        make_metered_trip("green", minutes / 10, minutes) for minutes in (1, 3, 7)
    ]
    fits_df = tariff.fit_tariffs(
        make_trips_df(spark, varied_speed_trips + constant_speed_trips)
    ).orderBy("service_type")
    green, yellow = (row[2:] for row in fits_df.collect())

    assert green == (3, None, None, None, None)
    assert yellow == pytest.approx((4, 2.5, 2, 0.5, 0), abs=1e-6)


def test_single_non_collinear_trip_makes_tariff_unique_at_large_counts():
    trip_counts = {(100, 300): 10**18, (700, 2100): 10**18, (100, 360): 1}
    sums = Counter()
    for (distance, seconds), count in trip_counts.items():
        values = {
            "d": distance,
            "t": seconds,
            "f": 250 + 2 * distance + seconds,
            "trips": 1,
        }
        values |= {
            name: values[a] * values[b] for name, (a, b) in tariff.PRODUCTS.items()
        }
        sums.update({name: count * value for name, value in values.items()})
    assert tariff.solve_tariff(Row(**sums)) == (2.5, 2, 0.6, 0)


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_predicts_plausible_duration_for_every_held_out_trip(result, figure, data):
    predictions = result("trip_duration_model", data)
    held_out_filter = f"{PLAUSIBLE_TRIP_FILTER} AND pulocationid + dolocationid IS NOT NULL AND year(file_month) > 2020"
    assert len(predictions) == figure(
        data, f"SELECT count(*) FROM trips WHERE {held_out_filter}"
    )
    assert predictions.predicted_seconds.between(60, 10_800).all()


@pytest.mark.parametrize("data", SAMPLES)
def test_predicted_durations_beat_median_baseline(result, figure, data):
    predictions = result("trip_duration_model", data)
    training_filter = f"{PLAUSIBLE_TRIP_FILTER} AND year(file_month) < 2021"
    median = figure(
        data,
        f"SELECT median({DURATION_SECONDS_SQL}) FROM trips WHERE {training_filter}",
    )
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae <= 0.7 * (median - predictions.actual_seconds).abs().mean()


@pytest.mark.parametrize("data", SAMPLES)
def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(result, data):
    predictions = result("tip_propensity_model", data)
    n_tipped = predictions.tipped.sum()
    n_untipped = (~predictions.tipped).sum()
    u_statistic = (
        predictions.tip_probability.rank()[predictions.tipped].sum()
        - n_tipped * (n_tipped + 1) / 2
    )
    assert u_statistic / (n_tipped * n_untipped) >= 0.62
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.08
    )


def test_predicts_tip_probability_and_payment_type_for_edge_case_trips(result, figure):
    predictions = result("payment_type_imputation", "odd")
    scoring_filter = (
        "payment_type IS NULL OR payment_type IN (1, 2) AND year(file_month) > 2020"
    )
    assert len(predictions) == figure(
        "odd", f"SELECT count(*) FROM trips WHERE {scoring_filter}"
    )
    assert predictions.predicted_payment_type.isin([1, 2]).all()
    assert result("tip_propensity_model", "odd").tip_probability.between(0, 1).all()


@pytest.mark.parametrize("data", SAMPLES)
def test_predicted_payment_types_beat_majority_class_baseline(result, figure, data):
    held_out = result("payment_type_imputation", data).dropna(subset="payment_type")
    majority_class = figure(
        data, "SELECT mode(payment_type) FROM trips WHERE year(file_month) < 2021"
    )
    error_rate = (held_out.predicted_payment_type != held_out.payment_type).mean()
    assert error_rate <= 0.7 * (held_out.payment_type != majority_class).mean()


def test_saved_tip_model_has_no_target_leakage(spark, data_dirs, lookup, folder):
    training_df = tipping.prepare_card_trips(
        SourceTables(spark, data_dirs["odd"]).trips()
    )
    tipping.train_tip_model(training_df, lookup, f"{folder}/model")
    unseen_categories = {"pulocationid": 4242, "ratecodeid": None}
    trips_to_score = [
        make_trip(tip_amount=tip, total_amount=10 + tip, **unseen_categories)
        for tip in (0.0, 9.0)
    ]

    scored_df = tipping.with_tip_probability(
        make_trips_df(spark, trips_to_score), lookup, f"{folder}/model"
    )
    assert len({row.tip_probability for row in scored_df.collect()}) == 1


def test_training_accepts_single_payment_class_and_rejects_empty_input(spark, folder):
    cash_df = make_trips_df(spark, [make_trip(payment_type=2)])
    payment.train_payment_model(cash_df, f"{folder}/cash")
    assert payment.with_predicted_payment(cash_df, f"{folder}/cash").first()[-1] == 2
    with pytest.raises(ValueError, match="no trips"):
        duration.train_duration_model(
            duration.prepare_duration_trips(cash_df.limit(0)), f"{folder}/none"
        )


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_forecast_covers_each_zone_and_day_and_beats_naive_baseline(
    result, figure, data
):
    predictions = result("zone_demand_forecast", data)
    history_sql = """FROM trips WHERE date_trunc('month', pickup_datetime) = file_month
                           AND pickup_datetime < '2021-06-01'"""
    n_zones = figure(data, f"SELECT count(DISTINCT pulocationid) {history_sql}")
    last_day_pickups = figure(
        data,
        f"SELECT count(pulocationid) {history_sql} AND pickup_datetime >= '2021-05-31'",
    )

    assert (
        len(predictions)
        == len(predictions.groupby(["pulocationid", "trip_date"]))
        == 30 * n_zones
    )
    assert predictions.baseline_pickups.sum() == 30 * last_day_pickups
    assert predictions.forecast_pickups.between(0, 1e9).all()
    squared_errors = (
        predictions[["forecast_pickups", "baseline_pickups"]].sub(
            predictions.actual_pickups, axis=0
        )
    ) ** 2
    assert squared_errors.forecast_pickups.sum() < squared_errors.baseline_pickups.sum()


def test_forecast_excludes_target_month_and_missing_files_from_history(spark):
    days = [date(2021, 3, 1) + timedelta(days=n) for n in range(92)]
    history = [make_trip(f"{day}") for day in days if day.month != 4] * 2
    daily_df = forecast.daily_pickups(
        make_trips_df(spark, history + [make_trip("2021-06-01")] * 50)
    )

    predictions = forecast.forecast_month(daily_df, month("2021-06")).collect()
    assert [row.forecast_pickups for row in predictions] == pytest.approx([2] * 30)


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_every_zone_is_assigned_to_nearest_centroid(result, data_dirs, data):
    pickups = query_duckdb(
        data_dirs[data],
        """SELECT pulocationid, hour(pickup_datetime) FROM trips
           WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL""",
    )
    counts = pd.crosstab(*np.array(pickups).T).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    zones = result("zone_profile_clusters", data).set_index("pulocationid").sort_index()
    centroids = profiles.groupby(zones.cluster_id).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[zones.cluster_id].values, axis=1
    )

    assert zones.pickups.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert list(centroids.index) == sorted(zones.drop_duplicates("cluster_id").index)
    assert len(centroids) == 4
    np.testing.assert_allclose(zones.centre_distance, assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hour_by_zone = {1: 8, 2: 8, 3: 22}
    trips = [
        make_trip(datetime(2021, 1, 1, hour), pulocationid=zone)
        for zone, hour in hour_by_zone.items()
    ]
    clusters_df = cluster_profiles(
        build_hourly_profiles(make_trips_df(spark, trips * 20))
    )
    assert set(to_multiset(clusters_df.select("pulocationid", "cluster_id"))) == {
        (1, 1),
        (2, 1),
        (3, 3),
    }


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_every_trip_is_ranked_by_its_anomaly_score(result, figure, data):
    scores = result("trip_anomaly_scores", data)
    assert len(scores) == figure(data, "SELECT count(*) FROM trips")
    assert (
        scores.anomaly_rank == scores.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_injected_anomalies_rank_first_with_expected_main_signal(spark, folder):
    rng = Random(5)

    def make_noisy_trip(miles, destination, **overrides):
        miles *= rng.uniform(0.9, 1.1)
        defaults = {
            "seconds": int(240 * miles * rng.uniform(0.8, 1.2)),
            "fare_amount": 3 + 3 * miles,
        }
        return make_trip(
            trip_distance=miles, dolocationid=destination, **defaults | overrides
        )

    normal_trips = [
        make_noisy_trip(miles, miles) for miles in (1, 3, 15) for _ in range(100)
    ]
    anomaly_by_signal = {
        "fare_for_distance": make_noisy_trip(1, 1, fare_amount=48.0),
        "duration_for_distance": make_noisy_trip(15, 15, seconds=240),
        "distance_for_route": make_noisy_trip(15, 1),
    }
    tagged_anomalies = [
        row | {"store_and_fwd_flag": signal}
        for signal, row in anomaly_by_signal.items()
    ]
    trips_df = make_trips_df(spark, normal_trips + tagged_anomalies)
    baselines = overwrite_folder(anomalies.fit_baselines(trips_df), folder)

    ranked_df = anomalies.with_anomaly_rank(
        anomalies.with_anomaly_scores(trips_df, baselines)
    )
    top_df = ranked_df.where(F.col("anomaly_rank") <= 3).select(
        "store_and_fwd_flag", "main_signal"
    )
    assert set(to_multiset(top_df)) == {
        (signal, signal) for signal in anomaly_by_signal
    }


def test_top_percentile_has_most_injected_anomalies_and_few_reversals(
    spark, data_dirs, folder
):
    source_df = SourceTables(spark, data_dirs["medium"]).trips()
    valid_df = source_df.where(
        "ratecodeid = 1 AND fare_amount > 0 AND trip_distance BETWEEN 1 AND 20"
    )
    valid_df = (
        valid_df.orderBy(F.xxhash64(*source_df.columns))
        .limit(30)
        .withColumn("vendorid", F.lit(99))
    )
    anomaly_exprs = {
        "fare_amount": "fare_amount * 4",
        "trip_distance": "trip_distance * 10",
    }
    injected_dfs = [
        valid_df.withColumn(column, F.expr(expr))
        for column, expr in anomaly_exprs.items()
    ]
    trips_df = union_by_name([source_df, *injected_dfs])
    baselines = overwrite_folder(anomalies.fit_baselines(trips_df), folder)

    ranked_df = anomalies.with_anomaly_rank(
        anomalies.with_anomaly_scores(trips_df, baselines)
    )
    top_rows = ranked_df.where(
        F.col("anomaly_rank") <= trips_df.count() / 100
    ).collect()
    assert sum(row.vendorid == 99 for row in top_rows) >= 48
    assert sum(row.is_reversal for row in top_rows) < len(top_rows) / 20
    assert (
        ranked_df.where("is_reversal").count()
        == source_df.where("fare_amount < 0").count()
        > 0
    )
