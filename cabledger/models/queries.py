"""Named queries that fit models to the trips in a data directory.

Queries with a ``first_test_month`` train on earlier file months and score the rest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.models import (
    anomalies,
    duration,
    forecast,
    payment,
    tariff,
    tipping,
    zone_profiles,
)
from cabledger.operators.zones import ROUTE_COLUMNS
from cabledger.sinks.folders import overwrite_folder
from cabledger.sources.tables import SourceTables
from cabledger.storage import new_scratch_path

FIRST_TEST_MONTH = date(2021, 1, 1)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the metered tariff per service and year: base fare, per-mile and per-minute rates."""
    return tariff.fit_tariffs(SourceTables(spark, data_dir).trips())


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Train and save a duration model; return actual and predicted durations for the test set."""
    trips = duration.prepare_duration_trips(SourceTables(spark, data_dir).trips())
    is_test = F.col("file_month") >= first_test_month
    model_path = new_scratch_path(spark, "duration-model")
    duration.train_duration_model(trips.filter(~is_test), model_path)
    return duration.with_predicted_seconds(trips.filter(is_test), model_path).select(
        "service_type",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "actual_seconds",
        "predicted_seconds",
    )


def tip_propensity_model(
    spark: SparkSession, data_dir: str, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Train and save a tip model; return the tip probability for card trips in the test set."""
    tables = SourceTables(spark, data_dir)
    trips = tipping.prepare_card_trips(tables.trips())
    lookup = tables.zone_lookup()
    is_test = F.col("file_month") >= first_test_month
    model_path = new_scratch_path(spark, "tip-model")
    tipping.train_tip_model(trips.filter(~is_test), lookup, model_path)
    return tipping.with_tip_probability(
        trips.filter(is_test), lookup, model_path
    ).select(
        "service_type",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "fare_amount",
        "tipped",
        "tip_probability",
    )


def payment_type_imputation(
    spark: SparkSession, data_dir: str, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Impute missing payment types as card or cash, and score the test set for evaluation."""
    trips = SourceTables(spark, data_dir).trips()
    is_test = F.col("file_month") >= first_test_month
    model_path = new_scratch_path(spark, "payment-model")
    payment.train_payment_model(trips.filter(~is_test), model_path)
    trips_to_score = trips.filter(
        F.isnull("payment_type") | (is_test & payment.is_card_or_cash())
    )
    return payment.with_predicted_payment(trips_to_score, model_path).select(
        "service_type",
        "file_month",
        "pickup_datetime",
        "pulocationid",
        "tip_amount",
        "total_amount",
        "payment_type",
        "predicted_payment_type",
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2021, 6, 1)
) -> DataFrame:
    """Return forecast, actual and baseline daily pickups per zone for ``month``."""
    return forecast.backtest_month(
        forecast.daily_pickups(SourceTables(spark, data_dir).trips()), month
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profiles."""
    return zone_profiles.cluster_profiles(
        zone_profiles.build_hourly_profiles(SourceTables(spark, data_dir).trips())
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its anomaly score, rank and top contributing signal."""
    trips = SourceTables(spark, data_dir).trips()
    baselines = overwrite_folder(
        anomalies.fit_baselines(trips), new_scratch_path(spark, "trip-norms")
    )
    return anomalies.with_anomaly_rank(
        anomalies.with_anomaly_scores(trips, baselines)
    ).select(
        "service_type",
        "file_month",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "ratecodeid",
        "trip_distance",
        "fare_amount",
        "is_reversal",
        *anomalies.SIGNALS,
        "anomaly_score",
        "main_signal",
        "anomaly_rank",
    )
