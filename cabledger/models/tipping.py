"""Tip propensity model. Only card trips are used because cash tips are not recorded."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import CARD_PAYMENT
from cabledger.models.classifier import log2_bucket, fit_classifier, with_probability
from cabledger.operators.zones import with_zones


def prepare_card_trips(trips: DataFrame) -> DataFrame:
    """Keep card trips with a pickup time and valid amounts, and add the ``tipped`` label."""
    return (
        trips.filter(F.col("payment_type") == CARD_PAYMENT)
        .filter("pickup_datetime IS NOT NULL AND fare_amount > 0 AND tip_amount >= 0")
        .withColumn("tipped", F.col("tip_amount") > 0)
    )


def train_tip_model(trips: DataFrame, lookup: DataFrame, path: str) -> None:
    """Train on :func:`prepare_card_trips` output and save to ``path``, which must not exist."""
    fit_classifier(
        with_zones(trips, lookup, how="left"), _build_features(), F.col("tipped")
    ).save(path)


def with_tip_probability(trips: DataFrame, lookup: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``tip_probability``. Tip and total amounts are not used as features."""
    trips_with_zones = with_zones(trips, lookup, how="left")
    scored = with_probability(
        trips_with_zones, _build_features(), PipelineModel.load(path), "tip_probability"
    )
    return scored.select(*trips.columns, "tip_probability")


def _build_features() -> dict[str, Column]:
    return {
        "service": F.col("service_type"),
        "from_borough": F.col("pickup_borough"),
        "from_area": F.col("pickup_service_zone"),
        "to_area": F.col("dropoff_service_zone"),
        "time_of_day": F.floor(F.hour("pickup_datetime") / 2),
        "rate": F.col("ratecodeid"),
        "is_party": F.col("passenger_count") > 2,
        "fare_band": log2_bucket("fare_amount"),
    }
