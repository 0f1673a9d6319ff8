"""Trip duration regression on distance, pickup and dropoff zones, and pickup time.

Traffic has a multiplicative rather than additive effect on duration, so the model is linear in
log duration.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    HOUR,
    MINUTE,
    has_plausible_duration,
    iso_weekday,
    trip_seconds,
)
from cabledger.functions.money import has_plausible_distance
from cabledger.operators.zones import has_route
from cabledger.storage import materialize

CATEGORICAL_FEATURES = ("service_type", "hour_of_traffic", "origin", "destination")
DISTANCE_TERMS = ("log_miles", "log_miles_squared")
HASHED_FEATURES = 2**14


def prepare_duration_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with both zone ids and plausible distance and duration; add ``actual_seconds``."""
    is_valid = has_route() & has_plausible_distance() & has_plausible_duration()
    return trips.filter(is_valid).withColumn("actual_seconds", trip_seconds())


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Train on :func:`prepare_duration_trips` output and save to ``path``, which must not exist.

    Trips are scanned once and averaged per combination of categorical features. The optimiser
    iterates over those averages, whose count is bounded by the number of zones rather than trips.
    """
    averages = (
        _with_features(trips)
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(
            F.count("*").alias("weight"),
            F.avg(F.log("actual_seconds")).alias("label"),
            *(F.avg(term).alias(term) for term in DISTANCE_TERMS),
        )
    )
    averages = materialize(averages, "duration-averages")
    num_examples = averages.agg(F.sum("weight")).first()[0]
    if not num_examples:
        raise ValueError("there are no trips to learn from")
    stages = [
        FeatureHasher(
            inputCols=[*CATEGORICAL_FEATURES, *DISTANCE_TERMS],
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        ),
        LinearRegression(
            weightCol="weight",
            regParam=10 / num_examples,
            standardization=False,
            tol=1e-3,
        ),
    ]
    Pipeline(stages=stages).fit(averages).save(path)


def with_predicted_seconds(trips: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``predicted_seconds`` to trips with a positive distance."""
    predicted_seconds = F.greatest(
        F.least(F.exp("prediction"), F.lit(3 * HOUR)), F.lit(MINUTE)
    )
    scored = PipelineModel.load(path).transform(_with_features(trips))
    return scored.select(*trips.columns, predicted_seconds.alias("predicted_seconds"))


def _with_features(trips: DataFrame) -> DataFrame:
    day_type = F.when(iso_weekday("pickup_datetime") <= 5, "weekday").otherwise(
        "weekend"
    )
    log_miles = F.log("trip_distance")
    return trips.withColumns(
        {
            "hour_of_traffic": F.concat_ws(" ", day_type, F.hour("pickup_datetime")),
            "origin": F.col("pulocationid").cast("string"),
            "destination": F.col("dolocationid").cast("string"),
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
        }
    )
