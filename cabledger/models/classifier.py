"""Logistic regression on categorical features, shared by the tip and payment models."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.storage import materialize

HASHED_FEATURES = 2**14


def fit_classifier(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> PipelineModel:
    """Fit a classifier for a boolean ``label`` on low-cardinality categorical features.

    All rows are used but scanned only once: they are counted per combination of features and
    label, and the optimiser iterates over those counts. Features are hashed, so null or unseen
    values do not contribute to a prediction.
    """
    counts = (
        _with_features(df, features)
        .groupBy(*features, label.cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    counts = materialize(counts, "trait-counts")
    num_examples = counts.agg(F.sum("weight")).first()[0]
    if not num_examples:
        raise ValueError("there are no trips to learn from")
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        # Use a fixed prior per coefficient, so regularization weakens as the training set grows.
        LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=3 / num_examples,
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(counts)


def with_probability(
    df: DataFrame, features: Mapping[str, Column], model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(_with_features(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def log2_bucket(column: str) -> Column:
    """Bucket positive values by the floor of their base-2 logarithm; return null otherwise."""
    return F.floor(F.log2(column))


def _with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {name: feature.cast("string") for name, feature in features.items()}
    )
