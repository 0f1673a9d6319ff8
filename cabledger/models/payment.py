"""Card or cash imputation for manually entered trips with a missing payment type."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.feeds import CARD_PAYMENT, CASH_PAYMENT
from cabledger.models.classifier import log2_bucket, fit_classifier, with_probability


def is_card_or_cash() -> Column:
    """Return whether the payment type is card or cash, the two classes the model predicts."""
    return F.col("payment_type").isin(CARD_PAYMENT, CASH_PAYMENT)


def train_payment_model(trips: DataFrame, path: str) -> None:
    """Train on card and cash trips and save the model to ``path``, which must not exist."""
    is_card = F.col("payment_type") == CARD_PAYMENT
    fit_classifier(trips.filter(is_card_or_cash()), _build_features(), is_card).save(
        path
    )


def with_predicted_payment(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_payment_type`` (card or cash), even for trips with null features."""
    prediction = F.when(F.col("card_chance") >= 0.5, CARD_PAYMENT).otherwise(
        CASH_PAYMENT
    )
    scored = with_probability(
        trips, _build_features(), PipelineModel.load(path), "card_chance"
    )
    return scored.select(*trips.columns, prediction.alias("predicted_payment_type"))


def _build_features() -> dict[str, Column]:
    return {
        "service": F.col("service_type"),
        "tip_sign": F.signum("tip_amount").cast("int"),
        "origin": F.col("pulocationid"),
        "is_daytime": F.hour("pickup_datetime").between(6, 19),
        "fare_band": log2_bucket("fare_amount"),
    }
