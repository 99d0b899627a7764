"""Deterministic holdout and validation splits for evaluating models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod


def held_out() -> Column:
    """Flag one in five review ids as the holdout set, which is scored but never trained on."""
    return (col("review_id") % 5 == 0).alias("held_out")


def is_validation_row() -> Column:
    """Flag a quarter of the training reviews as the validation set for hyperparameter tuning."""
    return pmod("review_id", 5) == 1
