"""Models trained on scores alone: sub-score regression and per-reviewer score prediction."""

import math
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    monotonically_increasing_id,
    trim,
    when,
    zeroifnull,
)

from maltlens.functions import footers
from maltlens.functions.keys import beer_key
from maltlens.functions.numbers import (
    clamp_score,
    parse_plain_decimal,
    valid_score_or_null,
)
from maltlens.operators.joins import salted_join
from maltlens.operators.ranking import keep_last
from maltlens.plans.learning.holdout import held_out
from maltlens.sources.schemas import SUBSCORES
from maltlens.sources.scratch import IterationCheckpointer, materialize

# Regularization: each effect is shrunk towards 0 as if it had this many extra average scores.
_PRIOR_WEIGHTS = {"beer": 1.0, "reviewer": 2.0}
# Fitting stops when an iteration lowers the training RMSE by at most this many score points.
_TOLERANCE = 1e-3


def subscore_weights(reviews: DataFrame) -> DataFrame:
    """Fit the least-squares intercept and weights that predict `ba_score` from the five sub-scores.

    A single aggregation builds the normal equations. Their minimum-norm solution exists even when
    sub-scores are constant or collinear.
    """
    parsed = reviews.withColumns(
        {name: parse_plain_decimal(trim(name)) for name in SUBSCORES}
    )
    score_cols = [*SUBSCORES, "ba_score"]
    is_valid = reduce(
        and_, (valid_score_or_null(col(name)).isNotNull() for name in score_cols)
    )
    # A null intercept excludes a review from every sum. A filter would parse each number again.
    design_matrix = parsed.select(when(is_valid, 1.0).alias("intercept"), *score_cols)
    feature_cols = design_matrix.columns[:-1]
    cross_products = design_matrix.selectExpr(
        *(
            f"coalesce(sum(intercept * {a} * {b}), 0)"
            for a in feature_cols
            for b in design_matrix.columns
        )
    )
    moments = np.array(cross_products.first()).reshape(len(feature_cols), -1)
    review_count = int(moments[0, 0])
    weights = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-13)[0]
    report = {
        "feature": feature_cols,
        "weight": pa.array(weights, mask=np.full(len(feature_cols), review_count == 0)),
        "reviews_used": [review_count] * len(feature_cols),
    }
    return reviews.sparkSession.createDataFrame(pa.table(report))


def _shuffle_join(ratings: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join without broadcast: dimensions grow with the data and are joined every iteration."""
    return salted_join(ratings, dimension, [key], "left", strategy="shuffle_hash")


def _with_beer_surrogate_keys(ratings: DataFrame) -> DataFrame:
    """Replace the four-field `beer` key with an integer, which is far cheaper to shuffle."""
    surrogate_keys = (
        ratings.select("beer")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    keyed_ratings = _shuffle_join(ratings, materialize(surrogate_keys), "beer")
    return materialize(keyed_ratings.drop("beer").withColumnRenamed("number", "beer"))


def predict_personal_scores(reviews: DataFrame) -> DataFrame:
    """Compute `predicted_score` for the latest review per reviewer and beer, from scores alone.

    A score is modelled as the global mean plus a beer effect and a reviewer effect (the baseline
    predictor of Koren 2010), fitted by alternating least squares until the training RMSE converges.
    The effect of an unseen beer or reviewer is zero.
    """
    reviewer = footers.reviewer(col("text")).alias("reviewer")
    scored_reviews = reviews.filter(valid_score_or_null(col("ba_score")).isNotNull())
    all_ratings = scored_reviews.select(
        "review_id", reviewer, held_out(), "ba_score", beer_key()
    )
    latest_ratings = materialize(
        keep_last(all_ratings.dropna(), ["reviewer", "beer"], ["review_id"])
    )
    ratings = _with_beer_surrogate_keys(latest_ratings)
    training = ratings.filter(~col("held_out"))
    global_mean = lit(training.agg(avg("ba_score")).first()[0]).cast("double")

    def predict(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
        prediction = global_mean
        for factor, effect in effects.items():
            df = _shuffle_join(df, effect.select(factor, f"{factor}_effect"), factor)
            prediction += zeroifnull(f"{factor}_effect")
        return df.withColumn("prediction", prediction)

    effects: dict[str, DataFrame] = {}
    checkpointers = {
        factor: IterationCheckpointer(reviews.sparkSession) for factor in _PRIOR_WEIGHTS
    }
    residual = col("ba_score") - col("prediction")
    rmse = improvement = math.inf
    while improvement > _TOLERANCE:
        for factor, prior_weight in _PRIOR_WEIGHTS.items():
            effects.pop(factor, None)
            count = F.count("*")
            residual_sum = F.sum(residual)
            shrunk_effect = residual_sum / (count + prior_weight)
            squared_error = (
                F.sum(residual**2)
                - 2 * shrunk_effect * residual_sum
                + count * shrunk_effect**2
            )
            aggregates = (
                shrunk_effect.alias(f"{factor}_effect"),
                count.alias("n"),
                squared_error.alias("squares"),
            )
            fitted_effects = predict(training, effects).groupBy(factor).agg(*aggregates)
            effects[factor] = checkpointers[factor].store(fitted_effects)
        mse = effects[factor].agg(F.sum("squares") / F.sum("n")).first()[0] or 0.0
        new_rmse = math.sqrt(max(mse, 0.0))
        rmse, improvement = new_rmse, rmse - new_rmse

    predicted_score = clamp_score(col("prediction")).alias("predicted_score")
    output_cols = ("review_id", "reviewer", "held_out", "ba_score")
    return predict(ratings, effects).select(*output_cols, predicted_score)
