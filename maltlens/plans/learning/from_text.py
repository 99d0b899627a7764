"""Predict a review's style and score from its text, to impute missing values and detect errors.

Terms are hashed into a fixed number of features, so a model's size doesn't grow with the corpus.
"""

import logging

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    pmod,
    transform,
)

from maltlens.functions.numbers import clamp_score, valid_score_or_null
from maltlens.operators.naive_bayes import classify, count_features
from maltlens.operators.sizing import spread
from maltlens.plans.learning.holdout import is_validation_row, held_out
from maltlens.plans.text.tokens import Tokenizer
from maltlens.sources.scratch import materialize

log = logging.getLogger(__name__)

_NUM_FEATURES = 1 << 15
# Candidate additive smoothing values for the style model.
_SMOOTHING_GRID = [0.003, 0.01, 0.03, 0.1, 0.3, 1.0]
# The score model has converged when the relative improvement in its loss falls below this value.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1_000


def _build_examples(
    reviews: DataFrame, tokenizer: Tokenizer, target: Column
) -> DataFrame:
    texts = reviews.select("review_id", held_out(), target.alias("target"), "text")
    return tokenizer.term_lists(spread(texts))


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("held_out") & col("target").isNotNull())


def _format_predictions(
    predictions: DataFrame, prediction: Column, *output_cols: str
) -> DataFrame:
    rows = predictions.select("review_id", "held_out", "target", prediction)
    return rows.toDF("review_id", "held_out", *output_cols)


def _tune_smoothing(training: DataFrame) -> float:
    """Grid-search for the smoothing value with the highest accuracy on the validation split."""
    feature_counts = count_features(
        training.filter(~is_validation_row()), _NUM_FEATURES
    )
    validation = training.filter(is_validation_row()).withColumn(
        "smoothing", explode(lit(_SMOOTHING_GRID))
    )
    correct_count = count_if(col("predicted") == col("target"))
    correct_by_smoothing = dict(
        classify(validation, feature_counts)
        .groupBy("smoothing")
        .agg(correct_count)
        .collect()
    )
    return max(
        _SMOOTHING_GRID, key=lambda smoothing: correct_by_smoothing.get(smoothing, 0)
    )


def predict_styles(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute each review's `predicted_style` using multinomial naive Bayes.

    Predictions are null without training data. The features don't depend on the number of styles.
    """
    feature_indices = array_distinct(
        transform("terms", lambda term: pmod(F.hash(term), _NUM_FEATURES))
    )
    examples = _build_examples(reviews, tokenizer, col("beer_style"))
    examples = materialize(
        examples.withColumn("indices", feature_indices).drop("terms")
    )
    training = _filter_training_rows(examples)
    with_smoothing = examples.withColumn("smoothing", lit(_tune_smoothing(training)))
    predictions = classify(with_smoothing, count_features(training, _NUM_FEATURES))
    return _format_predictions(
        predictions, col("predicted"), "beer_style", "predicted_style"
    )


def predict_scores(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute each review's `predicted_score` by ridge regression; null without training data."""
    output_cols = ("score", "predicted_score")
    examples = materialize(
        _build_examples(reviews, tokenizer, valid_score_or_null(col("ba_score")))
    )
    training_count = _filter_training_rows(examples).count()
    if training_count == 0:
        return _format_predictions(examples, lit(None).cast("double"), *output_cols)

    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    examples = hashing_tf.transform(examples)
    # The loss is a mean, so dividing regParam by the row count keeps each term's prior the same
    # at any corpus size.
    regression = LinearRegression(
        labelCol="target",
        regParam=20 / training_count,
        standardization=False,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(_filter_training_rows(examples))
    iterations = model.summary.totalIterations
    if iterations >= _MAX_ITERATIONS:
        raise RuntimeError(f"the score model did not settle in {iterations} iterations")
    log.info("the score model settled in %d iterations", iterations)
    return _format_predictions(
        model.transform(examples), clamp_score(col("prediction")), *output_cols
    )
