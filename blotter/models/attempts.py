"""Predict the probability that an incident is attempted rather than completed."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, exp, greatest, least, lit, unwrap_udt

from blotter.functions.ratios import total
from blotter.models.features import build_weighted_examples, with_features
from blotter.vocabulary import YES

PREDICTORS = ("offense", "robbery_victim", "theft_victim", "time_band", "neighborhood")

# Precision of the normal prior on each coefficient, which shrinks rare categories toward the overall rate.
_PRIOR_PRECISION = 3.0
_MAX_ITERATIONS = 20
_MIN_PROBABILITY = 1e-6


def predict_attempt_probabilities(
    training_df: DataFrame,
    scoring_df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Add ``attempt_probability`` to ``scoring_df``, using a logistic regression fit on the cleaned ``training_df``.

    The probability is strictly between 0 and 1. If the training data is empty or has only one class,
    every row gets the same probability, from Laplace's rule of succession.
    """
    labeled_df = training_df.withColumn(
        "label", (col("attempted") == YES).cast("double")
    )
    examples_df = build_weighted_examples(labeled_df, predictors, "label")
    row_count, attempt_count = examples_df.agg(
        total("weight"), total(col("weight") * col("label"))
    ).first()
    if attempt_count in (0, row_count):
        return scoring_df.withColumn(
            "attempt_probability", lit((attempt_count + 1) / (row_count + 2))
        )

    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(with_features(examples_df, predictors))

    # Send only the coefficients to the executors. The model keeps a reference to its training session,
    # which cannot be serialized once that session has observed metrics.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    log_odds = aggregate(
        unwrap_udt("terms")["values"],
        lit(model.intercept),
        lambda acc, term: acc + term,
    )
    probability = 1 / (1 + exp(-log_odds))
    clipped_probability = greatest(
        least(probability, lit(1 - _MIN_PROBABILITY)), lit(_MIN_PROBABILITY)
    )
    terms_df = scaler.transform(with_features(scoring_df, predictors))
    return terms_df.select(
        *scoring_df.columns, clipped_probability.alias("attempt_probability")
    )
