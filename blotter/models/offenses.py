"""Predict the most likely offense for incidents where it is missing.

The model is naive Bayes, computed from a table of counts. Each offense has a base score, which assumes it
never co-occurred with any of a row's feature values, plus a gain for each value it did co-occur with.

A value such as "not attempted" co-occurs with nearly every offense, so a plain join on the values would be
close to a cross join of rows and offenses. Instead, offenses are ranked per value, and a row is joined only
to the top of its ranked lists (the threshold algorithm of Fagin, Lotem and Naor, 2001). The next entries give
an upper bound on all other offenses' scores, and a row is searched deeper only if one of those could still win.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    row_number,
    struct,
)

from blotter.functions.text import quoted
from blotter.models.features import build_weighted_examples
from blotter.operators.frames import join_skewed_aggregate, union_parts
from blotter.scratch import materialize

PREDICTORS = (
    "robbery_victim",
    "theft_victim",
    "time_band",
    "neighborhood",
    "attempted",
)

_SMOOTHING = 0.5
# Number of offenses read from each ranked list in the first pass, and the growth factor for each later pass.
_FIRST_DEPTH, _DEEPER = 32, 8
_FEATURE_KEYS = ["predictor", "value"]


@dataclass(frozen=True)
class OffenseModel:
    """Naive Bayes model with base scores per offense (``bases``) and ``gains`` per feature value and offense.

    ``fallback`` is the row with the highest base score. A combination is a row whose only column,
    ``_values``, is an array with one string per predictor.
    """

    bases: DataFrame
    gains: DataFrame
    fallback: Row
    n_predictors: int
    longest_list: int

    @classmethod
    def fit(
        cls, training_df: DataFrame, predictors: Sequence[str] = PREDICTORS
    ) -> "OffenseModel | None":
        """Fit on the rows with a non-null offense, using one class per offense. Return None if there are no such rows."""
        examples_df = build_weighted_examples(
            training_df.dropna(subset=["offense"]), predictors, "offense"
        )
        features_df = examples_df.select(
            "offense", "weight", posexplode(_values(predictors)).alias(*_FEATURE_KEYS)
        )
        counts_df = materialize(
            features_df.groupBy(*_FEATURE_KEYS, "offense").agg(
                F.sum("weight").alias("rows")
            ),
            "offense-counts",
        )

        stat_exprs = count("*").alias("n_values"), F.max("count").alias("longest")
        predictor_stats = (
            counts_df.groupBy(*_FEATURE_KEYS)
            .count()
            .groupBy("predictor")
            .agg(*stat_exprs)
            .collect()
        )
        unseen_log_prob = sum(
            math.log(_SMOOTHING) - log(col("rows") + _SMOOTHING * stats.n_values)
            for stats in predictor_stats
        )
        totals_df = examples_df.groupBy("offense").agg(F.sum("weight").alias("rows"))
        bases_df = totals_df.select(
            "offense", _to_decimal(log("rows") + unseen_log_prob).alias("base")
        )
        fallback = bases_df.orderBy(desc("base"), "offense").first()
        if fallback is None:
            return None
        gains_df = counts_df.select(
            *_FEATURE_KEYS,
            "offense",
            _to_decimal(log1p(col("rows") / _SMOOTHING)).alias("gain")
        )
        return cls(
            bases_df,
            gains_df,
            fallback,
            len(predictors),
            max((stats.longest for stats in predictor_stats), default=0),
        )

    def winners(self, combinations: DataFrame) -> DataFrame:
        """Return ``(_values, predicted_offense)`` for distinct combinations, identical to scoring every offense."""
        resolved_dfs, depth = [], _FIRST_DEPTH
        while depth < self.longest_list:
            predictions_df = materialize(
                self.leaders(combinations, depth), "offense-leaders"
            )
            resolved_dfs.append(predictions_df.filter("is_certain"))
            combinations = predictions_df.filter("NOT is_certain").select("_values")
            depth = depth * _DEEPER
        remaining_df = self._best(
            combinations,
            _explode_features(combinations).join(self.gains, _FEATURE_KEYS),
        )
        return union_parts(*resolved_dfs, remaining_df).select(
            "_values", "predicted_offense"
        )

    def leaders(self, combinations: DataFrame, depth: int) -> DataFrame:
        """Return each combination's best offense in the top ``depth`` of its lists; ``is_certain`` marks it as final."""
        # A score exceeds the highest base score by the mean of these margins. An unlisted offense's margin is at most 0.
        margin = self.n_predictors * col("gain") + col("base") - self.fallback.base
        rank = row_number().over(
            Window.partitionBy(*_FEATURE_KEYS).orderBy(desc("lead"), "offense")
        )
        ranked_df = (
            join_skewed_aggregate(self.gains, self.bases, ["offense"])
            .withColumn("lead", margin)
            .withColumn("place", rank)
        )
        top_ranked_df = materialize(
            ranked_df.filter(col("place") <= depth + 1), "offense-heads"
        )

        matched_df = _explode_features(combinations).join(top_ranked_df, _FEATURE_KEYS)
        candidates_df = matched_df.filter(col("place") <= depth).select(
            "_values", "offense"
        )
        candidates_df = candidates_df.union(
            combinations.select("_values", lit(self.fallback.offense))
        ).distinct()
        best_df = self._best(
            combinations,
            _explode_features(candidates_df).join(
                self.gains, [*_FEATURE_KEYS, "offense"]
            ),
        )

        upper_bound = F.sum(greatest("lead", lit(0))).alias("reach")
        bounds_df = (
            matched_df.filter(col("place") > depth).groupBy("_values").agg(upper_bound)
        )
        is_certain = isnull("reach") | (
            self.n_predictors * (col("score") - self.fallback.base) > col("reach")
        )
        return best_df.join(bounds_df, "_values", "left").select(
            "_values", "predicted_offense", is_certain.alias("is_certain")
        )

    def _best(self, combinations: DataFrame, gains_df: DataFrame) -> DataFrame:
        # Of the offenses that share no value with a combination, only the one with the highest base score can win.
        candidates_df = gains_df.select("_values", "offense", "gain").union(
            combinations.select(
                "_values", lit(self.fallback.offense), _to_decimal(lit(0))
            )
        )
        totals_df = candidates_df.groupBy("_values", "offense").agg(
            F.sum("gain").alias("gain")
        )
        scores_df = join_skewed_aggregate(
            totals_df, self.bases, ["offense"]
        ).withColumn("score", col("gain") + col("base"))
        best_offense = min_by("offense", struct(-col("score"), "offense"))
        return scores_df.groupBy("_values").agg(
            best_offense.alias("predicted_offense"), F.max("score").alias("score")
        )


def predict_offenses(
    training_df: DataFrame,
    unlabeled_df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Add ``predicted_offense`` to ``unlabeled_df``. It is null only if ``training_df`` has no labeled rows.

    Each distinct combination of values is scored once. Ties go to the first offense in code point order.
    """
    model = OffenseModel.fit(training_df, predictors)
    if model is None:
        return unlabeled_df.withColumn("predicted_offense", lit(None).cast("string"))
    keyed_df = unlabeled_df.withColumn("_values", _values(predictors))
    return join_skewed_aggregate(
        keyed_df, model.winners(keyed_df.select("_values").distinct()), ["_values"]
    ).drop("_values")


def _values(predictors: Sequence[str]) -> Column:
    return array(
        *[coalesce(col(quoted(name)).cast("string"), lit("")) for name in predictors]
    )


def _explode_features(combinations: DataFrame) -> DataFrame:
    return combinations.select("*", posexplode("_values").alias(*_FEATURE_KEYS))


def _to_decimal(score: Column) -> Column:
    """Cast a score to decimal so that sums are exact and row order cannot affect tie-breaking."""
    return score.cast("decimal(18, 10)")
