"""Queries that train a model. Predictions are made on years held out from training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, trim

from blotter.models import attempts, clusters, forecast, offenses
from blotter.operators import cleaning, dedup
from blotter.operators.nowcast import compute_nowcast
from blotter.queries import tables
from blotter.scratch import materialize

# The last complete year in the extract, and the first year scored by the attempt model.
TEST_YEAR = 2024
FIRST_SCORED_YEAR = 2022


def predict_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each incident was only an attempt, training on years before ``FIRST_SCORED_YEAR``."""
    columns = ["event_id", "event_year", "attempted", *attempts.PREDICTORS]
    clean_df = materialize(
        tables.clean(spark, data_dir, needed=columns).select(*columns), "attempts"
    )
    is_scored_year = col("event_year") >= FIRST_SCORED_YEAR
    scored_df = attempts.predict_attempt_probabilities(
        clean_df.filter(~is_scored_year),
        clean_df.filter(is_scored_year & isnotnull("event_id")),
    )
    return scored_df.select("event_id", "attempted", "attempt_probability")


def impute_missing_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the offense for events that lack one, and for the test year's events for evaluation."""
    events_df = dedup.deduplicate(
        tables.read_incidents(spark, data_dir), needed=["offense", *offenses.PREDICTORS]
    )
    in_test_year = trim("event_year").eqNullSafe(str(TEST_YEAR))
    events_df = cleaning.standardize_rows(
        events_df.withColumn("in_test_year", in_test_year), tables.CLEANING_SPEC
    )
    events_df = events_df.select(
        "event_id", "offense", "in_test_year", *offenses.PREDICTORS
    ).dropna(subset="event_id")
    events_df = materialize(events_df, "offenses")
    needs_prediction = col("in_test_year") | isnull("offense")
    predictions_df = offenses.predict_offenses(
        events_df.filter(~needs_prediction), events_df.filter(needs_prediction)
    )
    return predictions_df.select(
        "event_id", col("offense").alias("stated_offense"), "predicted_offense"
    )


def forecast_neighborhood_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly counts per neighborhood for the test year, training on prior years."""
    return forecast.forecast_year(
        tables.read_capital_counts(spark, data_dir),
        TEST_YEAR,
        tables.CLEANING_SPEC.years[0],
    )


def cluster_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighborhoods into five clusters by their offense and time-of-day distributions."""
    return clusters.cluster_neighborhoods(tables.read_capital_counts(spark, data_dir))


def nowcast_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current year's monthly totals per neighborhood, adjusted for reporting delay."""
    return compute_nowcast(
        tables.read_incidents(spark, data_dir),
        tables.feed(spark, data_dir),
        tables.CLEANING_SPEC,
    )
