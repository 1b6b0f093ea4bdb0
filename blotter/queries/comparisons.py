"""Queries that compare departments, neighborhoods and offenses. Most cover the capital only."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import (
    balancing,
    breakdowns,
    cleaning,
    dedup,
    facts,
    panels,
    series,
    summaries,
)
from blotter.queries import tables
from blotter.queries.tables import CLEANING_SPEC, read_capital_counts


def department_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each department."""
    return summaries.summarize_departments(tables.counts(spark, data_dir))


def department_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly trend, including both spellings of September."""
    group_cols = ["department"]
    return series.linear_trend(
        series.build_monthly_series(
            tables.counts(spark, data_dir), group_cols, years=CLEANING_SPEC.years
        ),
        group_cols,
    )


def jurisdiction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rollup of counts and attempt rates, from the national total down to neighborhood and offense."""
    return summaries.rollup_hierarchy(tables.counts(spark, data_dir))


def patrol_priority_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's top three weekday and time band combinations by incident count."""
    return breakdowns.patrol_priority_slots(read_capital_counts(spark, data_dir))


def top_offenses_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's top three offenses and how over-represented they are."""
    return breakdowns.top_offenses_per_neighborhood(
        read_capital_counts(spark, data_dir)
    )


def adjusted_attempt_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's attempt rate, adjusted for its offense mix."""
    return breakdowns.adjusted_attempt_rates(read_capital_counts(spark, data_dir))


def victim_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return robbery and theft counts per victim type and year."""
    return breakdowns.victim_breakdown(read_capital_counts(spark, data_dir))


def hourly_offense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's distribution by hour of day."""
    clean_df = tables.clean(spark, data_dir, needed=["department", "attempted"])
    return breakdowns.hourly_offense_profile(facts.filter_department(clean_df))


def approx_frequent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhood, offense and hour combinations with at least 0.1% of incidents."""
    return breakdowns.frequent_hotspots(
        facts.filter_department(tables.clean(spark, data_dir, needed=["department"]))
    )


def neighborhood_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's yearly rank, rank change and top-ten streak."""
    return panels.compute_rank_changes(read_capital_counts(spark, data_dir))


def neighborhood_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's gap-filled monthly series with rolling 12-month totals and year-over-year change."""
    return panels.compute_rolling_totals(
        read_capital_counts(spark, data_dir), CLEANING_SPEC.years
    )


def neighborhood_offense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend for each neighborhood and offense."""
    return panels.fit_panel_trends(
        read_capital_counts(spark, data_dir), CLEANING_SPEC.years
    )


def monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a neighborhood's count far exceeds its trailing 12-month baseline."""
    return panels.detect_monthly_spikes(
        read_capital_counts(spark, data_dir), CLEANING_SPEC.years
    )


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offense's seasonal index by calendar month, relative to its average."""
    return panels.compute_seasonal_index(
        read_capital_counts(spark, data_dir), CLEANING_SPEC.years
    )


def expected_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected incident counts per neighborhood, offense and time band."""
    return balancing.expected_counts(read_capital_counts(spark, data_dir))


def allocate_unplaced_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per jurisdiction and neighborhood, allocating events that are missing one of the two."""
    events_df = dedup.deduplicate(
        tables.read_incidents(spark, data_dir),
        needed=["department", "jurisdiction", "neighborhood"],
    )
    return balancing.allocate_missing_locations(
        facts.filter_department(cleaning.standardize(events_df, CLEANING_SPEC))
    )
