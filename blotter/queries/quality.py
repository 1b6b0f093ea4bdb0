"""Data quality queries covering missing, duplicate, malformed and rejected records."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import (
    cleaning,
    consistency,
    facts,
    file_checks,
    linkage,
    quality,
    sampling,
    sketches,
    spelling,
)
from blotter.queries import tables
from blotter.scratch import Workspace, materialize

PREVIEW_COLUMNS = (
    "event_year",
    "month_name",
    "event_hour",
    "time_band",
    "offense",
    "neighborhood",
)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landing file for header drift and for blank, short and long lines."""
    return file_checks.audit_files(tables.table(spark, data_dir, "landing_lines"))


def landing_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each landing file."""
    return file_checks.infer_column_types(
        tables.table(spark, data_dir, "landing_lines")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and columns of the raw table, the fact table and the analysis subset."""
    counts_df = tables.counts(spark, data_dir)
    return quality.profile_tables(
        {
            "raw": tables.read_incidents(spark, data_dir),
            "fact": counts_df,
            "analysis": facts.filter_department(counts_df),
        }
    )


def filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows kept and removed by the department filter."""
    counts_df = tables.counts(spark, data_dir)
    return quality.measure_filter_impact(counts_df, facts.is_in_department(counts_df))


def preview_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five clean rows."""
    return quality.preview(
        tables.clean(spark, data_dir, needed=PREVIEW_COLUMNS), PREVIEW_COLUMNS
    )


def preview_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of twenty fact rows."""
    return quality.preview(tables.counts(spark, data_dir), k=20)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column after deduplication."""
    return quality.profile_nulls(tables.read_incidents(spark, data_dir))


def missing_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing-value markers used in each column."""
    return quality.profile_missing_markers(tables.read_incidents(spark, data_dir))


def rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step."""
    return quality.build_rejection_funnel(
        tables.read_incidents(spark, data_dir), tables.CLEANING_SPEC
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning."""
    return quality.summarize_cleaning(
        tables.read_incidents(spark, data_dir), tables.CLEANING_SPEC
    )


def rule_failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per combination of failed validation rules."""
    return quality.count_rule_failure_combinations(
        tables.read_incidents(spark, data_dir), tables.CLEANING_SPEC
    )


def jurisdiction_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each jurisdiction's rejection rate and most common rejection reason."""
    return quality.build_jurisdiction_scorecard(
        tables.read_incidents(spark, data_dir), tables.CLEANING_SPEC
    )


def attempt_flag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each offense's attempt rate is to unparseable flags."""
    return quality.compute_attempt_flag_sensitivity(
        tables.read_incidents(spark, data_dir), tables.CLEANING_SPEC
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs and the columns in which their rows conflict."""
    return quality.find_duplicate_event_ids(tables.read_incidents(spark, data_dir))


def link_reentered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate clean incidents that describe the same event under different IDs."""
    return linkage.link_near_duplicates(tables.clean(spark, data_dir))


def neighborhood_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the common spelling for each rare neighborhood name that has a close match."""
    return spelling.suggest_spelling_fixes(tables.read_incidents(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% random sample of clean rows, stratified by jurisdiction."""
    strata_df = tables.clean(spark, data_dir, needed=["jurisdiction"]).select(
        "event_id", "jurisdiction"
    )
    with Workspace(spark, "strata") as workspace:
        sampled_ids_df = materialize(
            sampling.stratified_sample(workspace.store(strata_df)).drop("jurisdiction"),
            "drawn-ids",
        )
    raw_df = tables.read_incidents(spark, data_dir).join(
        sampled_ids_df, "event_id", "left_semi"
    )
    return cleaning.clean_incidents(raw_df, tables.CLEANING_SPEC).join(
        sampled_ids_df, "event_id"
    )


def implausible_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean incidents with two values that are individually valid but rarely co-occur."""
    required_columns = {name for pair in consistency.VALUE_PAIRS for name in pair}
    return consistency.find_implausible_pairs(
        tables.clean(spark, data_dir, required_columns)
    )


def yearly_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the distribution of each categorical column."""
    return consistency.category_drift(
        tables.clean(spark, data_dir, needed=consistency.DRIFT_COLUMNS)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated values and estimate the cardinality of each raw column."""
    return sketches.estimate_column_cardinality(tables.read_incidents(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per jurisdiction and year across the raw table and the feed."""
    return sketches.estimate_distinct_events(
        tables.CLEANING_SPEC,
        tables.read_incidents(spark, data_dir),
        tables.feed(spark, data_dir),
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay quantiles per jurisdiction, in days since the start of the event's month."""
    return sketches.compute_delay_quantiles(
        tables.feed(spark, data_dir), tables.CLEANING_SPEC
    )
