"""Queries that run individual loading and cleaning steps, to show the effect of each in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.text import map_values
from blotter.operators import cleaning, dedup, file_checks, frames
from blotter.queries import tables
from blotter.scratch import make_scratch_path
from blotter.sources import parquet
from blotter.vocabulary import INCIDENT_HEADERS


def landing_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landing file's cleaned header names to column names. Unknown headers map to null."""
    headers_df = file_checks.explode_header_columns(
        file_checks.extract_file_headers(tables.table(spark, data_dir, "landing_lines"))
    )
    return headers_df.withColumn(
        "column_name", map_values("header_name", INCIDENT_HEADERS)
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact rows to a Parquet table partitioned by year and read them back."""
    counts_df = tables.counts(spark, data_dir)
    path = make_scratch_path(spark, "yearly-counts")
    parquet.write_parquet(counts_df, path, partition_by=["event_year"])
    return parquet.read_parquet(spark, path, counts_df.schema).select(
        *counts_df.columns
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incidents unchanged."""
    return tables.read_incidents(spark, data_dir)


def union_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw incidents with the archive, filling columns missing from the archive with null."""
    archive_df = tables.table(spark, data_dir, "archive_incidents")
    string_archive_df = archive_df.select(
        *[col(name).cast("string") for name in archive_df.columns]
    )
    return frames.union_parts(tables.read_incidents(spark, data_dir), string_archive_df)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw incidents by event ID."""
    return dedup.dedup_by_key(tables.read_incidents(spark, data_dir))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the archive, which has no IDs."""
    return dedup.dedup_exact(tables.table(spark, data_dir, "archive_incidents"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the raw incidents with null."""
    return cleaning.sentinel_to_null(tables.read_incidents(spark, data_dir))


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw incidents that have values in all five required columns."""
    return cleaning.require_not_null(tables.read_incidents(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers with null, then fill missing weekdays and attempt flags with defaults."""
    return cleaning.fill_defaults(sentinel_to_null(spark, data_dir))


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the categorical columns of the raw incidents."""
    return cleaning.standardize_text(tables.read_incidents(spark, data_dir))


def normalize_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the attempt flag of the raw incidents to ``SI`` or ``NO``."""
    return cleaning.normalize_flag(tables.read_incidents(spark, data_dir))


def filter_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw incidents within the valid year range."""
    return cleaning.filter_year_window(
        tables.read_incidents(spark, data_dir), tables.CLEANING_SPEC.years
    )


def filter_month_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw incidents with a valid month name."""
    return cleaning.filter_month_domain(tables.read_incidents(spark, data_dir))


def filter_hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw incidents with an hour from 0 to 23."""
    return cleaning.filter_hour_range(tables.read_incidents(spark, data_dir))


def add_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hour of the raw incidents as a number and add the time band where the hour is valid."""
    return cleaning.add_time_band(
        cleaning.parse_numbers(tables.read_incidents(spark, data_dir), ["event_hour"])
    )


def filter_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for the capital department."""
    return tables.read_capital_counts(spark, data_dir)
