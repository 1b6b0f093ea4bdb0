"""Readers for the tables in a data directory, each stored as ``<name>.parquet``.

``incidents``          raw events, with every column as a string
``archive_incidents``  an older raw extract with only the required columns
``incident_feed``      later reports, each the full record of a new or corrected event
``incident_counts``    fact rows, in which a combination of dimensions may repeat
``landing_lines``      one row per landing file line: ``file_name``, ``line_no`` and ``line``
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean_incidents
from blotter.operators.facts import filter_department
from blotter.sources.parquet import read_parquet
from blotter.spec import CleaningSpec

# The tables were extracted in 2025, so validation is pinned to that year regardless of the run date.
CLEANING_SPEC = CleaningSpec(as_of_year=2025)


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, get_table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "incidents")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "incident_feed")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "incident_counts")


def read_capital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact rows for the department under analysis."""
    return filter_department(counts(spark, data_dir))


def clean(
    spark: SparkSession, data_dir: str, needed: Collection[str] | None = None
) -> DataFrame:
    """Return the cleaned incidents with at least the validated columns and those in ``needed``."""
    return clean_incidents(read_incidents(spark, data_dir), CLEANING_SPEC, needed)
