"""Pipeline stages from landing files to export. Each overwrites one table and logs what it wrote.

Metrics are collected during the write. The one exception is the input row count of a shuffle, which is
needed up front to set the number of shuffle partitions. For Parquet tables it comes from the file footers.
"""

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blotter.operators.cleaning import (
    DUPLICATE,
    RULE_NAMES,
    standardize_rows,
    with_failed_rule,
)
from blotter.operators.column_types import describe_columns, cast_to_inferred_types
from blotter.operators.dedup import deduplicate
from blotter.operators.facts import build_incident_fact
from blotter.operators.quality import (
    label_removed_rows,
    null_counts,
    count_rows_by_rule,
)
from blotter.session import scale_shuffle_partitions
from blotter.sources.delimited import SEMICOLON_SEPARATED, read_source_files
from blotter.sources.exports import write_export
from blotter.sources.landing import discover_landing_files, read_landing_rows
from blotter.sources.parquet import read_parquet, write_parquet
from blotter.spec import CleaningSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Metrics of a cleaning run. ``null_counts`` are measured after deduplication and before validation."""

    rows_in: int
    rows_out: int
    removed_by_rule: dict[str, int]
    null_counts: dict[str, int]

    @property
    def removed_pct(self) -> float | None:
        return (
            100 * (self.rows_in - self.rows_out) / self.rows_in
            if self.rows_in
            else None
        )


def ingest(
    spark: SparkSession, landing_path: str, raw_path: str, pad_columns: bool = True
) -> int:
    """Overwrite the raw table with the unmodified rows of all landing files and return the row count."""
    landing_files = discover_landing_files(spark, landing_path)
    row_count = write_parquet(read_landing_rows(landing_files, pad_columns), raw_path)
    log.info(
        "Ingested %d rows from %d files into %s",
        row_count,
        landing_files.count,
        raw_path,
    )
    return row_count


def ingest_typed(spark: SparkSession, landing_path: str, raw_path: str) -> DataFrame:
    """Overwrite the raw table using column types inferred from all values, and return a column profile.

    Columns keep their cleaned header names. Nothing is written if no file has a header.
    """
    landing_files = discover_landing_files(spark, landing_path)
    typed_df = cast_to_inferred_types(
        read_source_files(landing_files, SEMICOLON_SEPARATED, {}).drop("file_name")
    )
    if typed_df.columns:
        row_count = write_parquet(typed_df, raw_path)
        log.info(
            "Ingested %d typed rows from %d files into %s",
            row_count,
            landing_files.count,
            raw_path,
        )
        typed_df = read_parquet(spark, raw_path)
    return describe_columns(
        typed_df,
        dict(zip(typed_df.columns, landing_files.columns(SEMICOLON_SEPARATED))),
    )


def write_clean_table(
    raw_df: DataFrame, clean_path: str, spec: CleaningSpec
) -> CleaningReport:
    """Clean ``raw_df``, overwrite the clean table and return a report of removed rows and missing values."""
    observation = Observation()
    validated_df = with_failed_rule(deduplicate(raw_df), spec).observe(
        observation,
        count("*").alias("events"),
        count_rows_by_rule().alias("rejected"),
        null_counts(raw_df.columns, spec.markers).alias("nulls"),
    )
    rows_in = raw_df.count()
    with scale_shuffle_partitions(raw_df.sparkSession, rows_in):
        rows_out = write_parquet(
            standardize_rows(
                validated_df.filter("rule_name IS NULL").drop("rule_name"), spec
            ),
            clean_path,
        )
    metrics = observation.get
    report = CleaningReport(
        rows_in=rows_in,
        rows_out=rows_out,
        removed_by_rule={
            DUPLICATE: rows_in - metrics["events"],
            **dict(zip(RULE_NAMES, metrics["rejected"])),
        },
        null_counts=dict(zip(raw_df.columns, metrics["nulls"])),
    )
    log.info(
        "Cleaned %d rows to %d (%.2f%% removed) in %s",
        rows_in,
        rows_out,
        report.removed_pct or 0,
        clean_path,
    )
    log.info("Rows removed per rule: %s", report.removed_by_rule)
    log.info("Missing values per column: %s", report.null_counts)
    return report


def write_clean_and_quarantine(
    raw_df: DataFrame, clean_path: str, quarantine_path: str, spec: CleaningSpec
) -> tuple[int, int]:
    """Overwrite the clean table with valid rows and the quarantine table with the rest, tagged by ``rule_name``.

    Both come from one labeled DataFrame, so each raw row lands in exactly one. Returns both row counts.
    """
    labeled_df = label_removed_rows(raw_df, spec).persist(StorageLevel.DISK_ONLY)
    try:
        clean_count = write_parquet(
            standardize_rows(
                labeled_df.filter("rule_name IS NULL").drop("rule_name"), spec
            ),
            clean_path,
        )
        quarantine_count = write_parquet(
            labeled_df.filter("rule_name IS NOT NULL"), quarantine_path
        )
    finally:
        labeled_df.unpersist()
    log.info(
        "Stored %d clean rows in %s and set %d aside in %s",
        clean_count,
        clean_path,
        quarantine_count,
        quarantine_path,
    )
    return clean_count, quarantine_count


def write_fact_table(clean_df: DataFrame, refined_path: str) -> int:
    """Aggregate ``clean_df`` into fact rows, overwrite the refined table and return its row count."""
    with scale_shuffle_partitions(clean_df.sparkSession, clean_df.count()):
        row_count = write_parquet(build_incident_fact(clean_df), refined_path)
    log.info("Stored %d fact rows in %s", row_count, refined_path)
    return row_count


def export_fact(fact_df: DataFrame, export_path: str) -> int:
    """Overwrite the export directory with the fact table as CSV files and return the row count."""
    row_count = write_export(fact_df, export_path)
    log.info("Exported %d fact rows to %s", row_count, export_path)
    return row_count
