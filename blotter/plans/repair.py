"""Repair quarantined rows, move them to the clean table and update the fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from blotter.operators.cleaning import DUPLICATE, standardize_rows, with_failed_rule
from blotter.operators.facts import (
    get_fact_dimensions,
    build_incident_fact,
    sum_measures,
)
from blotter.operators.repairs import (
    REPAIRABLE_COLUMNS,
    apply_repairs,
    get_most_common_jurisdictions,
    with_proposed_repairs,
)
from blotter.plans.stages import write_clean_and_quarantine, write_fact_table
from blotter.scratch import Workspace
from blotter.sources.files import escape_glob_path
from blotter.sources.parquet import read_parquet, write_parquet
from blotter.sources.snapshots import ProgressJournal
from blotter.spec import CleaningSpec
from blotter.vocabulary import MEASURES

log = logging.getLogger(__name__)

_AUDIT_LOG_COLUMNS = ("raw_values", "repairs")


class RepairableLake:
    """Clean, quarantine and fact tables with support for repairing rejected rows. Layout under ``path``:

    ``clean/repair=0``    rows that were valid without repair; never rewritten
    ``clean/repair=N``    rows added by the N-th repair
    ``log/repair=N``      the same rows with their ``repaired_columns``, ``raw_values`` and ``repairs``
    ``quarantine-0|1``    rows that are still rejected, with their raw values
    ``fact-0|1``          aggregated counts of all clean rows

    The last two alternate between two directories. A single journal entry commits a repair, so after a
    failure every raw row is still in exactly one of the clean and quarantine tables.
    """

    def __init__(self, spark: SparkSession, path: str, spec: CleaningSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._journal = ProgressJournal(spark, f"{path}/_repairs")

    def is_started(self) -> bool:
        return self._journal.latest() is not None

    def start(self, raw_df: DataFrame) -> None:
        """Split ``raw_df`` into the clean and quarantine tables, and build the fact table."""
        if self.is_started():
            raise ValueError(f"{self.path} already holds a clean table")
        write_clean_and_quarantine(
            raw_df, self._added("clean", 0), self._turn("quarantine", 0), self.spec
        )
        write_fact_table(
            read_parquet(self.spark, self._added("clean", 0)), self._turn("fact", 0)
        )
        self._journal.record(repairs=0)

    def repair(self) -> int:
        """Move quarantined rows that pass validation after repair to the clean table and return their count.

        Duplicates stay in quarantine. Jurisdictions are inferred only from rows that needed no repair,
        so imputed values never feed later imputations and the operation is idempotent.
        """
        version = self._repairs()
        quarantine_df = self.quarantine()
        valid_df = read_parquet(self.spark, self._added("clean", 0))
        with Workspace(self.spark, "repairs") as workspace:
            repaired_df = apply_repairs(
                with_proposed_repairs(
                    quarantine_df,
                    workspace.store(get_most_common_jurisdictions(valid_df)),
                    self.spec,
                )
            )
            validated_df = with_failed_rule(
                repaired_df.withColumnRenamed("rule_name", "rejected_by"), self.spec
            )
            is_recovered = isnull("rule_name") & (col("rejected_by") != DUPLICATE)
            recovered_df = standardize_rows(
                validated_df.filter(is_recovered), self.spec
            ).select(*valid_df.columns, "repaired_columns", *_AUDIT_LOG_COLUMNS)
            recovered_count = write_parquet(
                recovered_df, self._added("log", version + 1)
            )
            if recovered_count:
                original_values = {
                    name: col(f"raw_values.{name}") for name in REPAIRABLE_COLUMNS
                }
                rejected_df = validated_df.filter(~is_recovered).withColumns(
                    {**original_values, "rule_name": col("rejected_by")}
                )
                write_parquet(
                    rejected_df.select(quarantine_df.columns),
                    self._turn("quarantine", version + 1),
                )
                self._admit(
                    read_parquet(self.spark, self._added("log", version + 1)).select(
                        valid_df.columns
                    ),
                    version + 1,
                )
        log.info(
            "Moved %d repaired rows into the clean table of %s",
            recovered_count,
            self.path,
        )
        return recovered_count

    def clean(self) -> DataFrame:
        return self._read_added("clean", range(self._repairs() + 1))

    def quarantine(self) -> DataFrame:
        return read_parquet(self.spark, self._turn("quarantine", self._repairs()))

    def fact(self) -> DataFrame:
        return read_parquet(self.spark, self._turn("fact", self._repairs()))

    def repair_log(self) -> DataFrame:
        """Return every recovered row with its original and repaired values. Requires a prior ``repair`` call."""
        version = self._repairs()
        return (
            self._read_added("log", range(1, version + 1))
            if version
            else self._read_added("log", range(1, 2)).limit(0)
        )

    def _admit(self, recovered_df: DataFrame, version: int) -> None:
        """Append clean rows, update the fact table and commit, without reading the existing clean rows."""
        write_parquet(recovered_df, self._added("clean", version))
        grouped = (
            self.fact()
            .unionByName(build_incident_fact(recovered_df))
            .groupBy(*get_fact_dimensions(recovered_df.columns))
        )
        write_parquet(grouped.agg(*sum_measures(MEASURES)), self._turn("fact", version))
        self._journal.record(repairs=version)

    def _repairs(self) -> int:
        journal_entry = self._journal.latest()
        if journal_entry is None:
            raise FileNotFoundError(f"No clean table has been started at {self.path}")
        return journal_entry["repairs"]

    def _added(self, table: str, version: int) -> str:
        return f"{self.path}/{table}/repair={version}"

    def _read_added(self, table: str, versions: range) -> DataFrame:
        return self.spark.read.parquet(
            *[escape_glob_path(self._added(table, version)) for version in versions]
        )

    def _turn(self, table: str, version: int) -> str:
        return f"{self.path}/{table}-{version % 2}"
