"""A year-partitioned clean table whose retention window can move without rewriting retained years."""

import hashlib
import logging
from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from blotter.functions.text import quoted, sql_text, parse_unsigned_int
from blotter.operators.cleaning import clean_incidents
from blotter.operators.dedup import EVENT_ID, prune_dedup_columns, deduplicate
from blotter.scratch import Workspace, materialize
from blotter.sources.files import HadoopFileSystem
from blotter.sources.parquet import write_parquet
from blotter.sources.snapshots import ProgressJournal
from blotter.spec import CleaningSpec

log = logging.getLogger(__name__)


class YearlyCleanTable:
    """Clean incidents stored as the external catalog table ``name``, partitioned by year under ``path``.

    Readers of the table see only the current window. Expired partitions are dropped from the catalog,
    leaving their files to the storage retention policy. The window is also recorded in a journal next
    to the data, so a session without a persistent catalog can register the table again.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.path = self._files.qualified(path)
        self.name = (
            name
            or f"clean_incidents_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
        )
        self._journal = ProgressJournal(spark, f"{self.path}/_years")

    def is_stored(self) -> bool:
        return self._journal.latest() is not None

    def store(self, raw_df: DataFrame, spec: CleaningSpec) -> None:
        """Clean all of ``raw_df`` and overwrite the table with the result."""
        clean_df = clean_incidents(raw_df, spec)
        write_parquet(clean_df, self.path, partition_by=["event_year"])
        self._declare(
            self._journal.record(
                years=list(spec.years), schema=clean_df.schema.jsonValue()
            )
        )

    def roll(self, raw_df: DataFrame, spec: CleaningSpec) -> None:
        """Move the window to ``spec.years``: write new years from ``raw_df`` and drop expired partitions.

        The new rows match those of a full refresh. Rolling to the current window is a no-op, and a
        failure during the write leaves the current window in effect.
        """
        journal_entry = self._note()
        new_years = sorted(set(spec.years) - set(journal_entry["years"]))
        expired_years = sorted(set(journal_entry["years"]) - set(spec.years))
        with Workspace(self.spark, "admitted") as workspace:
            clean_df = clean_incidents(
                get_dedup_candidates_for_years(raw_df, new_years), spec
            )
            clean_df = workspace.store(clean_df) if len(new_years) > 1 else clean_df
            for year in new_years:
                year_df = clean_df.filter(col("event_year") == year).drop("event_year")
                write_parquet(
                    year_df.hint("rebalance"), f"{self.path}/event_year={year}"
                )
        if new_years or expired_years:
            journal_entry = self._journal.record(
                years=list(spec.years), schema=journal_entry["schema"]
            )
            log.info(
                "Admitted %s and expired %s in %s", new_years, expired_years, self.name
            )
        self._declare(journal_entry)

    def read(self) -> DataFrame:
        """Read the table, restoring the year partition column to its position in the clean schema."""
        journal_entry = self._note()
        if not self.spark.catalog.tableExists(self.name):
            self._declare(journal_entry)
        return self.spark.table(self.name).select(
            *map(quoted, StructType.fromJson(journal_entry["schema"]).names)
        )

    def _note(self) -> dict:
        journal_entry = self._journal.latest()
        if journal_entry is None:
            raise FileNotFoundError(f"No clean table has been stored at {self.path}")
        return journal_entry

    def _declare(self, journal_entry: dict) -> None:
        """Register the table and sync its partitions to the journal entry's years that exist in storage."""
        schema_ddl = StructType.fromJson(journal_entry["schema"]).toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet "
            f"PARTITIONED BY (event_year) LOCATION {sql_text(self.path)}"
        )
        stored_names = {entry.name for entry in self._files.entries(self.path)}
        expected = {
            f"event_year={year}" for year in journal_entry["years"]
        } & stored_names
        registered = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for action, separator, partitions in (
            ("ADD", " ", expected - registered),
            ("DROP", ", ", registered - expected),
        ):
            if partitions:
                partition_specs = separator.join(
                    f"PARTITION ({partition})" for partition in sorted(partitions)
                )
                self.spark.sql(f"ALTER TABLE {self.name} {action} {partition_specs}")
        self.spark.catalog.refreshTable(self.name)


def get_dedup_candidates_for_years(
    raw_df: DataFrame, years: Collection[int]
) -> DataFrame:
    """Return the raw rows in ``years`` that could survive deduplication of all of ``raw_df``.

    The columns up to and including the year determine the year of each event's surviving row. Only
    those are shuffled for the whole table; full rows are shuffled only for the requested years.
    """
    in_years = parse_unsigned_int("event_year").isin(*years)
    if EVENT_ID not in raw_df.columns:
        return raw_df.filter(in_years)
    deduped_keys_df = deduplicate(prune_dedup_columns(raw_df, ["event_year"])).filter(
        in_years
    )
    candidates_df = raw_df.filter(in_years)
    join_conditions = [
        col(f"row.{name}").eqNullSafe(col(f"winner.{name}"))
        for name in map(quoted, deduped_keys_df.columns)
    ]
    return candidates_df.alias("row").join(
        deduped_keys_df.alias("winner").hint("rebalance"),
        reduce(and_, join_conditions),
        "left_semi",
    )


def roll_over_and_compare(
    table: YearlyCleanTable, raw_df: DataFrame, spec: CleaningSpec
) -> DataFrame:
    """Roll the table over and return each year's row counts before and after, with its ``change_kind``."""

    def count_rows_by_year(name: str) -> DataFrame:
        return materialize(
            table.read().groupBy("event_year").agg(count("*").alias(name)),
            "year-counts",
        )

    before_df = count_rows_by_year("rows_before")
    table.roll(raw_df, spec)
    counts_df = before_df.join(
        count_rows_by_year("rows_after"), "event_year", "full"
    ).fillna(0)
    change_kind = when(col("rows_after") == 0, "expired").when(
        col("rows_before") == 0, "admitted"
    )
    return counts_df.withColumn("change_kind", change_kind.otherwise("unchanged"))
