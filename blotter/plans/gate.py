"""A raw table with a data quality gate that checks each landing file against the table's baseline invalid rate."""

import logging
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from blotter.functions.ratios import percent, total
from blotter.operators.cleaning import with_failed_rule
from blotter.operators.frames import create_literal_table
from blotter.scratch import Workspace
from blotter.sources.landing import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    discover_landing_files,
    list_landing_entries,
    read_landing_rows,
)
from blotter.sources.parquet import create_empty_table, read_parquet, write_parquet
from blotter.sources.snapshots import SnapshotTable
from blotter.spec import CleaningSpec

log = logging.getLogger(__name__)

_DECISION_SCHEMA = "file_name string, row_count bigint, invalid_count bigint, invalid_pct double, baseline_pct double"
_DESTINATIONS = ("loaded", "held")


class GatedRawTable:
    """Stores per-file ``decisions`` and the ``rows`` of the raw and quarantine tables under ``path``.

    The two tables are the partitions ``gate_decision=loaded`` and ``held``, so one pass writes both.
    An entire file is quarantined if its invalid row rate is more than ``factor`` times that of the raw
    table before the load. A load becomes visible once its decisions are committed; an interrupted load
    is overwritten by the next. Processed files are never reopened, so a load costs one folder listing
    and two scans of the new files: one to validate them and one to write them.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: CleaningSpec, factor: str = "1.1"
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.factor = Fraction(factor)
        self._decisions = SnapshotTable(spark, f"{path}/decisions")

    def is_started(self) -> bool:
        return self._decisions.current() is not None

    def start(self, raw_df: DataFrame) -> None:
        """Initialize the table with all rows of ``raw_df``."""
        if self.is_started():
            raise ValueError(f"{self.path} already holds a raw table")
        write_parquet(raw_df, f"{self.path}/rows/load=0/gate_decision=loaded")
        row_count, invalid_count = (
            with_failed_rule(self.read_raw(), self.spec)
            .agg(count("*"), count("rule_name"))
            .first()
        )
        empty_decisions = create_empty_table(
            self.spark, f"{_DECISION_SCHEMA}, decision string"
        )
        self._decisions.commit(
            empty_decisions, loads=0, rows=row_count, invalid=invalid_count
        )

    def load(self, landing_dir: str) -> None:
        """Validate the new files in the landing folder and append each to the raw or quarantine table."""
        snapshot = self._decisions.require()
        load_id = snapshot.progress["loads"] + 1
        baseline_rows = snapshot.progress["rows"]
        baseline_invalid = snapshot.progress["invalid"]
        existing_decisions = self._decisions.read(snapshot)
        listing_df = create_literal_table(
            self.spark,
            list_landing_entries(self.spark, landing_dir),
            "file_name string, path string",
        )
        new_files = listing_df.join(
            existing_decisions, "file_name", "left_anti"
        ).collect()
        if not new_files:
            return

        landing_df = read_landing_rows(
            discover_landing_files(
                self.spark, landing_dir, [row.path for row in new_files]
            )
        )
        validated_by_file = with_failed_rule(
            landing_df.select(*RAW_COLUMNS), self.spec
        ).groupBy("file_name")
        file_counts = validated_by_file.agg(
            count("*").alias("row_count"), count("rule_name").alias("invalid_count")
        )
        file_counts = (
            create_literal_table(self.spark, new_files, "file_name string")
            .join(file_counts, "file_name", "left")
            .fillna(0)
        )
        with Workspace(self.spark, "gate") as workspace:
            new_decisions = workspace.store(
                self._decide(file_counts, baseline_rows, baseline_invalid)
            )
            # Broadcast the decisions (one row per new file). A shuffle would send all of a file's rows to one task.
            routes = broadcast(
                new_decisions.selectExpr("file_name", "decision AS gate_decision")
            )
            routed_df = landing_df.join(routes, "file_name")
            writer = routed_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("gate_decision").parquet(
                f"{self.path}/rows/load={load_id}"
            )
            loaded_totals = new_decisions.filter("decision = 'loaded'").agg(
                count("*"), *map(total, file_counts.columns[1:])
            )
            loaded_files, loaded_rows, loaded_invalid = loaded_totals.first()
            progress = {
                "loads": load_id,
                "rows": baseline_rows + loaded_rows,
                "invalid": baseline_invalid + loaded_invalid,
            }
            self._decisions.commit(existing_decisions.union(new_decisions), **progress)
        log.info(
            "Admitted %d of %d new files, with %d rows, to %s",
            loaded_files,
            len(new_files),
            loaded_rows,
            self.path,
        )

    def read_raw(self) -> DataFrame:
        """Return ``file_name`` (null for the initial rows) and the incident columns. Extra columns are stored but not read."""
        return self._rows().filter("gate_decision = 'loaded'").select(*RAW_COLUMNS)

    def read_held(self) -> DataFrame:
        return self._rows().filter("gate_decision = 'held'").select(*RAW_COLUMNS)

    def report(self) -> DataFrame:
        """Return each file's decision, with ``loaded_rows`` and ``held_rows`` counted from the stored tables."""
        count_exprs = [
            count_if(col("gate_decision") == decision).alias(f"{decision}_rows")
            for decision in _DESTINATIONS
        ]
        file_counts = self._rows().groupBy("file_name").agg(*count_exprs)
        return (
            self._decisions.read()
            .join(file_counts, "file_name", "left")
            .fillna(0, file_counts.columns[1:])
        )

    def _decide(
        self, file_counts: DataFrame, baseline_rows: int, baseline_invalid: int
    ) -> DataFrame:
        def multiply_exact(column: str, factor: int) -> Column:
            return col(column).cast("decimal(19, 0)") * lit(factor).cast(
                "decimal(19, 0)"
            )

        threshold = multiply_exact(
            "row_count", baseline_invalid * self.factor.numerator
        )
        exceeds_threshold = (
            multiply_exact("invalid_count", baseline_rows * self.factor.denominator)
            > threshold
        )
        return file_counts.select(
            "*",
            percent(col("invalid_count"), col("row_count")).alias("invalid_pct"),
            percent(lit(baseline_invalid), lit(baseline_rows)).alias("baseline_pct"),
            when(col("row_count") == 0, "empty")
            .when(exceeds_threshold, "held")
            .otherwise("loaded")
            .alias("decision"),
        )

    def _rows(self) -> DataFrame:
        snapshot = self._decisions.current()
        df = read_parquet(
            self.spark,
            f"{self.path}/rows",
            f"{RAW_SCHEMA}, load int, gate_decision string",
        )
        return df.filter(col("load") <= (snapshot.progress["loads"] if snapshot else 0))
