"""Streaming counts that are updated after every batch. Late reports are never dropped."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
)

from blotter.functions.dates import utc_date
from blotter.functions.ratios import percent
from blotter.operators.cleaning import clean_rows, with_failed_rule
from blotter.operators.facts import filter_department, sum_measures
from blotter.plans.incremental import LiveFact
from blotter.sources.parquet import create_empty_table
from blotter.sources.snapshots import Snapshot, SnapshotTable
from blotter.spec import CleaningSpec
from blotter.streaming.job import StreamJob
from blotter.streaming.reports import flag_redeliveries
from blotter.streaming.sources import FEED_SCHEMA
from blotter.vocabulary import BASE_DIMENSIONS, CAPITAL

REPORT_COUNT = "report_count"
DAYS_PER_WEEK = 7


class LiveCounts(StreamJob):
    """Maintains incident counts by the base dimensions. A correction replaces its event's earlier contribution."""

    def __init__(self, spark: SparkSession, folder: str, spec: CleaningSpec):
        super().__init__(spark, folder)
        self._fact = LiveFact(spark, f"{folder}/fact", spec, BASE_DIMENSIONS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self._fact.is_started():
            self._fact.start(create_empty_table(self.spark, FEED_SCHEMA))
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Idempotent: a replayed batch contains no report newer than those already applied.
        self._fact.apply(batch_df)

    def read(self) -> DataFrame:
        return self._fact.read()


class ReportCounts(StreamJob):
    """Base class for jobs that maintain a deduplicated ``report_count`` per key.

    Each batch's new reports are added to the stored counts, and the batch ID is recorded in the same commit.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, spec: CleaningSpec):
        super().__init__(spark, folder)
        self.spec = spec
        self._table = SnapshotTable(spark, f"{folder}/counts")

    @abstractmethod
    def categorize(self, reports_df: DataFrame) -> DataFrame:
        """Return the ``report_id``, UTC ``received_date`` and category of each report to count."""

    def spread(self, daily_counts_df: DataFrame) -> DataFrame:
        """Map the ``report_count`` per day and category to increments for the table's keys."""
        return daily_counts_df

    @abstractmethod
    def present(self, counts_df: DataFrame) -> DataFrame:
        """Build the output table by adding derived columns to the counts per key."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            flag_redeliveries(self.categorize(stream_df))
            .filter("NOT is_repeat")
            .drop("report_id", "is_repeat")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self._table.current()
        if snapshot and snapshot.progress["batch_id"] >= batch_id:
            # Already committed before the restart. The batch must still run so the state store records its IDs.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self._table.commit(self._updated(snapshot, batch_df), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the counts as of the latest batch, or an empty DataFrame before the first batch."""
        snapshot = self._table.current()
        if snapshot is None:
            return self._updated(
                None, self.prepare(create_empty_table(self.spark, FEED_SCHEMA))
            )
        return self._table.read(snapshot)

    def _updated(
        self, snapshot: Snapshot | None, new_reports_df: DataFrame
    ) -> DataFrame:
        counts_df = self.spread(
            new_reports_df.groupBy(*new_reports_df.columns).agg(
                F.count("*").alias(REPORT_COUNT)
            )
        )
        if snapshot:
            counts_df = counts_df.unionByName(
                self._table.read(snapshot).select(*counts_df.columns)
            )
        return self.present(
            counts_df.groupBy(*counts_df.drop(REPORT_COUNT).columns).agg(
                *sum_measures([REPORT_COUNT])
            )
        )


class RejectionMonitor(ReportCounts):
    """Counts reports per day by validation outcome: either valid or the first rule that failed."""

    def categorize(self, reports_df: DataFrame) -> DataFrame:
        outcome = coalesce("rule_name", lit("valid")).alias("outcome")
        return with_failed_rule(reports_df, self.spec).select(
            "report_id", _received_date(), outcome
        )

    def present(self, counts_df: DataFrame) -> DataFrame:
        daily_total = F.sum(REPORT_COUNT).over(Window.partitionBy("received_date"))
        return counts_df.withColumn(
            "share_pct", percent(col(REPORT_COUNT), daily_total)
        )


class SurgeWatch(ReportCounts):
    """Compares each neighborhood's valid report count in a sliding seven-day window with the previous week's.

    A window is a surge if it has at least ``min_reports`` reports and ``factor`` times the previous week's count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: CleaningSpec,
        department: str = CAPITAL,
        min_reports: int = 10,
        factor: float = 2,
    ):
        super().__init__(spark, folder, spec)
        self.department = department
        self.min_reports = min_reports
        self.factor = factor

    def categorize(self, reports_df: DataFrame) -> DataFrame:
        valid_df = filter_department(clean_rows(reports_df, self.spec), self.department)
        return valid_df.select("report_id", _received_date(), "neighborhood")

    def spread(self, daily_counts_df: DataFrame) -> DataFrame:
        # Slide the window over daily totals to avoid exploding every report into seven windows.
        week_starts = explode(
            sequence(date_sub("received_date", DAYS_PER_WEEK - 1), col("received_date"))
        )
        return daily_counts_df.select(
            "neighborhood", week_starts.alias("week_start"), REPORT_COUNT
        )

    def present(self, counts_df: DataFrame) -> DataFrame:
        previous_week = (
            Window.partitionBy("neighborhood")
            .orderBy(unix_date("week_start"))
            .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
        )
        count = col(REPORT_COUNT)
        return counts_df.withColumn(
            "previous_count", coalesce(F.sum(count).over(previous_week), lit(0))
        ).withColumn(
            "is_surge",
            (count >= self.min_reports)
            & (count >= col("previous_count") * self.factor),
        )


def _received_date() -> Column:
    return utc_date("received_at").alias("received_date")
