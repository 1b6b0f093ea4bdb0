"""Publish immutable daily counts, which keeps state bounded on an unbounded feed."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    lit,
    unix_seconds,
    when,
)

from blotter.functions.dates import utc_date
from blotter.operators.cleaning import clean_rows
from blotter.operators.facts import count_incidents
from blotter.scratch import Workspace
from blotter.sources.parquet import create_empty_table
from blotter.sources.snapshots import SnapshotTable
from blotter.spec import CleaningSpec
from blotter.streaming.job import StreamJob
from blotter.streaming.sources import FEED_SCHEMA

_GROUP_KEYS = ("received_date", "department", "neighborhood")


class DailyClose(StreamJob):
    """Publishes a UTC day's counts of valid reports once event time is ``grace_days`` past the end of that day.

    Reports for open days are buffered in the ``open`` table, which is the job's only state.
    A report for a closed day is written unchanged to the ``late`` table, even if it duplicates one
    that was already counted. Spark's built-in watermark would silently drop such reports, so the
    job tracks its own watermark.

    To guard against sender clock skew, a report dated more than ``lead_hours`` after its arrival goes to the
    ``future`` table and does not advance the watermark. Arrival time is ``delivered_at`` if present, otherwise now.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: CleaningSpec,
        grace_days: int = 3,
        lead_hours: int = 24,
    ):
        super().__init__(spark, folder)
        self.spec = spec
        self.grace_days = grace_days
        self.lead_hours = lead_hours
        self._open = SnapshotTable(spark, f"{folder}/open")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self._open.current()
        if snapshot and snapshot.progress["batch_id"] >= batch_id:
            return
        received_date = utc_date("received_at")
        is_future = self._is_ahead(batch_df)
        watermark = snapshot.progress["open_from"] if snapshot else date.min.isoformat()
        side_outputs = {
            "late": ~is_future & (received_date < watermark),
            "future": is_future,
        }
        batch_watermark, *has_rows_flags = batch_df.agg(
            date_sub(F.max(when(~is_future, received_date)), self.grace_days).cast(
                "string"
            ),
            *map(bool_or, side_outputs.values()),
        ).first()
        next_watermark = max(watermark, batch_watermark or watermark)
        for (table, condition), has_rows in zip(side_outputs.items(), has_rows_flags):
            self.append(
                table, batch_df.filter(condition if has_rows else lit(False)), batch_id
            )

        with Workspace(self.spark, "waiting") as workspace:
            pending_df = self._countable(
                batch_df.filter(~is_future & (received_date >= watermark))
            )
            pending_df = workspace.store(
                (
                    pending_df.unionByName(self._open.read(snapshot))
                    if snapshot
                    else pending_df
                ).distinct()
            )
            is_closed = col("received_date") < next_watermark
            self.append(
                "published",
                count_incidents(pending_df.filter(is_closed), _GROUP_KEYS),
                batch_id,
            )
            # Commit the state last: until then, a replay sees the same state and writes the same rows.
            self._open.commit(
                pending_df.filter(~is_closed),
                batch_id=batch_id,
                open_from=next_watermark,
            )

    def read(self) -> DataFrame:
        """Read the attempted, completed and total incident counts per closed day, department and neighborhood."""
        empty_df = self._countable(create_empty_table(self.spark, FEED_SCHEMA))
        return self.appended("published", count_incidents(empty_df, _GROUP_KEYS).schema)

    def read_late(self) -> DataFrame:
        """Read the reports that arrived after their day was closed."""
        return self.appended("late", FEED_SCHEMA)

    def read_future(self) -> DataFrame:
        """Read the reports dated more than ``lead_hours`` after their arrival."""
        return self.appended("future", FEED_SCHEMA)

    def read_open(self) -> DataFrame:
        """Read the valid reports whose day is still open."""
        snapshot = self._open.current()
        return (
            self._open.read(snapshot)
            if snapshot
            else self._countable(create_empty_table(self.spark, FEED_SCHEMA))
        )

    def _is_ahead(self, reports_df: DataFrame) -> Column:
        now = lit(datetime.now(UTC))
        arrival_time = (
            coalesce("delivered_at", now)
            if "delivered_at" in reports_df.columns
            else now
        )
        return (
            unix_seconds("received_at") - unix_seconds(arrival_time)
            > self.lead_hours * 3600
        )

    def _countable(self, reports_df: DataFrame) -> DataFrame:
        valid_df = clean_rows(reports_df, self.spec).withColumn(
            "received_date", utc_date("received_at")
        )
        return valid_df.select("report_id", *_GROUP_KEYS, "attempted")
