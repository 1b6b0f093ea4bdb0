"""Upsert feed reports into the corrected raw table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.upsert import CorrectedTable
from blotter.streaming.job import StreamJob


class FeedUpsert(StreamJob):
    """Appends each batch as a delta to a table initialized from the deduplicated ``raw`` rows.

    The table tracks the latest report for each event, so the stream is stateless: an out-of-order,
    duplicate or replayed report has no effect because it is not newer than the stored one.
    """

    def __init__(self, spark: SparkSession, folder: str, raw: DataFrame):
        super().__init__(spark, folder)
        self._raw = raw
        self._table = CorrectedTable(spark, f"{folder}/events")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self._table.is_started():
            self._table.start(self._raw)
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df)

    def read(self) -> DataFrame:
        """Read the raw columns, the ``report_id`` of the latest report (if any) and the ``change_kind``."""
        return self._table.read()
