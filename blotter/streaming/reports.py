"""Deduplicate and clean feed reports as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, desc_nulls_last

from blotter.operators.cleaning import standardize_rows, with_failed_rule
from blotter.operators.frames import get_first_row_per_key, union_parts
from blotter.sources.parquet import create_empty_table
from blotter.spec import CleaningSpec
from blotter.streaming.job import StreamJob
from blotter.streaming.sources import FEED_SCHEMA


def flag_redeliveries(reports_df: DataFrame) -> DataFrame:
    """Deduplicate each batch and flag rows seen in an earlier batch with ``is_repeat``. Requires update mode.

    State is never evicted, so pass only the ID and a few narrow columns. An aggregation is used because it
    combines duplicates before the shuffle; ``dropDuplicates`` would send them all to one task.
    """
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    timestamped_df = reports_df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*reports_df.columns).agg(
        (F.min("batch_time") < F.max("batch_time")).alias("is_repeat")
    )


class CleanReports(StreamJob):
    """Appends valid reports to ``clean``, and invalid ones, unchanged and with a ``rule_name``, to ``quarantine``.

    Each report is stored once, no matter how late it is redelivered. The state store holds only report IDs.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, spec: CleaningSpec):
        super().__init__(spark, folder)
        self.spec = spec

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the batch's reports with a marker row for each of its IDs seen in an earlier batch."""
        return union_parts(
            flag_redeliveries(stream_df.select("report_id")).filter("is_repeat"),
            stream_df,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Marker rows sort first, so keeping one row per ID removes duplicates both within and across batches.
        deduplicated_df = get_first_row_per_key(
            batch_df, ["report_id"], [desc_nulls_last("is_repeat")]
        )
        new_reports_df = with_failed_rule(
            deduplicated_df.filter("is_repeat IS NULL").drop("is_repeat"), self.spec
        ).persist()
        try:
            valid_df = new_reports_df.filter("rule_name IS NULL").drop("rule_name")
            self.append("clean", standardize_rows(valid_df, self.spec), batch_id)
            self.append(
                "quarantine", new_reports_df.filter("rule_name IS NOT NULL"), batch_id
            )
        finally:
            new_reports_df.unpersist()

    def read(self) -> DataFrame:
        """Read the valid, standardized reports."""
        return self.appended(
            "clean",
            standardize_rows(
                create_empty_table(self.spark, FEED_SCHEMA), self.spec
            ).schema,
        )

    def read_quarantine(self) -> DataFrame:
        """Read the invalid reports as received, each with the first rule that it failed."""
        return self.appended("quarantine", f"{FEED_SCHEMA}, rule_name string")
