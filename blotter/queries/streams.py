"""Streaming queries that process all available feed data and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from blotter.queries.tables import CLEANING_SPEC, get_table_path
from blotter.scratch import make_scratch_path
from blotter.streaming.counts import LiveCounts, RejectionMonitor, SurgeWatch
from blotter.streaming.daily_close import DailyClose
from blotter.streaming.job import StreamJob
from blotter.streaming.reports import CleanReports
from blotter.streaming.sources import read_feed_stream


def _run_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(read_feed_stream(job.spark, get_table_path(data_dir, "incident_feed")))
    return job.read()


def stream_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid reports, cleaned and deduplicated. Invalid reports go to a quarantine table."""
    return _run_and_read(
        CleanReports(spark, make_scratch_path(spark, "clean-reports"), CLEANING_SPEC),
        data_dir,
    )


def stream_incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents using the latest report for each event."""
    return _run_and_read(
        LiveCounts(spark, make_scratch_path(spark, "live-counts"), CLEANING_SPEC),
        data_dir,
    )


def stream_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected reports per day and rule."""
    return _run_and_read(
        RejectionMonitor(spark, make_scratch_path(spark, "monitor"), CLEANING_SPEC),
        data_dir,
    )


def stream_neighborhood_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per neighborhood of the capital over a one-week sliding window and flag surges."""
    return _run_and_read(
        SurgeWatch(spark, make_scratch_path(spark, "surges"), CLEANING_SPEC), data_dir
    )


def stream_closed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final daily counts per neighborhood. A day is final once the feed has advanced three days past it."""
    return _run_and_read(
        DailyClose(spark, make_scratch_path(spark, "daily-close"), CLEANING_SPEC),
        data_dir,
    )
