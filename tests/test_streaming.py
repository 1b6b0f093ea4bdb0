"""Tests for streaming jobs with out-of-order input, multiple micro-batches and restarts."""

import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from blotter.plans.upsert import CorrectedTable
from blotter.queries.streams import stream_closed_daily_counts
from blotter.sources.landing import (
    RAW_COLUMNS,
    discover_landing_files,
    read_landing_rows,
)
from blotter.streaming.counts import LiveCounts, RejectionMonitor, SurgeWatch
from blotter.streaming.daily_close import DailyClose
from blotter.streaming.landing import LandingIngest
from blotter.streaming.reports import CleanReports
from blotter.streaming.sources import (
    DELIVERY_SCHEMA,
    read_file_arrivals,
    read_feed_stream,
)
from blotter.streaming.upsert import FeedUpsert
from blotter.vocabulary import BASE_DIMENSIONS
from tests import plain_python
from tests.comparison import collect_sorted_rows
from tests.plain_python import to_multiset
from tests.rows import (
    FEED_ARROW_SCHEMA,
    DIRTY_LANDING_FILES,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    create_df,
    timestamp_at_day,
    make_dirty_incidents,
    make_dirty_reports,
    report,
    store,
    write_files,
)

REPORTS = make_dirty_reports(500, ids=150, days=20)
DISTINCT_REPORTS = plain_python.deduplicate_reports(REPORTS)
VALID_REPORTS = plain_python.clean_rows(DISTINCT_REPORTS)
DAY_KEYS = ("received_date", "department", "neighborhood")


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings(shuffle_partitions="2")


def make_crash_once_job(job_class):
    """Return a job subclass that fails after writing its second batch, before the checkpoint commit."""

    class CrashingJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped")

    return CrashingJob


def run_stream_with_restart(
    spark, tmp_path, job_class, loads=(REPORTS[:150], REPORTS[150:400], REPORTS[350:])
):
    """Stream two loads, crash after the second, then restart with the third load split across three files."""
    feed_dir = tmp_path / "feed"
    job_dir = str(tmp_path / "job")
    for i, load in enumerate(loads[:2]):
        store(feed_dir / f"{i}.parquet", load, FEED_ARROW_SCHEMA)
        os.utime(feed_dir / f"{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    with pytest.raises(StreamingQueryException, match="stopped"):
        make_crash_once_job(job_class)(spark, job_dir, CLEANING_SPEC).catch_up(
            read_feed_stream(spark, str(feed_dir), files_per_batch=1)
        )
    for part in range(3):
        store(feed_dir / f"2-{part}.parquet", loads[2][part::3], FEED_ARROW_SCHEMA)
    job = job_class(spark, job_dir, CLEANING_SPEC)
    job.catch_up(read_feed_stream(spark, str(feed_dir)))
    return job


def test_each_report_is_written_exactly_once_to_clean_or_quarantine(spark, tmp_path):
    job = run_stream_with_restart(spark, tmp_path, CleanReports)
    assert to_multiset(collect_dicts(job.read())) == to_multiset(
        VALID_REPORTS, job.read().columns
    )
    rejected = [
        {**row, "rule_name": rule}
        for row in DISTINCT_REPORTS
        if (rule := plain_python.failed_rule(row))
    ]
    assert to_multiset(collect_dicts(job.read_quarantine())) == to_multiset(rejected)


def test_streaming_counts_use_latest_report_per_event(spark, tmp_path):
    latest_reports = plain_python.clean_rows(
        plain_python.get_latest_reports(REPORTS).values()
    )
    assert to_multiset(
        collect_dicts(run_stream_with_restart(spark, tmp_path, LiveCounts).read())
    ) == plain_python.fact(latest_reports, BASE_DIMENSIONS)


def test_rejection_monitor_counts_reports_by_utc_date(spark, tmp_path):
    outcome_counts = Counter(
        (row["received_at"].date(), plain_python.failed_rule(row) or "valid")
        for row in DISTINCT_REPORTS
    )
    daily_totals = Counter(row["received_at"].date() for row in DISTINCT_REPORTS)
    expected = [
        (day, outcome, count, 100 * count / daily_totals[day])
        for (day, outcome), count in outcome_counts.items()
    ]
    assert collect_sorted_rows(
        run_stream_with_restart(spark, tmp_path, RejectionMonitor).read()
    ) == sorted(expected)


def test_surge_detector_compares_each_sliding_window_with_previous_week(
    spark, tmp_path
):
    weekly_counts = Counter(
        (row["neighborhood"], row["received_at"].date() - timedelta(day_offset))
        for row in VALID_REPORTS
        for day_offset in range(7)
        if row["department"] == "MONTEVIDEO"
    )
    previous_counts = {
        (neighborhood, start): weekly_counts[neighborhood, start - timedelta(7)]
        for neighborhood, start in weekly_counts
    }
    expected = [
        (*key, count, previous_counts[key], count >= max(10, 2 * previous_counts[key]))
        for key, count in weekly_counts.items()
    ]
    assert collect_sorted_rows(
        run_stream_with_restart(spark, tmp_path, SurgeWatch).read()
    ) == sorted(expected)
    assert {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize("job_class", [CleanReports, RejectionMonitor])
def test_reports_are_deduplicated_across_batches(spark, tmp_path, job_class):
    loads = [
        [report(1, day=0)] * 3,
        [report(1, day=0), report(2, day=400)],
        [report(1, day=0), report(2, day=400)] * 2,
    ]
    actual_rows = collect_dicts(
        run_stream_with_restart(spark, tmp_path, job_class, loads).read()
    )
    assert [row.get("report_count", 1) for row in actual_rows] == [1, 1]


def test_day_is_published_once_and_late_reports_are_stored_separately(spark, tmp_path):
    first_load = [
        report(1, day=0),
        report(2, day=1.5),
        report(3, day=3.9),
        report(4, day=0, event_hour="x"),
    ]
    grace_period_load = [
        report(5, day=0.9, attempted="SI"),
        report(1, day=0),
        report(6, day=4),
    ]
    late_load = [report(7, day=0.5), report(8, day=1), report(9, day=9)]
    job = run_stream_with_restart(
        spark, tmp_path, DailyClose, (first_load, grace_period_load, late_load)
    )

    published = [
        (day.isoformat(), *counts)
        for day, _, _, *counts in collect_sorted_rows(job.read())
    ]
    assert published == [
        ("2025-01-01", 1, 1, 2),
        ("2025-01-02", 0, 2, 2),
        ("2025-01-04", 0, 1, 1),
        ("2025-01-05", 0, 1, 1),
    ]
    assert collect_dicts(job.read_late()) == [report(7, day=0.5)]
    assert [row["report_id"] for row in collect_dicts(job.read_open())] == [9]


def test_future_dated_report_is_stored_separately_and_does_not_advance_watermark(
    spark, tmp_path
):
    future_report = report(0, day=27_100, event_hour="x")
    normal_reports = [report(i, day=i // 2) for i in range(1, 21)]
    job = run_stream_with_restart(
        spark,
        tmp_path,
        DailyClose,
        ([future_report], normal_reports[:10], normal_reports[10:]),
    )
    assert [(day.day, count) for day, *_, count in collect_sorted_rows(job.read())] == [
        (1, 1),
        *((day, 2) for day in range(2, 8)),
    ]
    assert (collect_dicts(job.read_future()), collect_dicts(job.read_late())) == (
        [future_report],
        [],
    )


def test_clock_skew_is_detected_from_delivery_time(spark, tmp_path):
    reports = [
        {"delivered_at": timestamp_at_day(0.5), **report(i, day)}
        for i, day in enumerate((0, 1.5, 9))
    ]
    store(
        tmp_path / "feed/0.parquet",
        reports,
        FEED_ARROW_SCHEMA.append(
            FEED_ARROW_SCHEMA.field("received_at").with_name("delivered_at")
        ),
    )
    job = DailyClose(spark, str(tmp_path / "job"), CLEANING_SPEC)
    job.catch_up(
        read_feed_stream(spark, str(tmp_path / "feed"), schema=DELIVERY_SCHEMA)
    )
    assert (
        job.read().count(),
        job.read_open().count(),
        collect_dicts(job.read_future()),
    ) == (0, 2, [report(2, 9)])


def test_streaming_upsert_matches_batch_merge(spark, tmp_path):
    raw_df = create_df(spark, make_dirty_incidents(100), RAW_ARROW_SCHEMA)

    class SeededFeedUpsert(FeedUpsert):
        def __init__(self, session, job_dir, spec):
            super().__init__(session, job_dir, raw_df)

    batch_table = CorrectedTable(spark, str(tmp_path / "merged"))
    batch_table.start(raw_df)
    batch_table.merge(create_df(spark, REPORTS, FEED_ARROW_SCHEMA))
    assert collect_sorted_rows(
        run_stream_with_restart(spark, tmp_path, SeededFeedUpsert).read()
    ) == collect_sorted_rows(batch_table.read())


def test_state_store_uses_rocksdb_regardless_of_session_config(
    spark, tmp_path, settings
):
    on_heap_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    settings(streaming_stateStore_providerClass=on_heap_provider)
    store(tmp_path / "feed/0.parquet", REPORTS[:5], FEED_ARROW_SCHEMA)
    RejectionMonitor(spark, str(tmp_path / "job"), CLEANING_SPEC).catch_up(
        read_feed_stream(spark, str(tmp_path / "feed"))
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == on_heap_provider
    )


def test_closed_daily_counts_match_python_reference(spark, tmp_path):
    store(tmp_path / "incident_feed.parquet", REPORTS, FEED_ARROW_SCHEMA)
    first_open_day = max(row["received_at"] for row in REPORTS).date() - timedelta(3)
    closed_day_reports = [
        {**row, "received_date": day}
        for row in VALID_REPORTS
        if (day := row["received_at"].date()) < first_open_day
    ]
    assert to_multiset(
        collect_dicts(stream_closed_daily_counts(spark, str(tmp_path)))
    ) == plain_python.fact(closed_day_reports, DAY_KEYS)


def test_landing_files_are_ingested_exactly_once_regardless_of_arrival_time(
    spark, tmp_path
):
    files = [(name, "\n".join(lines)) for name, lines in DIRTY_LANDING_FILES.items()]
    landing_dir = write_files(tmp_path / "landing", dict(files[:3]))
    job_dir = str(tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="stopped"):
        make_crash_once_job(LandingIngest)(spark, job_dir, landing_dir).catch_up(
            read_file_arrivals(spark, landing_dir, files_per_batch=1)
        )

    late_files = {
        "old.csv": "HORA\n1\n",
        "parts.csv/1": "MES\nMAYO\n",
        "parts.csv/2": "MES\nJUNIO\n",
    }
    write_files(tmp_path / "landing", {**dict(files[3:]), **late_files})
    os.utime(tmp_path / "landing/old.csv", (1_000_000, 1_000_000))
    job = LandingIngest(spark, job_dir, landing_dir)
    for _ in range(2):
        job.catch_up(read_file_arrivals(spark, landing_dir, files_per_batch=2))
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        read_landing_rows(discover_landing_files(spark, landing_dir)).select(
            *RAW_COLUMNS
        )
    )
