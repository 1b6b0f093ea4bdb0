"""Apply feed reports as corrections. Each report is a full event record, and the latest one wins.

Reports are ordered by ``received_at``, then ``report_id``. IDs are compared without normalization, and null counts as one ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct, when

from blotter.operators.cleaning import VALIDATED_COLUMNS, clean_rows
from blotter.operators.dedup import (
    EVENT_KEY,
    prune_dedup_columns,
    dedup_by_key,
    with_event_key,
)
from blotter.operators.facts import filter_department, sum_measures
from blotter.operators.frames import get_first_row_per_key, add_missing_columns
from blotter.spec import CleaningSpec
from blotter.vocabulary import CAPITAL

REPORT_TYPES = {"received_at": "timestamp", "report_id": "bigint"}
REPORT_ORDER = tuple(REPORT_TYPES)


def to_baseline_records(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows into keyed baseline records that sort as older than any report."""
    return add_missing_columns(
        dedup_by_key(with_event_key(raw_df), [EVENT_KEY]), REPORT_TYPES
    )


def get_latest_per_event(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each ``event_key``."""
    return get_first_row_per_key(
        records_df, [EVENT_KEY], [desc(name) for name in REPORT_ORDER]
    )


def get_latest_reports(feed_df: DataFrame) -> DataFrame:
    """Return the latest report for each event, with ``event_key`` added."""
    return get_latest_per_event(with_event_key(feed_df))


def supersedes(new: str, old: str) -> Column:
    """Return whether struct column ``new`` holds a strictly later report than ``old``; either may be null."""
    return expr(
        f"({new}.received_at, {new}.report_id) > ({old}.received_at, {old}.report_id)"
    )


def upsert_latest(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each event's latest ``record`` across both inputs, with the ``previous`` one from ``target_df``.

    Both inputs have one row per ``event_key``, so the join cannot be skewed.
    """
    record = struct(*target_df.columns)
    joined_df = target_df.select(EVENT_KEY, record.alias("old")).join(
        updates_df.select(EVENT_KEY, record.alias("new")), EVENT_KEY, "full"
    )
    latest_record = when(supersedes("new", "old"), col("new")).otherwise(col("old"))
    return joined_df.select(latest_record.alias("record"), col("old").alias("previous"))


def merge_corrections(target_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Idempotently merge a feed into ``to_baseline_records`` output that has a ``change_kind`` column.

    ``change_kind`` is the event's status relative to the initial load: ``kept``,
    ``updated`` or ``inserted``.
    """
    merged_df = upsert_latest(
        target_df, get_latest_reports(feed_df).withColumn("change_kind", lit("updated"))
    )
    is_inserted = coalesce("previous.change_kind", lit("inserted")) == "inserted"
    change_kind = when(is_inserted, "inserted").otherwise(col("record.change_kind"))
    return merged_df.withColumn(
        "record", col("record").withField("change_kind", change_kind)
    ).select("record.*")


def restated_totals(
    raw_df: DataFrame, feed_df: DataFrame, spec: CleaningSpec, department: str = CAPITAL
) -> DataFrame:
    """Return the monthly neighborhood totals changed by the feed, with before and after counts."""
    group_keys = ["neighborhood", "event_year", "month_name"]
    required_columns = [*VALIDATED_COLUMNS, "department"]
    latest_reports_df = get_latest_reports(feed_df)
    corrected_keys_df = (
        with_event_key(feed_df)
        .select(EVENT_KEY)
        .distinct()
        .withColumn("corrected", lit(True))
    )
    baseline_df = to_baseline_records(
        prune_dedup_columns(raw_df, required_columns)
    ).join(corrected_keys_df, EVENT_KEY, "left")
    combined_df = baseline_df.selectExpr(
        *required_columns, "1 AS count_before", "IF(corrected, 0, 1) AS count_after"
    ).unionByName(
        latest_reports_df.selectExpr(
            *required_columns, "0 AS count_before", "1 AS count_after"
        )
    )
    return (
        filter_department(clean_rows(combined_df, spec), department)
        .groupBy(*group_keys)
        .agg(*sum_measures(["count_before", "count_after"]))
        .withColumn("count_change", col("count_after") - col("count_before"))
        .filter("count_change != 0")
    )
