"""Event version history (SCD Type 2), with a validity interval for each version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from blotter.functions.text import is_missing
from blotter.operators.corrections import REPORT_ORDER
from blotter.operators.dedup import EVENT_ID
from blotter.scratch import materialize


def build_version_history(
    feed: DataFrame, num_segments: int | None = None
) -> DataFrame:
    """Return one row per version: an event's first report, or one that differs from the previous report.

    Reports with a missing id are dropped. The feed can be heavily skewed toward one event, so reports are
    never windowed by event id alone. Instead, the feed is range-partitioned by event and time into evenly
    sized segments (``num_segments``, or Spark's default). Versions are computed within each segment, and
    the few events that cross a segment boundary are adjusted afterwards.
    """
    record_columns = [
        name for name in feed.columns if name not in (EVENT_ID, *REPORT_ORDER)
    ]
    reports = feed.filter(~is_missing(EVENT_ID)).select(
        EVENT_ID, *REPORT_ORDER, struct(*record_columns).alias("record")
    )
    partitioned = reports.distinct().repartitionByRange(
        *([num_segments] if num_segments else []), EVENT_ID, *REPORT_ORDER
    )
    # Range boundaries are sampled, so materialize the segments to keep them stable across reads.
    segmented = materialize(
        partitioned.withColumn("segment", spark_partition_id()), "segments"
    )

    adjustments = _compute_boundary_adjustments(
        _compute_segment_versions(_get_boundary_reports(segmented))
    )
    versions = _compute_segment_versions(segmented).join(
        materialize(adjustments, "seams"), [EVENT_ID, "segment"], "left"
    )
    duplicate_count = coalesce(col("repeats"), lit(0))
    return versions.filter(col("local_no") > duplicate_count).select(
        EVENT_ID,
        (coalesce(col("earlier"), lit(0)) + col("local_no") - duplicate_count)
        .cast("int")
        .alias("version_no"),
        "report_id",
        col("received_at").alias("valid_from"),
        coalesce("local_end", "later_start").alias("valid_to"),
        "record.*",
    )


def _compute_segment_versions(segmented: DataFrame) -> DataFrame:
    """Compute each event's versions within each segment, independently of the other segments."""
    segment_window = Window.partitionBy(EVENT_ID, "segment").orderBy(*REPORT_ORDER)
    flagged = segmented.withColumn(
        "opens", ~col("record").eqNullSafe(lag("record").over(segment_window))
    )
    return flagged.filter("opens").withColumns(
        {
            "local_no": row_number().over(segment_window),
            "local_end": lead("received_at").over(segment_window),
        }
    )


def _get_boundary_reports(segmented: DataFrame) -> DataFrame:
    """Return the reports of each segment's first and last event (at most two events per segment)."""
    boundary_ids = segmented.groupBy("segment").agg(
        array(F.min(EVENT_ID), F.max(EVENT_ID)).alias("ids")
    )
    return segmented.join(
        broadcast(boundary_ids.select(explode("ids").alias(EVENT_ID))),
        EVENT_ID,
        "left_semi",
    )


def _compute_boundary_adjustments(segment_versions: DataFrame) -> DataFrame:
    """Compute the adjustments needed to merge an event's versions across segments.

    Per event and segment, ``repeats`` is 1 if the first version duplicates the previous segment's last,
    ``earlier`` counts the versions in earlier segments, and ``later_start`` is the start time of the
    next version after this segment.
    """
    segment_stats = segment_versions.groupBy(EVENT_ID, "segment").agg(
        count("*").alias("versions"),
        min_by(struct("record", "received_at", "local_end"), "local_no").alias("first"),
        max_by("record", "local_no").alias("last_record"),
    )
    event_window = Window.partitionBy(EVENT_ID).orderBy("segment")
    duplicate_count = col("repeats")
    start_time = when(duplicate_count == 1, col("first.local_end")).otherwise(
        col("first.received_at")
    )
    return segment_stats.withColumn(
        "repeats",
        col("first.record")
        .eqNullSafe(lag("last_record").over(event_window))
        .cast("int"),
    ).select(
        EVENT_ID,
        "segment",
        "repeats",
        F.sum(col("versions") - duplicate_count)
        .over(event_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
        F.min(start_time)
        .over(event_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("later_start"),
    )
