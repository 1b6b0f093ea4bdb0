"""Record linkage for incidents re-entered under a new id, which deduplication by id misses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from blotter.operators.components import connected_components
from blotter.operators.dedup import EVENT_ID
from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import Workspace, materialize

COMPARED_COLUMNS = (
    "offense",
    "event_year",
    "month_name",
    "event_hour",
    "jurisdiction",
    "neighborhood",
    "attempted",
)


def link_near_duplicates(
    clean: DataFrame,
    compared_columns: Sequence[str] = COMPARED_COLUMNS,
    min_note_length: int = 40,
) -> DataFrame:
    """Group events that have the same long note and differ in at most one of ``compared_columns``.

    Links are transitive. Each event in a group of two or more gets the group's lowest id and its size.

    Any number of events can share a boilerplate note, so pairs are never enumerated. Exact matches are
    first collapsed into one variant, identified by its lowest id, and only variants are linked.
    """
    candidates = clean.filter(isnotnull(EVENT_ID) & (length("note") >= min_note_length))
    match_key = struct(unhex(sha2("note", 256)).alias("note"), *compared_columns)
    events = materialize(
        candidates.select(EVENT_ID, match_key.alias("story")), "noted-events"
    )

    with Workspace(clean.sparkSession, "variants") as workspace:
        shared_notes = workspace.store(
            events.groupBy("story.note").count().filter("count > 1").drop("count")
        )
        shared_note_events = events.join(
            shared_notes, col("story.note") == col("note"), "left_semi"
        )
        variants = shared_note_events.groupBy("story").agg(
            F.min(EVENT_ID).alias("node"), count("*").alias("events")
        )
        variants = workspace.store(variants)

        grouped = variants.join(
            connected_components(_build_variant_edges(variants, compared_columns)),
            "node",
            "left",
        ).select("story", "events", coalesce("root", "node").alias("group_id"))
        group_sizes = (
            grouped.groupBy("group_id")
            .agg(F.sum("events").alias("group_size"))
            .filter("group_size > 1")
        )
        linked = materialize(
            join_skewed_aggregate(grouped, group_sizes, ["group_id"]), "linked-variants"
        )
    return events.join(linked, "story").select(EVENT_ID, "group_id", "group_size")


def _build_variant_edges(
    variants: DataFrame, compared_columns: Sequence[str]
) -> DataFrame:
    """Build the edges that connect variants differing in one column.

    Variants that match on all but a given column form a block, with at most one member per value of
    that column. All members of a block match each other, so one edge from each to the lowest id suffices.
    """

    def build_blocking_key(ignored_column: str) -> Column:
        fields = [
            expr(f"IF({name == ignored_column}, NULL, story.{name})").alias(name)
            for name in compared_columns
        ]
        return struct(lit(ignored_column).alias("ignored"), "story.note", *fields)

    block_members = variants.select(
        "node",
        explode(array(*map(build_blocking_key, compared_columns))).alias("block"),
    )
    return block_members.select(
        "node", F.min("node").over(Window.partitionBy("block")).alias("lowest")
    )
