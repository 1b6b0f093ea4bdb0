"""Disclosure control for published counts: small groups are rolled up into coarser ones instead of being suppressed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.functions.text import quoted
from blotter.operators.facts import INCIDENT_COUNT
from blotter.operators.frames import require_columns, union_parts

# Ordered from coarsest to finest. The last column is rolled up first.
HIERARCHY = (
    "department",
    "event_year",
    "offense",
    "jurisdiction",
    "neighborhood",
    "month_name",
    "time_band",
)


def pooled_counts(
    fact: DataFrame, hierarchy: Sequence[str] = HIERARCHY, min_count: int = 5
) -> DataFrame:
    """Roll up small groups and return ``(depth, *hierarchy, incident_count)``, counting each incident exactly once.

    A group on the first ``depth`` columns is emitted if it has at least ``min_count`` incidents not already
    counted in a finer group; its remaining columns are null. Null is a valid group key, and rows without a
    positive count are ignored. Any remainder below ``min_count`` at depth 0 becomes one row with a null depth.

    Only the first aggregation scans the fact rows. Each later one reads the small groups from the previous
    level, whose shuffle Spark reuses for both the emitted and the rolled-up groups.
    """
    require_columns(fact, [*hierarchy, INCIDENT_COUNT])
    columns = list(map(quoted, hierarchy))
    meets_threshold = col(INCIDENT_COUNT) >= min_count
    remaining_df = fact.filter(col(INCIDENT_COUNT) > 0)
    level_dfs = []
    for depth in reversed(range(len(columns) + 1)):
        grouped_df = remaining_df.groupBy(*columns[:depth]).agg(
            F.sum(INCIDENT_COUNT).alias(INCIDENT_COUNT)
        )
        level_dfs.append(
            grouped_df.filter(meets_threshold).withColumn("depth", lit(depth))
        )
        remaining_df = grouped_df.filter(~meets_threshold)
    return union_parts(*level_dfs, remaining_df).select(
        "depth", *columns, INCIDENT_COUNT
    )
