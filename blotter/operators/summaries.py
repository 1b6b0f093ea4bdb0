"""Summary metrics for the analyzed department, for each department, and for each hierarchy level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping,
    grouping_id,
    row_number,
    when,
)

from blotter.functions.ratios import attempt_rate, percent, total
from blotter.operators.facts import (
    FACT_ROW_COUNT,
    INCIDENT_COUNT,
    OUTCOME_COLUMNS,
    count_distinct_neighborhoods,
    compute_global_attempt_rate,
    count_fact_rows,
    sum_measures,
    summarize_volume,
)
from blotter.operators.frames import (
    has_columns,
    require_columns,
    merge_single_row_tables,
)
from blotter.operators.rankings import largest_first, compute_neighborhood_concentration
from blotter.operators.series import compute_first_last_change, find_year_extremes
from blotter.scratch import materialize
from blotter.vocabulary import MEASURES

HIERARCHY = ("department", "jurisdiction", "neighborhood", "offense")

_SUMMARY_COLUMNS = (
    INCIDENT_COUNT,
    *OUTCOME_COLUMNS,
    FACT_ROW_COUNT,
    "neighborhood_count",
    "top_neighborhood",
    "top3_share_pct",
    "attempt_rate_pct",
    "busiest_year",
    "busiest_year_count",
    "quietest_year",
    "quietest_year_count",
    "base_year",
    "change_pct",
    "direction",
)


def executive_summary(fact: DataFrame) -> DataFrame:
    """Return volume, geographic concentration, attempt rate and yearly change as a single row.

    The fact table is scanned once. Metrics whose input columns are missing are omitted.
    """
    require_columns(fact, [INCIDENT_COUNT])
    group_keys = [
        name for name in ("neighborhood", "event_year") if name in fact.columns
    ]
    measures = [name for name in MEASURES if name in fact.columns]
    aggregated_df = materialize(
        fact.groupBy(*group_keys).agg(*sum_measures(measures), count_fact_rows(fact)),
        "summary",
    )
    metric_dfs = [summarize_volume(aggregated_df)]
    if "neighborhood" in group_keys:
        metric_dfs += [
            count_distinct_neighborhoods(aggregated_df),
            compute_neighborhood_concentration(aggregated_df),
        ]
    if has_columns(aggregated_df, OUTCOME_COLUMNS):
        metric_dfs += [compute_global_attempt_rate(aggregated_df)]
    if "event_year" in group_keys:
        metric_dfs += [
            find_year_extremes(aggregated_df),
            compute_first_last_change(aggregated_df),
        ]
    summary = merge_single_row_tables(*metric_dfs)
    return summary.select(
        *[name for name in _SUMMARY_COLUMNS if name in summary.columns]
    )


def summarize_departments(fact: DataFrame) -> DataFrame:
    """Return volume, top dimension values, concentration and attempt rate per department, including null."""
    dimensions = ["neighborhood", "offense", "event_year"]
    require_columns(fact, ["department", *dimensions, *MEASURES])
    aggregated_df = fact.groupBy("department", *dimensions).agg(*sum_measures(MEASURES))
    subtotals = aggregated_df.groupingSets(
        [["department", dimension] for dimension in dimensions],
        "department",
        *dimensions,
    ).agg(
        grouping_id().alias("aspect"),
        (grouping("neighborhood") == 0).alias("by_neighborhood"),
        *sum_measures(MEASURES),
    )
    rank = row_number().over(
        Window.partitionBy("department", "aspect").orderBy(*largest_first(*dimensions))
    )

    def get_top_value(dimension: str) -> Column:
        return F.max(when(col("place") == 1, col(dimension)))

    def sum_over_neighborhoods(measure: str, condition: Column | bool = True) -> Column:
        return total(when(col("by_neighborhood") & condition, col(measure)))

    departments = (
        subtotals.withColumn("place", rank)
        .groupBy("department")
        .agg(
            *[sum_over_neighborhoods(measure).alias(measure) for measure in MEASURES],
            sum_over_neighborhoods(INCIDENT_COUNT, col("place") <= 3).alias(
                "top3_count"
            ),
            count("neighborhood").alias("neighborhood_count"),
            get_top_value("neighborhood").alias("top_neighborhood"),
            get_top_value("offense").alias("top_offense"),
            get_top_value("event_year").alias("busiest_year"),
        )
    )
    departments = materialize(departments, "departments")
    return departments.select(
        "department",
        INCIDENT_COUNT,
        percent(
            col(INCIDENT_COUNT), departments.agg(F.sum(INCIDENT_COUNT)).scalar()
        ).alias("share_pct"),
        "neighborhood_count",
        "top_neighborhood",
        "top_offense",
        "busiest_year",
        percent(col("top3_count"), col(INCIDENT_COUNT)).alias("top3_share_pct"),
        attempt_rate().alias("attempt_rate_pct"),
    )


def rollup_hierarchy(fact: DataFrame, levels: Sequence[str] = HIERARCHY) -> DataFrame:
    """Return counts and attempt rate at every ``depth`` of the hierarchy, where 0 is the grand total."""
    require_columns(fact, [*levels, *MEASURES])
    # A rollup duplicates its input once per depth, so pre-aggregate to the leaf level first.
    leaf_totals = fact.groupBy(*levels).agg(*sum_measures(MEASURES))
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    return (
        leaf_totals.rollup(*levels)
        .agg(depth, *sum_measures(MEASURES))
        .select("depth", *levels, *MEASURES, attempt_rate().alias("attempt_rate_pct"))
    )
