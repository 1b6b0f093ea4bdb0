"""Datasets for the five standard charts, each with the columns ``label``, ``series`` and ``amount``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from blotter.functions.dates import month_label
from blotter.operators.facts import INCIDENT_COUNT, OUTCOME_COLUMNS, monthly_totals
from blotter.operators.rankings import compare_attempted_and_completed, get_top_values
from blotter.operators.series import with_month_position, build_monthly_series
from blotter.vocabulary import STANDARD_MONTH_NUMBERS


def _to_incident_series(df: DataFrame, label: Column) -> DataFrame:
    return df.select(
        label.alias("label"),
        lit("incidents").alias("series"),
        col(INCIDENT_COUNT).alias("amount"),
    )


def neighborhood_bars(fact: DataFrame) -> DataFrame:
    """Return the top ten neighborhoods by incident count."""
    return _to_incident_series(
        get_top_values(fact, "neighborhood"), col("neighborhood")
    )


def timeline(fact: DataFrame) -> DataFrame:
    """Return the incident count for each observed month."""
    return _to_incident_series(
        build_monthly_series(fact, months=STANDARD_MONTH_NUMBERS),
        month_label("month_start"),
    )


def offense_slices(fact: DataFrame) -> DataFrame:
    """Return the ten most frequent offenses."""
    return _to_incident_series(get_top_values(fact, "offense"), col("offense"))


def attempt_stacks(fact: DataFrame) -> DataFrame:
    """Return attempted and completed counts for the top ten neighborhoods by completed incidents."""
    top_neighborhoods_df = compare_attempted_and_completed(fact).selectExpr(
        "neighborhood AS label",
        "attempted_count AS attempted",
        "completed_count AS completed",
    )
    return top_neighborhoods_df.unpivot(
        "label", ["attempted", "completed"], "series", "amount"
    )


def heatmap(fact: DataFrame) -> DataFrame:
    """Return incident counts for every pair of observed month name and observed year, filling missing pairs with 0."""
    monthly_df = with_month_position(monthly_totals(fact))
    # There are at most thirteen distinct month names, so the per-year maps and the collected set stay small.
    counts_by_month = map_from_entries(
        collect_list(struct("month_name", INCIDENT_COUNT))
    )
    yearly_df = monthly_df.groupBy("event_year").agg(counts_by_month.alias("amounts"))
    month_names = monthly_df.agg(collect_set("month_name")).scalar()
    return yearly_df.select(
        "event_year", "amounts", explode(month_names).alias("label")
    ).select(
        "label",
        col("event_year").cast("string").alias("series"),
        coalesce(try_element_at("amounts", col("label")), lit(0)).alias("amount"),
    )


class Chart(NamedTuple):
    """The function that computes a chart's data, and the fact table columns it requires."""

    data: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


CHARTS = {
    "neighborhoods": Chart(neighborhood_bars, ("neighborhood", INCIDENT_COUNT)),
    "timeline": Chart(timeline, ("event_year", "month_name", INCIDENT_COUNT)),
    "offenses": Chart(offense_slices, ("offense", INCIDENT_COUNT)),
    "attempts": Chart(attempt_stacks, ("neighborhood", *OUTCOME_COLUMNS)),
    "heatmap": Chart(heatmap, ("event_year", "month_name", INCIDENT_COUNT)),
}
