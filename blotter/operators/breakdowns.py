"""Incident breakdowns by neighborhood, offense and victim type.

All window functions here run over totals per category, never over incidents or fact rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, try_divide

from blotter.functions.ratios import attempt_rate, case_count, percent
from blotter.operators.cleaning import FIRST_HOUR, LAST_HOUR
from blotter.operators.facts import (
    INCIDENT_COUNT,
    OUTCOME_COLUMNS,
    count_incidents,
    sum_measures,
    totals,
)
from blotter.operators.frames import fill_gaps, join_skewed_aggregate
from blotter.operators.rankings import largest_first
from blotter.scratch import materialize
from blotter.vocabulary import MEASURES, UNKNOWN_WEEKDAY


def _top_k_per_group(
    counts_df: DataFrame, group_col: str, item_cols: list[str], k: int
) -> DataFrame:
    group_window = Window.partitionBy(group_col)
    return counts_df.select(
        group_col,
        row_number()
        .over(group_window.orderBy(*largest_first(*item_cols)))
        .alias("rank"),
        *item_cols,
        INCIDENT_COUNT,
        percent(col(INCIDENT_COUNT), F.sum(INCIDENT_COUNT).over(group_window)).alias(
            "share_pct"
        ),
    ).filter(col("rank") <= k)


def patrol_priority_slots(fact: DataFrame, k: int = 3) -> DataFrame:
    """Return each neighborhood's ``k`` busiest weekday and time band slots, with their shares of all its known slots."""
    slot_cols = ["weekday_name", "time_band"]
    counts_df = totals(
        fact.filter(col("weekday_name") != UNKNOWN_WEEKDAY),
        ["neighborhood", *slot_cols],
    )
    return _top_k_per_group(counts_df, "neighborhood", slot_cols, k)


def top_offenses_per_neighborhood(fact: DataFrame, k: int = 3) -> DataFrame:
    """Return each neighborhood's ``k`` most frequent offenses.

    ``location_quotient`` is the offense's local share divided by its overall share, so 1 is typical.
    """
    counts_df = materialize(totals(fact, ["neighborhood", "offense"]), "offense-mix")
    grand_total = counts_df.agg(F.sum(INCIDENT_COUNT)).scalar()
    overall_shares_df = totals(counts_df, ["offense"]).select(
        "offense", percent(col(INCIDENT_COUNT), grand_total).alias("usual_pct")
    )
    top_offenses_df = _top_k_per_group(counts_df, "neighborhood", ["offense"], k)
    return join_skewed_aggregate(
        top_offenses_df, overall_shares_df, ["offense"]
    ).select(
        *top_offenses_df.columns,
        try_divide("share_pct", "usual_pct").alias("location_quotient"),
    )


def adjusted_attempt_rates(fact: DataFrame) -> DataFrame:
    """Compute attempt rates adjusted for each neighborhood's offense mix (indirect standardization).

    ``expected_attempts`` is the number of attempts the neighborhood would have if each offense had its
    overall attempt rate there.
    """
    outcomes_df = totals(fact, ["neighborhood", "offense"], OUTCOME_COLUMNS)
    counts_df = materialize(
        outcomes_df.withColumn("case_count", case_count()), "offense-outcomes"
    )
    rate = try_divide(F.sum("attempted_count"), F.sum("case_count"))
    offense_rates_df = counts_df.groupBy("offense").agg(
        coalesce(rate, lit(0.0)).alias("offense_rate")
    )
    ratio = try_divide("attempted_count", "expected_attempts")
    return (
        join_skewed_aggregate(counts_df, offense_rates_df, ["offense"])
        .groupBy("neighborhood")
        .agg(
            *sum_measures(["case_count", "attempted_count"]),
            F.sum(col("case_count") * col("offense_rate")).alias("expected_attempts"),
        )
        .withColumns(
            {
                "attempt_ratio": ratio,
                "adjusted_rate_pct": ratio * 100 * counts_df.agg(rate).scalar(),
            }
        )
    )


def victim_breakdown(fact: DataFrame) -> DataFrame:
    """Count robberies and thefts by victim type and year, with shares of the yearly total and attempt rates."""
    victims_df = fact.selectExpr(
        "robbery_victim AS robbery", "theft_victim AS theft", "event_year", *MEASURES
    )
    counts_df = victims_df.groupBy("robbery", "theft", "event_year").agg(
        *sum_measures(MEASURES)
    )
    unpivoted_df = counts_df.unpivot(
        ["event_year", *MEASURES], ["robbery", "theft"], "victim_group", "victim"
    )
    keys = ["victim_group", "victim", "event_year"]
    yearly_total = F.sum(INCIDENT_COUNT).over(
        Window.partitionBy("victim_group", "event_year")
    )
    return totals(unpivoted_df, keys, MEASURES).select(
        *keys,
        INCIDENT_COUNT,
        percent(col(INCIDENT_COUNT), yearly_total).alias("share_pct"),
        attempt_rate().alias("attempt_rate_pct"),
    )


def hourly_offense_profile(clean_df: DataFrame) -> DataFrame:
    """Count each offense for all 24 hours. Takes cleaned incidents because the fact table only has time bands."""
    observed_df = count_incidents(clean_df, ["offense", "event_hour"]).drop(
        "completed_count"
    )
    hourly_df = fill_gaps(observed_df, ["offense"], "event_hour", FIRST_HOUR, LAST_HOUR)
    offense_window = Window.partitionBy("offense")
    return hourly_df.select(
        "offense",
        "event_hour",
        INCIDENT_COUNT,
        "attempted_count",
        percent(col(INCIDENT_COUNT), F.sum(INCIDENT_COUNT).over(offense_window)).alias(
            "share_pct"
        ),
        (
            row_number().over(offense_window.orderBy(*largest_first("event_hour"))) == 1
        ).alias("is_peak"),
    )


def frequent_hotspots(clean_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the combinations of neighborhood, offense and hour with at least ``min_share`` of all incidents.

    Counts are exact. Like a frequent-items sketch, they are partially aggregated before the shuffle;
    unlike a sketch, they are merged in parallel across many tasks.
    """
    counts_df = clean_df.groupBy("neighborhood", "offense", "event_hour").agg(
        count("*").alias("count_estimate")
    )
    counts_df = materialize(counts_df, "hotspots")
    with_total_df = counts_df.withColumn(
        "total_count", counts_df.agg(F.sum("count_estimate")).scalar()
    )
    return with_total_df.filter(col("count_estimate") / col("total_count") >= min_share)
