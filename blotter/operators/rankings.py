"""Top neighborhoods and offenses. Ties are broken by name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from blotter.functions.ratios import attempt_rate, case_count, percent, total
from blotter.operators.facts import (
    INCIDENT_COUNT,
    OUTCOME_COLUMNS,
    sum_measures,
    totals,
)
from blotter.operators.frames import (
    require_columns,
    merge_single_row_tables,
    get_top_k_rows,
)


def largest_first(*names: str, measure: str = INCIDENT_COUNT) -> list[Column]:
    """Return the sort order used by all rankings: ``measure`` descending, then ``names`` ascending."""
    return [desc(measure), *map(asc, names)]


def get_top_values(fact: DataFrame, key: str, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` values of a dimension by incident count, ranked from 1."""
    return get_top_k_rows(totals(fact, [key]), largest_first(key), k)


def get_top_neighborhoods(fact: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` neighborhoods by incident count."""
    return get_top_values(fact, "neighborhood", k)


def leader_gap(fact: DataFrame) -> DataFrame:
    """Return the top neighborhood and its lead over the runner-up (null if there is no runner-up)."""
    runner_up_count = lead(INCIDENT_COUNT).over(Window.orderBy("rank"))
    return (
        get_top_neighborhoods(fact, 2)
        .withColumn("gap", col(INCIDENT_COUNT) - runner_up_count)
        .filter("rank = 1")
        .drop("rank")
    )


def compute_neighborhood_concentration(fact: DataFrame) -> DataFrame:
    """Return the top neighborhood and the top three neighborhoods' share of all incidents."""
    require_columns(fact, ["neighborhood", INCIDENT_COUNT])
    # Incidents with a null neighborhood count toward the total. Sorting them last, instead of filtering
    # them out, lets both aggregations share one scan.
    counts = fact.groupBy("neighborhood").agg(*sum_measures([INCIDENT_COUNT]))
    top_neighborhoods = get_top_k_rows(
        counts, [isnull("neighborhood"), *largest_first("neighborhood")], 3
    ).dropna()
    return merge_single_row_tables(
        top_neighborhoods.agg(
            min_by("neighborhood", "rank").alias("top_neighborhood"),
            total(INCIDENT_COUNT).alias("top3_count"),
        ),
        counts.agg(*sum_measures([INCIDENT_COUNT])),
    ).withColumn("top3_share_pct", percent(col("top3_count"), col(INCIDENT_COUNT)))


def compute_offense_shares(fact: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` offenses, each with its share of the top-``k`` subtotal rather than of all incidents."""
    subtotal = F.sum(INCIDENT_COUNT).over(Window.partitionBy())
    return get_top_values(fact, "offense", k).withColumn(
        "share_pct", percent(col(INCIDENT_COUNT), subtotal)
    )


def offense_concentration(fact: DataFrame, top: int = 3, k: int = 10) -> DataFrame:
    """Return the ``top`` most frequent offenses' share of the top-``k`` subtotal."""
    top_count = total(when(col("rank") <= top, col(INCIDENT_COUNT)))
    subtotal = total(INCIDENT_COUNT)
    return get_top_values(fact, "offense", k).agg(
        top_count.alias(f"top{top}_count"),
        subtotal.alias(f"top{k}_count"),
        percent(top_count, subtotal).alias("share_pct"),
    )


def compare_attempted_and_completed(fact: DataFrame, k: int | None = 10) -> DataFrame:
    """Return both outcome counts and the attempt rate for the top ``k`` neighborhoods by completed incidents."""
    counts = totals(fact, ["neighborhood"], OUTCOME_COLUMNS)
    top_neighborhoods = get_top_k_rows(
        counts, largest_first("neighborhood", measure="completed_count"), k
    )
    return top_neighborhoods.withColumn(
        "attempt_rate_pct", coalesce(attempt_rate(), lit(0.0))
    )


def attempt_rate_extremes(fact: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the highest and lowest attempt rates in ``compare_attempted_and_completed``, breaking ties by rank."""
    rate = col("attempt_rate_pct")
    extremes = (
        compare_attempted_and_completed(fact, k)
        .filter(case_count() != 0)
        .agg(
            min_by("neighborhood", struct(-rate, "rank")).alias("best_neighborhood"),
            F.max(rate).alias("best_rate_pct"),
            min_by("neighborhood", struct(rate, "rank")).alias("worst_neighborhood"),
            F.min(rate).alias("worst_rate_pct"),
        )
    )
    return extremes.filter("best_neighborhood IS NOT NULL")
