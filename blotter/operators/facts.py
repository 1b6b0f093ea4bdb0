"""The incident fact table and its basic aggregations.

Each fact row represents ``incident_count`` incidents, so analyses sum that column rather than count
rows. Totals exclude rows with a null grouping key and treat null counts as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from blotter.functions.ratios import attempt_rate, rounded_attempt_rate, total
from blotter.operators.frames import require_columns
from blotter.vocabulary import BASE_DIMENSIONS, CAPITAL, NO, OPTIONAL_DIMENSIONS, YES

INCIDENT_COUNT = "incident_count"
FACT_ROW_COUNT = "fact_rows"
OUTCOME_COLUMNS = ("attempted_count", "completed_count")


def count_incidents(clean_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count attempted, completed and total incidents by ``dimensions``. Null is a valid group key."""
    require_columns(clean_df, [*dimensions, "attempted"])
    return clean_df.groupBy(*dimensions).agg(
        count_if(col("attempted") == YES).alias("attempted_count"),
        count_if(col("attempted") == NO).alias("completed_count"),
        count("*").alias(INCIDENT_COUNT),
    )


def get_fact_dimensions(columns: Sequence[str]) -> list[str]:
    """Return the five base dimensions plus any optional dimensions present in ``columns``."""
    return [
        *BASE_DIMENSIONS,
        *(name for name in OPTIONAL_DIMENSIONS if name in columns),
    ]


def build_incident_fact(clean_df: DataFrame) -> DataFrame:
    """Build the fact table by counting clean incidents across all available dimensions."""
    return count_incidents(clean_df, get_fact_dimensions(clean_df.columns))


def is_in_department(df: DataFrame, department: str = CAPITAL) -> Column:
    """Return an exact-match predicate on ``department``; always true if ``df`` has no such column."""
    return col("department") == department if "department" in df.columns else lit(True)


def filter_department(df: DataFrame, department: str = CAPITAL) -> DataFrame:
    """Keep the rows that satisfy ``is_in_department``."""
    return df.filter(is_in_department(df, department))


def sum_measures(measures: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each measure, aliased to the measure's name."""
    return [total(name).alias(name) for name in measures]


def totals(
    fact: DataFrame, keys: Sequence[str], measures: Sequence[str] = (INCIDENT_COUNT,)
) -> DataFrame:
    """Sum ``measures`` grouped by ``keys``."""
    require_columns(fact, [*keys, *measures])
    filtered_df = (
        fact.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        if keys
        else fact
    )
    return filtered_df.groupBy(*keys).agg(*sum_measures(measures))


def compute_yearly_totals(fact: DataFrame) -> DataFrame:
    """Return incident totals for each year present in the data."""
    return totals(fact, ["event_year"])


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Return incident totals by year and month name. The two spellings of September are not merged."""
    return totals(fact, ["event_year", "month_name"])


def offense_report(fact: DataFrame) -> DataFrame:
    """Return incident totals by offense."""
    return totals(fact, ["offense"])


def neighborhood_report(fact: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return each neighborhood's three counts, attempt rate to two decimals, and sums of the ``also`` columns."""
    totals_df = totals(
        fact, ["neighborhood"], (INCIDENT_COUNT, *OUTCOME_COLUMNS, *also)
    )
    rate = rounded_attempt_rate().alias("attempt_rate_pct")
    return totals_df.select(
        "neighborhood", INCIDENT_COUNT, *OUTCOME_COLUMNS, rate, *also
    )


def compute_global_attempt_rate(fact: DataFrame) -> DataFrame:
    """Return the overall attempted and completed counts and the attempt rate."""
    return totals(fact, [], OUTCOME_COLUMNS).withColumn(
        "attempt_rate_pct", attempt_rate()
    )


def count_fact_rows(fact: DataFrame) -> Column:
    """Return an aggregate that counts fact rows, summing ``fact_rows`` if the input is pre-aggregated."""
    return (
        total(FACT_ROW_COUNT) if FACT_ROW_COUNT in fact.columns else count("*")
    ).alias(FACT_ROW_COUNT)


def summarize_volume(fact: DataFrame) -> DataFrame:
    """Return the total incident count and the fact row count."""
    require_columns(fact, [INCIDENT_COUNT])
    return fact.agg(*sum_measures([INCIDENT_COUNT]), count_fact_rows(fact))


def count_distinct_neighborhoods(fact: DataFrame) -> DataFrame:
    """Return the exact number of distinct neighborhoods."""
    require_columns(fact, ["neighborhood"])
    return fact.agg(count_distinct("neighborhood").alias("neighborhood_count"))
