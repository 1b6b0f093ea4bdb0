"""Panel data: one time series per neighborhood or offense, all on a shared monthly calendar.

The calendar spans the first to the last month of the included rows, and missing months count as 0.
Both spellings of September are accepted. A series has at most twelve rows for each of the given years.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    datediff,
    expr,
    floor,
    lag,
    lit,
    posexplode,
    row_number,
    size,
    sqrt,
    when,
)

from blotter.functions.dates import month_start
from blotter.functions.ratios import percent, total
from blotter.functions.regression import (
    to_exact_decimal,
    linear_fit_columns,
    regression_aggregates,
)
from blotter.operators.facts import INCIDENT_COUNT, totals
from blotter.operators.frames import fill_gaps, alias_columns
from blotter.operators.rankings import largest_first
from blotter.operators.series import aggregate_by_month
from blotter.scratch import materialize

MONTHS_PER_YEAR = 12


class Panel(NamedTuple):
    """Observed monthly counts for every series, and the range of month indexes in their shared calendar."""

    cells: DataFrame
    calendar: range


def build_monthly_panel(fact: DataFrame, by: Sequence[str], years: range) -> Panel:
    """Aggregate the fact table by series and month, collecting the calendar bounds in the same pass."""
    observation = Observation()
    monthly_counts = aggregate_by_month(fact, by, years=years)
    monthly_counts = materialize(
        monthly_counts.observe(
            observation, F.min("month").alias("first"), F.max("month").alias("last")
        ),
        "panel",
    )
    first_month = observation.get.get("first")
    last_month = observation.get.get("last")
    if first_month is None:
        first_month = last_month = years[0] * MONTHS_PER_YEAR
    return Panel(monthly_counts, range(first_month, last_month + 1))


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month_no`` (1 to 12), derived from the ``month`` index."""
    month = col("month")
    return df.withColumns(
        {
            "year": floor(month / MONTHS_PER_YEAR).cast("int"),
            "month_no": month % MONTHS_PER_YEAR + 1,
        }
    )


def compute_rolling_totals(
    fact: DataFrame, years: range, by: Sequence[str] = ("neighborhood",)
) -> DataFrame:
    """Return gap-filled monthly series with rolling twelve-month totals and year-over-year change."""
    monthly_counts, calendar = build_monthly_panel(fact, by, years)
    series_window = Window.partitionBy(*by).orderBy("month")
    has_full_year = col("month") >= calendar[0] + MONTHS_PER_YEAR - 1
    prior_year_count = lag(INCIDENT_COUNT, MONTHS_PER_YEAR).over(series_window)
    return fill_gaps(monthly_counts, by, "month", calendar[0], calendar[-1]).select(
        *by,
        month_start(col("month")).alias("month_start"),
        INCIDENT_COUNT,
        when(
            has_full_year,
            F.sum(INCIDENT_COUNT).over(
                series_window.rowsBetween(1 - MONTHS_PER_YEAR, 0)
            ),
        ).alias("rolling_12_count"),
        percent(col(INCIDENT_COUNT) - prior_year_count, prior_year_count).alias(
            "year_change_pct"
        ),
    )


def detect_monthly_spikes(
    fact: DataFrame,
    years: range,
    by: Sequence[str] = ("neighborhood",),
    min_count: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Return months more than ``z_threshold`` standard deviations above the previous twelve months' mean.

    The comparison uses exact integer arithmetic, so a month exactly at the threshold is never a spike.
    Missing months contribute nothing to the baseline sums, so gaps need not be filled.
    """
    monthly_counts, calendar = build_monthly_panel(fact, by, years)
    baseline_window = (
        Window.partitionBy(*by).orderBy("month").rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    count = to_exact_decimal(col(INCIDENT_COUNT))
    with_baseline = monthly_counts.withColumns(
        {
            "sum": coalesce(F.sum(count).over(baseline_window), lit(0)),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )
    scaled_deviation = count * MONTHS_PER_YEAR - col("sum")
    scaled_variance = col("squares") * MONTHS_PER_YEAR - col("sum") * col("sum")
    is_spike = (
        (count >= min_count)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    )
    return with_baseline.filter(
        (col("month") >= calendar[0] + MONTHS_PER_YEAR) & is_spike
    ).select(
        *by,
        month_start(col("month")).alias("month_start"),
        INCIDENT_COUNT,
        (col("sum").cast("double") / MONTHS_PER_YEAR).alias("baseline_mean"),
        (sqrt(scaled_variance.cast("double")) / MONTHS_PER_YEAR).alias(
            "baseline_stddev"
        ),
    )


def fit_panel_trends(
    fact: DataFrame, years: range, by: Sequence[str] = ("neighborhood", "offense")
) -> DataFrame:
    """Fit a least-squares line to each series over the full calendar, with the slope per day.

    Gaps are not filled: missing months only affect the sums over x, which all series share.
    """
    monthly_counts, calendar = build_monthly_panel(fact, by, years)
    month_starts = [
        date(month // MONTHS_PER_YEAR, month % MONTHS_PER_YEAR + 1, 1)
        for month in calendar
    ]
    days = [(start - month_starts[0]).days for start in month_starts]
    shared_stats = {
        "points": len(days),
        "first_x": 0,
        "sum_x": sum(days),
        "sum_xx": sum(day * day for day in days),
    }
    aggregates = regression_aggregates(
        datediff(month_start(col("month")), lit(month_starts[0])), col(INCIDENT_COUNT)
    )
    series_aggregates = {
        name: value for name, value in aggregates.items() if name not in shared_stats
    }
    return (
        monthly_counts.groupBy(*by)
        .agg(
            total(INCIDENT_COUNT).alias(INCIDENT_COUNT),
            *alias_columns(series_aggregates),
        )
        .withColumns(
            {name: to_exact_decimal(lit(value)) for name, value in shared_stats.items()}
        )
        .select(*by, INCIDENT_COUNT, *alias_columns(linear_fit_columns()))
    )


def compute_seasonal_index(
    fact: DataFrame, years: range, by: Sequence[str] = ("offense",)
) -> DataFrame:
    """Return each series' average level per month of the year, relative to its yearly mean.

    Only includes years in which the fact table covers all twelve months and the series has incidents.
    """
    monthly_counts = with_year_and_month(aggregate_by_month(fact, by, years=years))
    complete_years = monthly_counts.withColumns(
        {
            "months_covered": bit_count(
                bit_or(expr("shiftleft(1, month_no)")).over(Window.partitionBy("year"))
            ),
            "of_year": F.sum(INCIDENT_COUNT).over(Window.partitionBy("year", *by)),
        }
    ).filter((col("months_covered") == MONTHS_PER_YEAR) & (col("of_year") > 0))
    monthly_ratio_sums = array(
        *[
            expr(
                f"sum(IF(month_no = {month}, {MONTHS_PER_YEAR} * {INCIDENT_COUNT} / of_year, 0))"
            )
            for month in range(1, MONTHS_PER_YEAR + 1)
        ]
    )
    return (
        complete_years.groupBy(*by)
        .agg(
            size(collect_set("year")).cast("bigint").alias("year_count"),
            monthly_ratio_sums.alias("levels"),
        )
        .select(*by, "year_count", posexplode("levels"))
        .selectExpr(
            *by,
            "pos + 1 AS month_no",
            "year_count",
            "col / year_count AS seasonal_index",
        )
    )


def compute_rank_changes(
    fact: DataFrame, key: str = "neighborhood", top: int = 10
) -> DataFrame:
    """Return yearly ranks, year-over-year rank changes, and consecutive years ranked within ``top``."""
    year = col("event_year").cast("bigint")
    rank = col("rank")
    rank_window = Window.partitionBy("event_year").orderBy(*largest_first(key))
    series_window = Window.partitionBy(key).orderBy("event_year")
    ranked = totals(fact, [key, "event_year"]).withColumn(
        "rank", row_number().over(rank_window)
    )
    with_previous_rank = ranked.withColumn(
        "previous_rank",
        when(lag(year).over(series_window) == year - 1, lag(rank).over(series_window)),
    )
    was_in_top = coalesce(col("previous_rank") <= top, lit(False))
    streak_start_year = F.max(when(~was_in_top, year)).over(series_window)
    return with_previous_rank.withColumns(
        {
            "places_gained": col("previous_rank") - rank,
            f"top{top}_streak": when(rank <= top, year - streak_start_year + 1)
            .otherwise(0)
            .cast("int"),
        }
    )
