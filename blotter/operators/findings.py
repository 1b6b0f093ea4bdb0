"""Single-row summary findings that accompany the charts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.operators import rankings, series, summaries
from blotter.operators.facts import INCIDENT_COUNT, OUTCOME_COLUMNS
from blotter.operators.frames import has_columns, merge_single_row_tables
from blotter.vocabulary import STANDARD_MONTH_NUMBERS

_TIME_SERIES_COLUMNS = ("event_year", "month_name", INCIDENT_COUNT)


def _wrap_series_finding(
    finding_fn: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return lambda fact: finding_fn(
        series.build_monthly_series(fact, months=STANDARD_MONTH_NUMBERS)
    )


# Finding name -> (function, required fact columns).
_FINDING_SPECS = {
    "executive_summary": (summaries.executive_summary, (INCIDENT_COUNT,)),
    "leader_gap": (rankings.leader_gap, ("neighborhood", INCIDENT_COUNT)),
    "series_summary": (
        _wrap_series_finding(series.series_summary),
        _TIME_SERIES_COLUMNS,
    ),
    "month_extremes": (
        _wrap_series_finding(series.month_extremes),
        _TIME_SERIES_COLUMNS,
    ),
    "linear_trend": (_wrap_series_finding(series.linear_trend), _TIME_SERIES_COLUMNS),
    "leading_offense": (
        lambda fact: rankings.compute_offense_shares(fact).filter("rank = 1"),
        ("offense", INCIDENT_COUNT),
    ),
    "offense_concentration": (
        rankings.offense_concentration,
        ("offense", INCIDENT_COUNT),
    ),
    "attempt_rate_extremes": (
        rankings.attempt_rate_extremes,
        ("neighborhood", *OUTCOME_COLUMNS),
    ),
    "peak_month_year": (series.peak_month_year, _TIME_SERIES_COLUMNS),
}

# The columns, with aliases, that each finding adds to the executive summary in the combined single-row output.
_HEADLINE_COLUMNS = {
    "leader_gap": ("gap",),
    "series_summary": ("first_month", "last_month", "mean_count"),
    "month_extremes": (
        "busiest_month",
        "busiest_count",
        "quietest_month",
        "quietest_count",
    ),
    "linear_trend": ("slope", "r_squared", "direction AS trend_direction"),
    "leading_offense": ("offense AS top_offense", "share_pct AS top_offense_share_pct"),
    "offense_concentration": ("share_pct AS top3_offense_share_pct",),
    "attempt_rate_extremes": (
        "best_neighborhood",
        "best_rate_pct",
        "worst_neighborhood",
        "worst_rate_pct",
    ),
    "peak_month_year": (
        "month_name AS peak_month_name",
        "event_year AS peak_year",
        f"{INCIDENT_COUNT} AS peak_count",
    ),
}


def compute_findings(fact: DataFrame) -> dict[str, DataFrame]:
    """Compute each finding whose required columns are in ``fact``, as a DataFrame of at most one row."""
    return {
        name: finding_fn(fact)
        for name, (finding_fn, required_columns) in _FINDING_SPECS.items()
        if has_columns(fact, required_columns)
    }


def all_findings(fact: DataFrame) -> DataFrame:
    """Merge the results of ``compute_findings`` into a single row. An empty finding yields null columns."""
    return merge_single_row_tables(
        *[
            finding_df.selectExpr(*_HEADLINE_COLUMNS.get(name, "*"))
            for name, finding_df in compute_findings(fact).items()
        ]
    )
