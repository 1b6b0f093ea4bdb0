"""Forecast monthly incidents one year ahead from a yearly level, a trend and seasonal shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    transform,
    when,
)

from blotter.functions.dates import month_index, month_start
from blotter.operators.facts import INCIDENT_COUNT, sum_measures
from blotter.operators.frames import fill_gaps
from blotter.operators.panels import (
    MONTHS_PER_YEAR,
    build_monthly_panel,
    with_year_and_month,
)

# Weight of each year relative to the following year.
_YEARLY_DECAY = 0.88
# Ridge penalty added to the weighted sum of squares of the years, so a short history gives a flatter trend.
_TREND_PENALTY = 20.0
# A year without incidents is treated as missing data if the non-empty years average at least this many.
_GAP_IMPUTATION_DIVISOR = 12
# Incident count at which a series' own seasonality has the same weight as the pooled seasonality.
_SEASONAL_PRIOR_WEIGHT = 3000.0


def forecast_year(
    fact: DataFrame, year: int, first_year: int, key: str = "neighborhood"
) -> DataFrame:
    """Forecast all twelve months of ``year`` for each ``key`` with data between ``first_year`` and ``year - 1``.

    ``forecast_count`` is fit on those earlier years only. ``actual_count`` is the month's count in
    ``fact``, so a past year can be used for backtesting.
    """
    panel_df, calendar = build_monthly_panel(fact, [key], range(first_year, year + 1))
    panel_df = with_year_and_month(panel_df)
    history_df = panel_df.filter(col("year") < year)
    actuals_df = panel_df.filter(col("year") == year).select(
        key, "month_no", col(INCIDENT_COUNT).alias("actual_count")
    )
    levels_df = _forecast_yearly_totals(
        history_df, key, calendar[0] // MONTHS_PER_YEAR, year
    )
    return (
        _estimate_seasonal_shares(history_df, key)
        .join(levels_df, key)
        .join(actuals_df, [key, "month_no"], "left")
        .select(
            key,
            month_start(month_index(lit(year), col("month_no"))).alias("month_start"),
            coalesce("actual_count", lit(0)).alias("actual_count"),
            greatest(col("level") * col("share"), lit(0.0)).alias("forecast_count"),
        )
    )


def _forecast_yearly_totals(
    history_df: DataFrame, key: str, first_year: int, year: int
) -> DataFrame:
    """Forecast each series' total for ``year`` with a linear regression weighted toward recent years."""
    yearly_df = fill_gaps(
        history_df.groupBy(key, "year").agg(*sum_measures([INCIDENT_COUNT])),
        [key],
        "year",
        first_year,
        year - 1,
    )
    count = col(INCIDENT_COUNT)
    x = col("year") - year
    nonzero_mean = avg(when(count != 0, count)).over(Window.partitionBy(key))
    is_gap = (count == 0) & (nonzero_mean >= _GAP_IMPUTATION_DIVISOR)
    weighted_df = yearly_df.withColumn(
        "weight", when(is_gap, 0.0).otherwise(F.pow(lit(_YEARLY_DECAY), -x - 1))
    )

    weight = col("weight")
    mean_x = F.sum(weight * x) / F.sum(weight)
    mean_y = F.sum(weight * count) / F.sum(weight)
    ss_xy = F.sum(weight * x * count) - F.sum(weight * x) * mean_y
    ss_xx = F.sum(weight * x * x) - F.sum(weight * x) * mean_x
    return weighted_df.groupBy(key).agg(
        (mean_y - ss_xy / (ss_xx + _TREND_PENALTY) * mean_x).alias("level")
    )


def _estimate_seasonal_shares(history_df: DataFrame, key: str) -> DataFrame:
    """Estimate each series' monthly shares of the year, shrunk toward the pooled shares of all series."""
    non_negative_df = history_df.withColumn(
        INCIDENT_COUNT, greatest(INCIDENT_COUNT, lit(0))
    )
    # Add-one smoothing keeps the pooled shares defined even for a very sparse history.
    smoothed_counts = array(
        *[
            expr(f"1 + sum(IF(month_no = {month}, {INCIDENT_COUNT}, 0))")
            for month in range(1, MONTHS_PER_YEAR + 1)
        ]
    )
    pooled_shares = non_negative_df.agg(
        transform(
            smoothed_counts,
            lambda count: count / (F.sum(INCIDENT_COUNT) + MONTHS_PER_YEAR),
        )
    ).scalar()

    monthly_df = fill_gaps(
        non_negative_df.groupBy(key, "month_no").agg(*sum_measures([INCIDENT_COUNT])),
        [key],
        "month_no",
        1,
        MONTHS_PER_YEAR,
    )
    blended_count = (
        col(INCIDENT_COUNT)
        + get(pooled_shares, col("month_no") - 1) * _SEASONAL_PRIOR_WEIGHT
    )
    share = blended_count / (
        F.sum(INCIDENT_COUNT).over(Window.partitionBy(key)) + _SEASONAL_PRIOR_WEIGHT
    )
    return monthly_df.select(key, "month_no", share.alias("share"))
