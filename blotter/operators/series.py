"""Incidents over time: the monthly series and its trend, yearly change, and the month by year matrix."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from blotter.functions.dates import month_index, month_label, month_start
from blotter.functions.ratios import percent
from blotter.functions.regression import (
    linear_fit_columns,
    regression_aggregates,
    trend_direction,
)
from blotter.functions.text import map_values
from blotter.operators.facts import (
    INCIDENT_COUNT,
    monthly_totals,
    sum_measures,
    compute_yearly_totals,
)
from blotter.operators.frames import alias_columns, require_columns
from blotter.vocabulary import DECREASE, INCREASE, MONTH_NAMES, MONTH_NUMBERS

DATABLE_YEARS = range(1, 10_000)


def aggregate_by_month(
    fact: DataFrame,
    by: Sequence[str] = (),
    months: Mapping[str, int] = MONTH_NUMBERS,
    years: range = DATABLE_YEARS,
) -> DataFrame:
    """Incidents per ``by`` and running ``month`` number. Rows of other ``months`` or ``years`` are dropped."""
    require_columns(fact, [*by, "event_year", "month_name", INCIDENT_COUNT])
    year = col("event_year")
    dated = fact.filter(
        year.between(years[0], years[-1]) & col("month_name").isin(*months)
    )
    return dated.groupBy(
        *by, month_index(year, map_values("month_name", months)).alias("month")
    ).agg(*sum_measures([INCIDENT_COUNT]))


def build_monthly_series(
    fact: DataFrame,
    by: Sequence[str] = (),
    months: Mapping[str, int] = MONTH_NUMBERS,
    years: range = DATABLE_YEARS,
) -> DataFrame:
    """One point per observed month, dated by ``month_start``. Gaps are not filled.

    By default both spellings of September count; pass ``STANDARD_MONTH_NUMBERS`` for the published
    timeline, which leaves ``SETIEMBRE`` out.
    """
    cells = aggregate_by_month(fact, by, months, years)
    return cells.select(
        *by, month_start(col("month")).alias("month_start"), INCIDENT_COUNT
    )


def _build_regression_sums() -> dict[str, Column]:
    return regression_aggregates(unix_date("month_start"), col(INCIDENT_COUNT))


def linear_trend(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A least-squares line through each series: slope per day, intercept at the first month, R squared."""
    return (
        series.groupBy(*by)
        .agg(
            avg(INCIDENT_COUNT).alias("mean_count"),
            *alias_columns(_build_regression_sums()),
        )
        .select(
            *by,
            col("points").alias("month_count"),
            "mean_count",
            *alias_columns(linear_fit_columns()),
        )
        .withColumn("direction", trend_direction(col("slope")))
    )


def fit_trend_line(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each month's total beside its value on the fitted line."""
    # A series has at most twelve rows for each datable year, however many incidents there are.
    whole = Window.partitionBy(*by)
    elapsed = (unix_date("month_start") - col("first_x")).cast("int")
    line = linear_fit_columns()
    return series.withColumns(
        {name: value.over(whole) for name, value in _build_regression_sums().items()}
    ).select(
        *by,
        "month_start",
        elapsed.alias("elapsed_days"),
        INCIDENT_COUNT,
        (line["intercept"] + line["slope"] * elapsed).alias("fitted_count"),
    )


def series_summary(series: DataFrame) -> DataFrame:
    """The first and last month, and the mean over observed months."""
    return series.agg(
        month_label(F.min("month_start")).alias("first_month"),
        month_label(F.max("month_start")).alias("last_month"),
        avg(INCIDENT_COUNT).alias("mean_count"),
    )


def _get_peak_period(period: str) -> Column:
    return min_by(period, struct(-col(INCIDENT_COUNT), period))


def _get_lowest_period(period: str) -> Column:
    return min_by(period, struct(INCIDENT_COUNT, period))


def month_extremes(series: DataFrame) -> DataFrame:
    """The busiest and the quietest observed month. The earliest wins ties."""
    return series.agg(
        month_label(_get_peak_period("month_start")).alias("busiest_month"),
        F.max(INCIDENT_COUNT).alias("busiest_count"),
        month_label(_get_lowest_period("month_start")).alias("quietest_month"),
        F.min(INCIDENT_COUNT).alias("quietest_count"),
    )


def find_year_extremes(fact: DataFrame) -> DataFrame:
    """The busiest and the quietest observed year. The earliest wins ties."""
    return compute_yearly_totals(fact).agg(
        _get_peak_period("event_year").alias("busiest_year"),
        F.max(INCIDENT_COUNT).alias("busiest_year_count"),
        _get_lowest_period("event_year").alias("quietest_year"),
        F.min(INCIDENT_COUNT).alias("quietest_year_count"),
    )


def compute_first_last_change(fact: DataFrame) -> DataFrame:
    """The signed change from the first observed year to the last; null with fewer than two.

    Partial years are compared as they are.
    """
    first = min_by(INCIDENT_COUNT, "event_year")
    last = max_by(INCIDENT_COUNT, "event_year")
    comparable = count("*") > 1
    change = col("change_pct")
    return (
        compute_yearly_totals(fact)
        .agg(
            when(comparable, F.min("event_year")).alias("base_year"),
            when(comparable, percent(last - first, first)).alias("change_pct"),
        )
        .withColumn("direction", when(change > 0, INCREASE).when(change <= 0, DECREASE))
    )


def with_month_position(df: DataFrame, order: Sequence[str] = MONTH_NAMES) -> DataFrame:
    """Add ``month_position``, the name's place in ``order``, and drop rows whose name has none."""
    places = {name: place for place, name in enumerate(order, start=1)}
    return df.filter(col("month_name").isin(*order)).withColumn(
        "month_position", map_values("month_name", places)
    )


def pivot_months_by_year(
    fact: DataFrame, years: Iterable[int] | None = None
) -> DataFrame:
    """Observed month names as rows, a ``y<year>`` column per year, and 0 in empty cells.

    Without ``years``, an extra pass finds the observed ones.
    """
    cells = with_month_position(monthly_totals(fact))
    wide = cells.groupBy("month_name", "month_position").pivot(
        "event_year", None if years is None else list(years)
    )
    matrix = wide.sum(INCIDENT_COUNT).fillna(0)
    return matrix.toDF(
        *matrix.columns[:2], *[f"y{year}" for year in matrix.columns[2:]]
    ).orderBy("month_position")


def peak_month_year(fact: DataFrame) -> DataFrame:
    """The matrix's largest cell. Ties go to the earlier month, then the earlier year."""
    cells = with_month_position(monthly_totals(fact))
    peak = cells.orderBy(desc(INCIDENT_COUNT), "month_position", "event_year").limit(1)
    return peak.select("month_name", "event_year", INCIDENT_COUNT)
