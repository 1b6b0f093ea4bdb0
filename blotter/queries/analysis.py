"""Standard analysis queries on the capital's fact rows: totals, rankings, trend and summary."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import facts, rankings, series, summaries
from blotter.queries.tables import CLEANING_SPEC, read_capital_counts
from blotter.vocabulary import STANDARD_MONTH_NUMBERS


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, concentration, attempt rate and yearly change in one row."""
    return summaries.executive_summary(read_capital_counts(spark, data_dir))


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and the fact row count."""
    return facts.summarize_volume(read_capital_counts(spark, data_dir))


def distinct_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct neighborhoods."""
    return facts.count_distinct_neighborhoods(read_capital_counts(spark, data_dir))


def global_attempt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall attempted and completed incident counts and the attempt rate."""
    return facts.compute_global_attempt_rate(read_capital_counts(spark, data_dir))


def offense_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per offense, most frequent first."""
    return facts.offense_report(read_capital_counts(spark, data_dir)).orderBy(
        *rankings.largest_first("offense")
    )


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighborhoods by incident count."""
    return rankings.get_top_neighborhoods(read_capital_counts(spark, data_dir))


def leader_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top neighborhood by incident count and its lead over the second."""
    return rankings.leader_gap(read_capital_counts(spark, data_dir))


def neighborhood_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three neighborhoods' share of all incidents."""
    return rankings.compute_neighborhood_concentration(
        read_capital_counts(spark, data_dir)
    )


def offense_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten offenses, each with its share of their combined total."""
    return rankings.compute_offense_shares(read_capital_counts(spark, data_dir))


def offense_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three offenses' share of the top ten total."""
    return rankings.offense_concentration(read_capital_counts(spark, data_dir))


def attempts_vs_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempted and completed counts for the top ten neighborhoods by completed incidents."""
    return rankings.compare_attempted_and_completed(
        read_capital_counts(spark, data_dir)
    )


def attempt_rate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest and lowest attempt rates among the top ten neighborhoods by completed incidents."""
    return rankings.attempt_rate_extremes(read_capital_counts(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per year."""
    return facts.compute_yearly_totals(read_capital_counts(spark, data_dir))


def year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years with the most and fewest incidents."""
    return series.find_year_extremes(read_capital_counts(spark, data_dir))


def first_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in incident count from the first year to the last."""
    return series.compute_first_last_change(read_capital_counts(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per year and month name."""
    return facts.monthly_totals(read_capital_counts(spark, data_dir))


def calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per month name across all years, in calendar order."""
    month_totals_df = facts.totals(read_capital_counts(spark, data_dir), ["month_name"])
    return series.with_month_position(month_totals_df).orderBy("month_position")


def month_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-by-year pivot table with one column per accepted year."""
    return series.pivot_months_by_year(
        read_capital_counts(spark, data_dir), CLEANING_SPEC.years
    )


def peak_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and year with the most incidents."""
    return series.peak_month_year(read_capital_counts(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly time series of incident counts, which excludes months spelled ``SETIEMBRE``."""
    return series.build_monthly_series(
        read_capital_counts(spark, data_dir), months=STANDARD_MONTH_NUMBERS
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month, last month and mean of the monthly series."""
    return series.series_summary(monthly_series(spark, data_dir))


def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the most and fewest incidents in the monthly series."""
    return series.month_extremes(monthly_series(spark, data_dir))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of the monthly series and its direction."""
    return series.linear_trend(monthly_series(spark, data_dir)).drop("mean_count")


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series with each month's fitted trend value."""
    return series.fit_trend_line(monthly_series(spark, data_dir))
