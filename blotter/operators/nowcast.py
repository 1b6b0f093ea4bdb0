"""Nowcasts of recent monthly incident counts, including incidents not yet reported.

Reports arrive late, so the most recent months are always undercounted. The chain-ladder method uses
earlier months to estimate how much a count grows with each additional month of delay, then applies
the remaining growth to the later months.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, make_date, year

from blotter.functions.dates import utc_date
from blotter.functions.text import map_values
from blotter.operators.cleaning import VALIDATED_COLUMNS, clean_rows
from blotter.operators.corrections import REPORT_ORDER
from blotter.operators.dedup import EVENT_KEY, with_event_key
from blotter.operators.facts import filter_department
from blotter.operators.frames import get_first_row_per_key
from blotter.scratch import materialize
from blotter.spec import CleaningSpec
from blotter.vocabulary import CAPITAL, MONTH_NUMBERS


def compute_nowcast(
    raw: DataFrame,
    feed: DataFrame,
    spec: CleaningSpec,
    department: str = CAPITAL,
    last_month: int = 12,
) -> DataFrame:
    """Return ``reported_count`` and ``estimated_count`` per neighborhood and month of the as-of year.

    Includes reports received through the end of ``last_month``. ``growth_factor`` is pooled across
    neighborhoods because a single one has too few late reports for a reliable estimate.
    """
    counts = materialize(
        count_events_by_delay(raw, feed, spec, department, last_month), "delays"
    )
    triangle = {
        (month, delay): n
        for month, delay, n in counts.groupBy("month", "delay").sum("count").collect()
    }
    growth_factor = element_at(
        lit(estimate_growth_factors(triangle, last_month)), col("month")
    )
    reported = counts.groupBy("neighborhood", "month").agg(
        F.sum("count").alias("reported_count")
    )
    return reported.select(
        "neighborhood",
        make_date(lit(spec.as_of_year), "month", lit(1)).alias("month_start"),
        "reported_count",
        growth_factor.alias("growth_factor"),
        (col("reported_count") * growth_factor).alias("estimated_count"),
    )


def count_events_by_delay(
    raw: DataFrame,
    feed: DataFrame,
    spec: CleaningSpec,
    department: str,
    last_month: int,
) -> DataFrame:
    """Count new events per neighborhood, ``month`` of the as-of year and ``delay`` in months.

    An event is new if its id is not in ``raw``. Only its first report is considered, which must be valid
    and received in the same year (UTC), no earlier than the month of the event.
    """
    reports = with_event_key(feed).select(
        EVENT_KEY, *REPORT_ORDER, *VALIDATED_COLUMNS, "department"
    )
    existing_keys = with_event_key(raw).select(EVENT_KEY).distinct()
    new_events = get_first_row_per_key(reports, [EVENT_KEY], REPORT_ORDER).join(
        existing_keys, EVENT_KEY, "left_anti"
    )

    received_date = utc_date("received_at")
    month = map_values("month_name", MONTH_NUMBERS)
    in_reporting_period = (year(received_date) == spec.as_of_year) & F.month(
        received_date
    ).between(month, last_month)
    events = filter_department(clean_rows(new_events, spec), department).filter(
        col("event_year") == spec.as_of_year
    )
    delay = F.month(received_date) - month
    return (
        events.filter(in_reporting_period)
        .groupBy("neighborhood", month.alias("month"), delay.alias("delay"))
        .count()
    )


def estimate_growth_factors(
    triangle: dict[tuple[int, int], int], last_month: int
) -> list[float]:
    """Estimate each month's remaining growth factor from counts by month and delay (at most 78 entries)."""

    def compute_development_factor(delay: int) -> float:
        """Return the growth at this delay over the months old enough to observe it, or 1 with no prior counts."""
        observed = [
            (lag, n)
            for (month, lag), n in triangle.items()
            if month + delay <= last_month and lag <= delay
        ]
        prior_total = sum(n for lag, n in observed if lag < delay)
        return sum(n for _, n in observed) / prior_total if prior_total else 1.0

    remaining_delays = (
        range(last_month - month + 1, last_month) for month in range(1, last_month + 1)
    )
    return [
        math.prod(map(compute_development_factor, delays), start=1.0)
        for delays in remaining_delays
    ]
