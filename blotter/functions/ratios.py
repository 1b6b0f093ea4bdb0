"""Column expressions for sums, percentages and rates. Division by zero always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return try_divide(numerator * 100.0, denominator)


def case_count() -> Column:
    """Return the sum of a row's attempted and completed incident counts."""
    return col("attempted_count") + col("completed_count")


def attempt_rate() -> Column:
    """Return the percentage of a row's incidents that were attempted but not completed."""
    return percent(col("attempted_count"), case_count())


def rounded_attempt_rate() -> Column:
    """Return the attempt rate rounded to two decimal places, as shown in reports.

    The double is scaled and rounded half to even. ``round`` and ``bround`` operate on its decimal
    string representation instead, which would change rates such as 23 in 4,000 from 0.57 to 0.58.
    """
    rate = try_divide(col("attempted_count"), case_count()) * 100
    return rint(rate * 100) / 100
