"""Least-squares linear regression on integer data.

Sums use exact decimals, so a constant series has a slope of exactly 0 and the sign of a trend never
depends on the order in which partitions are aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from blotter.vocabulary import FALLING, RISING


def to_exact_decimal(value: Column) -> Column:
    """Cast an integer to a wide decimal to avoid rounding and integer overflow in sums and squares."""
    return value.cast("decimal(38, 0)")


def regression_aggregates(x: Column, y: Column) -> dict[str, Column]:
    """Return the named aggregates required by ``linear_fit_columns``."""
    x, y = to_exact_decimal(x), to_exact_decimal(y)
    return {
        "points": count(y),
        "first_x": F.min(x),
        "sum_x": F.sum(x),
        "sum_xx": F.sum(x * x),
        "sum_y": F.sum(y),
        "sum_xy": F.sum(x * y),
        "sum_yy": F.sum(y * y),
    }


def linear_fit_columns() -> dict[str, Column]:
    """Compute the slope, intercept at the minimum x, and R squared from the ``regression_aggregates`` columns.

    All three are null with fewer than two points, and R squared is null for a constant series.
    """
    scaled_var_x = "CAST(points * sum_xx - sum_x * sum_x AS DOUBLE)"
    scaled_var_y = "CAST(points * sum_yy - sum_y * sum_y AS DOUBLE)"
    scaled_cov = "CAST(points * sum_xy - sum_x * sum_y AS DOUBLE)"
    slope = f"try_divide({scaled_cov}, {scaled_var_x})"
    sum_x_offsets = "CAST(sum_x - points * first_x AS DOUBLE)"
    return {
        "slope": expr(slope),
        "intercept": expr(
            f"try_divide(CAST(sum_y AS DOUBLE) - {slope} * {sum_x_offsets}, points)"
        ),
        "r_squared": expr(
            f"try_divide({scaled_cov} * {scaled_cov}, {scaled_var_x} * {scaled_var_y})"
        ),
    }


def trend_direction(slope: Column) -> Column:
    """Return ``RISING`` for a positive slope, ``FALLING`` for a zero or negative slope, and null for null."""
    return when(slope > 0, RISING).when(slope <= 0, FALLING)
