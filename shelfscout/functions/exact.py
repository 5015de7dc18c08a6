"""Exact means and rounding using fixed-point arithmetic.

Labels compare a value with a mean, so floating-point error matters: averaged as doubles, three ratings of
3.7 all fall below their own mean. These helpers use integer arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every measure (rating, count, dollars) is an integer number of ten-thousandths.
FIXED_POINT_SCALE = 10_000


def to_fixed_point(measure: str) -> Column:
    """Convert a measure to an integer number of ten-thousandths."""
    return F.expr(f"CAST({measure} * {FIXED_POINT_SCALE}L AS BIGINT)")


def sum_fixed_point(measure: str) -> Column:
    """Sum a measure in ten-thousandths, using a decimal wide enough to avoid overflow."""
    return F.expr(
        f"CAST(sum(CAST({measure} AS DECIMAL(14,4))) * {FIXED_POINT_SCALE} AS DECIMAL(28,0))"
    )


def mean_as_double(total: str, count: str) -> Column:
    """Return the mean as a double from a fixed-point ``total`` and a ``count``, or null if the count is 0."""
    return F.expr(
        f"try_divide(CAST({total} AS DOUBLE), CAST({count} AS DOUBLE) * {FIXED_POINT_SCALE})"
    )


def mean_as_comparable_decimal(total: str, count: str) -> Column:
    """Return the mean as a compact decimal that compares with any measure exactly as the true mean does.

    The mean is truncated to four decimal places, with a 5 appended if there is a remainder. No measure lies
    between this value and the true mean, and per-row comparisons avoid high-precision arithmetic.
    """
    divisor = f"nullif({count}, 0)"
    scaled_mean = f"({total} div {divisor}) * 10 + 5 * CAST(signum({total} % {divisor}) AS BIGINT)"
    return F.expr(
        f"CAST(CAST({scaled_mean} AS DECIMAL(15,0)) * 0.00001BD AS DECIMAL(15,5))"
    )


def rounded_percent(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Compute ``100 * numerator / denominator`` for integers, rounding once, half away from zero.

    The result is a double, null if ``denominator`` is 0, and never negative zero.
    """
    half_steps = _integer_divide(
        numerator * (200 * 10**decimal_places), F.nullif(denominator, F.lit(0))
    )
    return (half_steps - _integer_divide(half_steps, F.lit(2))) / 10**decimal_places


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
