"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.expr(
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}L)) div {period_micros}L"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_week(timestamp: str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def daily_rate(amount: Column, elapsed_micros: Column) -> Column:
    """Compute a per-day rate, using a single division so that equal rates produce identical doubles."""
    return F.try_divide(amount.cast("double") * MICROS_PER_DAY, elapsed_micros)
