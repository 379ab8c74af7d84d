"""Calendar expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(day: str | Column) -> Column:
    col = F.col(day) if isinstance(day, str) else day
    return F.trunc(col, "month")


def week_start(day: str | Column) -> Column:
    """The Monday on or before the date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.to_date(F.date_trunc("week", col))


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01, for calendar range frames."""
    col = F.col(day) if isinstance(day, str) else day
    return F.unix_date(col)
