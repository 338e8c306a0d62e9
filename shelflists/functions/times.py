"""Wall-clock time arithmetic that does not depend on the session's time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal, matching the source tables."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"times are local wall-clock values and carry no zone: {timestamp}"
        )
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def days_before(timestamp: datetime, days: int) -> Column:
    """Return a timestamp literal for the same time of day, ``days`` days earlier."""
    return timestamp_ntz_lit(timestamp - timedelta(days=days))


def started_within(days: int, as_of: datetime) -> Column:
    """Match loans that started strictly after ``as_of`` minus ``days``, with no upper bound."""
    return F.col("xact_start") > days_before(as_of, days)


def month_start(time_col: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(time_col), "month")


def year_month(time_col: Column | str) -> Column:
    """Return the timestamp's year and month as an integer, such as 201606."""
    day = F.to_date(time_col)
    return F.year(day) * 100 + F.month(day)


def previous_instant(time_col: str) -> Column:
    """Subtract one microsecond, so end-inclusive intervals can be treated as end-exclusive."""
    return F.col(time_col) - F.expr("INTERVAL 1 MICROSECOND")


def ceil_to_date(time_col: str) -> Column:
    """Round a timestamp up to the first date whose midnight is at or after it."""
    return F.date_add(F.to_date(previous_instant(time_col)), 1)


def microseconds_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock duration from ``start_col`` to ``end_col`` in microseconds."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def format_date_columns(date_col: Column) -> list[Column]:
    """Format a date as the string columns ``ymd`` (yyyy-MM-dd) and ``mdy`` (MM-dd-yyyy)."""
    return [
        F.date_format(date_col, "yyyy-MM-dd").alias("ymd"),
        F.date_format(date_col, "MM-dd-yyyy").alias("mdy"),
    ]
