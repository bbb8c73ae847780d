"""Helpers for timezone-naive timestamps in shop-local time. Results are independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName, as_column

Period = Literal["week", "month", "year"]

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MICROSECONDS_PER_DAY = 86_400_000_000


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse strings strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if invalid; cast other types directly."""
    column = as_column(column)
    return F.when(
        (F.typeof(column) != "string") | column.rlike(_TIMESTAMP_PATTERN),
        column.try_cast("timestamp_ntz"),
    )


def period_start(timestamp: ColumnOrName, period: Period) -> Column:
    """Truncate a timestamp to the first day of its week, month or year."""
    return F.trunc(as_column(timestamp).cast("date"), period)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    return period_start(timestamp, "week")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounding down: minus one hour gives -1."""
    microseconds = F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )
    microseconds_per_day = F.lit(_MICROSECONDS_PER_DAY)
    return F.call_function(
        "div",
        microseconds - F.pmod(microseconds, microseconds_per_day),
        microseconds_per_day,
    )
