"""Date and time arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `unix_timestamp` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a timestamp literal that allows predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def cast_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    return cast_to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before `timestamp`."""
    return F.trunc(cast_to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(cast_to_date(timestamp), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact, signed number of seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded, signed number of days from `start` to `end`."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def format_iso_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS`, truncating fractional seconds."""
    truncated = F.substring_index(as_column(timestamp).cast("string"), ".", 1)
    return F.replace(truncated, F.lit(" "), F.lit("T"))
