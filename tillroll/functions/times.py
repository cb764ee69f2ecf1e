"""Reporting periods and timestamps derived from the ISO-8601 strings in events.

Periods are substrings of the raw value, so a month is the buyer's local month and malformed
values still get a period. Only valid values are parsed to timestamps. Nothing here depends on the
session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    substring,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

from tillroll.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}\z"


def day_of(time: ColumnOrName) -> Column:
    """Extract the first 10 characters, normally ``yyyy-MM-dd``."""
    return substring(time, 1, 10)


def month_of(time: ColumnOrName) -> Column:
    """Extract the first 7 characters, normally ``yyyy-MM``."""
    return substring(time, 1, 7)


def zone_of(time: ColumnOrName) -> Column:
    """Extract characters 20 to 25, normally the UTC offset."""
    return substring(time, 20, 6)


def report_date() -> Column:
    """Return an event's processing date, used to assign it to a daily ranking."""
    return day_of("process_time").alias("report_date")


def report_month() -> Column:
    """Return an event's reporting month, based on its local event time."""
    return month_of("event_time").alias("report_month")


def time_zone() -> Column:
    """Return the UTC offset under which an event's usage is reported."""
    return zone_of("event_time").alias("time_zone")


def real_date(day: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string; null for other formats and invalid dates like February 30."""
    day = as_column(day)
    return when(day.rlike(rf"\A{_DATE_PATTERN}\z"), day.try_cast("date"))


def parse_month(month: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM`` string to the first day of that month; null if invalid."""
    return real_date(concat(month, lit("-01")))


def utc_seconds(time: ColumnOrName) -> Column:
    """Convert to whole epoch seconds; null unless the input is a valid timestamp with an offset."""
    time = as_column(time)
    return when(
        time.rlike(_TIMESTAMP_PATTERN), unix_seconds(time.try_cast("timestamp"))
    )


def clock_seconds(time: ColumnOrName) -> Column:
    """Like :func:`utc_seconds`, but use local wall-clock time without applying the offset."""
    time = as_column(time)
    local_as_utc = concat(substring(time, 1, 19), lit("Z"))
    return when(
        time.rlike(_TIMESTAMP_PATTERN), unix_seconds(local_as_utc.try_cast("timestamp"))
    )


def timestamp_from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return timestamp_add("SECOND", as_column(seconds), start_of_day(_EPOCH))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp, such as a file's modification time, to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), start_of_day(_EPOCH))


def start_of_day(day: date) -> Column:
    """Return the start of ``day``, comparable with the tables' ``timestamp_ntz`` columns."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def received_before(day: date) -> Column:
    """Check whether a row was received before the start of ``day``."""
    return col("received_at") < start_of_day(day)


def received_date() -> Column:
    """Return the date on which a row was received."""
    return col("received_at").cast("date").alias("received_date")


def is_valid_duration(duration: ColumnOrName) -> Column:
    """Check whether a duration is between one second and one day, inclusive."""
    return as_column(duration).between(1, SECONDS_PER_DAY)


def next_month_start(day: date) -> date:
    """Return the first day of the next calendar month."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def previous_month(day: date) -> str:
    """Return the previous calendar month relative to ``day``, as ``yyyy-MM``."""
    return (day.replace(day=1) - timedelta(days=1)).isoformat()[:7]
