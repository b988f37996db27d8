"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Terminals write dates as dd-MM-yyyy HH:mm:ss.
DATE_PATTERN = r"\A\d\d-\d\d-(?!0000)\d\d\d\d \d\d:\d\d:\d\d\z"


def parse_event_time(text: Column) -> Column:
    """Parse a terminal's date string as a timestamp; null unless it matches the format and is a valid date and time."""
    year = text.substr(7, 4)
    month = text.substr(4, 2)
    day = text.substr(1, 2)
    time_of_day = text.substr(12, 8)
    iso = F.concat(
        year, F.lit("-"), month, F.lit("-"), day, F.lit("T"), time_of_day, F.lit("Z")
    )
    return F.when(text.rlike(DATE_PATTERN), iso.try_cast("timestamp_ltz"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, including negative values and values beyond double precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


def floor_time(timestamp: Column | str, interval_s: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``interval_s``-second interval in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(interval_s)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), DAY_S).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(DAY_S)) / HOUR_S).cast("int")
