"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Report timestamps are wall-clock times. ``date_format``, ``date_trunc`` and ``timestampdiff``
convert through the session time zone and shift times that fall in a daylight-saving gap, so
these helpers avoid them.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substring_index,
    to_date,
    when,
)

# Day/month/year hour:minute. The second branch matches any other text, which then fails the cast.
_REPORT_TIME = r"(?s)^(?:(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)\z|.*)"
_PADDED_REPORT_TIME = r"^\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d\z"
_NON_LEAP_DAY_MONTH = r"(?:0[1-9]|1\d|2[0-8])/(?:0[1-9]|1[0-2])|(?:29|30)/(?:0[13-9]|1[0-2])|31/(?:0[13578]|1[02])"
_FAST_PATH_PATTERN = (
    rf"^(?:{_NON_LEAP_DAY_MONTH})/[12]\d{{3}} (?:[01]\d|2[0-3]):[0-5]\d\z"
)


def parse_report_time(text: Column) -> Column:
    """A day-first time such as ``03/06/2024 18:30`` or ``8/2/2013 8:5``; else null."""
    # Most timestamps are zero-padded, and substring slicing is three times as fast as regex replace.
    date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        when(text.rlike(_PADDED_REPORT_TIME), concat(date, text.substr(11, 6)))
        .when(text.contains("/"), regexp_replace(text, _REPORT_TIME, "$3-$2-$1 $4"))
        .try_cast("timestamp_ntz")
    )


def is_plain_report_time(text: Column) -> Column:
    """Check for a valid timestamp by regex, without parsing. Non-matches may still be valid."""
    return text.rlike(_FAST_PATH_PATTERN)


def time_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def format_month(ts: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(to_date(ts).cast("string"), "-", 2)


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes elapsed, or null if either input is null or ``end < start``."""
    return when(end >= start, (end - start).cast("interval minute").cast("bigint"))


def epoch_seconds(ts: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00, rounded down."""
    return floor((ts - time_literal(datetime(1970, 1, 1))).cast("decimal(20,6)")).cast(
        "long"
    )
