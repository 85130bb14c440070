"""Column expressions for timezone-naive timestamps.

Accident timestamps have no time zone. Several Spark functions (``try_to_timestamp``,
``date_trunc``, ``timestampdiff``) convert through the session time zone and shift timestamps that
fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    like,
    lit,
    regexp_replace,
    to_date,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
)

SECONDS_PER_DAY = 86_400
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# day/month/year hour:minute[:second]. Other input matches the fallback branch and captures nothing.
_DAY_FIRST_PATTERN = (
    r"(?s)\A(?: *(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?(?::\d\d?)?) *|.*)\z"
)


def parse_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a day-first timestamp with optional seconds, returning null if malformed or invalid.

    For other layouts, pass Spark datetime patterns as ``formats``. The first match is used.
    """
    if formats:
        utc_text = concat(trim(text), lit(" Z"))
        instant = coalesce(
            *(try_to_timestamp(utc_text, lit(f"{fmt} X")) for fmt in formats)
        )
        return time_literal(datetime(1970, 1, 1)) + unix_micros(instant) * expr(
            _MICROSECOND
        )
    return regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4").try_cast(
        "timestamp_ntz"
    )


def has_seconds(text: Column | str) -> Column:
    """Return whether a valid timestamp string includes seconds."""
    return like(text, lit("%:%:%"))


def time_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def _interval_since_epoch_sql(column: str) -> str:
    return f"(`{column}` - TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def local_epoch_seconds(column: str) -> Column:
    """Return whole seconds since 1970-01-01 in wall-clock time."""
    return expr(f"CAST({_interval_since_epoch_sql(column)} AS BIGINT)")


def local_epoch_micros(column: str) -> Column:
    """Return microseconds since 1970-01-01 in wall-clock time."""
    return expr(
        f"CAST(CAST({_interval_since_epoch_sql(column)} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def is_night(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls between 22:00 and 05:59, inclusive."""
    return ~hour(timestamp).between(6, 21)
