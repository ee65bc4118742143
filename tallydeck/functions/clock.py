"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the session time zone, which shifts times
that fall in a daylight-saving gap. The expressions here avoid that conversion. String arguments accept a column name
or a SQL expression.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the machine's local time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a UTC time without a zone, got {value.isoformat()}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def day_of(timestamp: str) -> Column:
    """Cast a timestamp to a date."""
    return expr(f"CAST({timestamp} AS DATE)")


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday that starts the week."""
    return expr(
        f"date_sub(CAST({timestamp} AS DATE), weekday(CAST({timestamp} AS DATE)))"
    )


def timestamp_at_hour(day: str, hours: str) -> Column:
    """Return the timestamp a whole number of hours after the start of ``day``."""
    return expr(
        f"CAST(CAST({day} AS DATE) AS TIMESTAMP_NTZ) + ({hours}) * INTERVAL 1 HOUR"
    )


def day_start(timestamp: str) -> Column:
    """Truncate a timestamp to midnight."""
    return expr(f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)")


def window_start(timestamp: str, minutes: int) -> Column:
    """Return the start of the tumbling window of ``minutes`` that contains a timestamp, or null for null input.

    A tumbling window uses integer arithmetic and is several times faster than any calendar function, but it drops rows
    with a null timestamp, hence the epoch placeholder. Spark allows one window per ``select`` or ``groupBy``.
    """
    return expr(
        f"IF(({timestamp}) IS NULL, NULL, window(coalesce({timestamp}, {_EPOCH}), '{minutes} minutes').start)"
    )


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return window_start(timestamp, 60)


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision so that sums are order-independent."""
    return expr(f"CAST(({end}) - ({start}) AS DECIMAL(18, 6))")


def to_instant(timestamp: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the only type that watermarks accept."""
    return timestamp_seconds(seconds_between(_EPOCH, timestamp))


def from_instant(instant: str) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return expr(f"{_EPOCH} + unix_micros({instant}) * INTERVAL 1 MICROSECOND")


def is_in_days(day: Column, days: Iterable[date | None]) -> Column:
    """Check whether a date is in ``days``. A ``None`` entry matches null dates."""
    days = list(days)
    is_listed = day.isin(
        [expr(f"DATE '{value}'") for value in days if value is not None]
    )
    return is_listed | day.isNull() if None in days else is_listed
