"""Calendar parts of instants in UTC, whatever the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these
work on microseconds since the epoch instead, so a UTC day or hour is the same
in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_week(ts: Column) -> Column:
    """Number of the seven-day period, counted from the epoch in UTC, that an instant falls in."""
    return F.floor(F.unix_micros(ts) / (7 * _MICROS_PER_DAY)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour containing ``ts`` starts."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR).cast("bigint"))
