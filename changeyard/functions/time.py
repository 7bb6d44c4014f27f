"""UTC time handling that does not depend on the session time zone.

The warehouse stores times as ``timestamp_ntz`` holding UTC wall time.  Casting
between ``timestamp`` and ``timestamp_ntz`` goes through the session zone, so
these helpers go through epoch microseconds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_time(instant: Column) -> Column:
    """``timestamp`` (an instant) -> ``timestamp_ntz`` holding its UTC wall time."""
    return _from_micros(F.unix_micros(instant))


def _from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def millis_to_utc(millis: Column) -> Column:
    """Epoch milliseconds -> ``timestamp_ntz`` UTC wall time."""
    return _from_micros(micros=millis.cast("bigint") * F.lit(1000))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text such as ``2025-02-01T00:07:31.69Z`` -> UTC wall time; NULL when unparseable.

    Text with a zone designator is converted to UTC; text without one is
    taken as UTC wall time already, never as session-zone time.
    """
    has_zone = F.trim(text).rlike(r"(?i)(z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(has_zone, utc_wall_time(F.try_to_timestamp(text))) \
        .otherwise(F.trim(text).try_cast("timestamp_ntz"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_time(instant).cast("date")


def iso_utc_text(instant: Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds, e.g. ``2025-02-01T00:07:31.698322Z``."""
    return F.date_format(utc_wall_time(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall time.

    Built from text, because a Python ``datetime`` literal passes through the
    local and session time zones.
    """
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def instant_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp`` literal for a UTC instant, independent of the session zone."""
    value = as_datetime(value)
    micros = int((value.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    """A naive UTC datetime from a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def daily_runs(first: dt.datetime | str, last: dt.datetime | str) -> list[dt.datetime]:
    """Run times at the same clock time each day from ``first`` to ``last`` inclusive."""
    start, end = as_datetime(first), as_datetime(last)
    days = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(days + 1)]
