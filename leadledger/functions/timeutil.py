"""UTC day arithmetic that does not depend on the session time zone.

Timestamps are instants; converting them through epoch microseconds gives the
UTC calendar day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def minutes_between(start: Column, end: Column) -> Column:
    """end - start in minutes, to the microsecond, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 60_000_000.0


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours, to the microsecond, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 3_600_000_000.0
