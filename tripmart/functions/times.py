"""Trip datetimes and instants.

Trip start times are wall-clock text with no zone. A valid text has exactly
the shape ``yyyy-MM-dd HH:mm:ss`` and names a real date and time; it becomes a
``TIMESTAMP_NTZ``, so no session time zone can shift it. Instants such as
upload and arrival times are converted with epoch arithmetic, which is also
independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_datetime(c: Column) -> Column:
    """The wall-clock time of a valid datetime text, else NULL (February 30, 'T', fractions...)."""
    return F.when(c.rlike(DATETIME_SHAPE), c.try_cast("timestamp_ntz"))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_start_utc(instant: Column) -> Column:
    """A TIMESTAMP truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def wall_clock_epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since the epoch of a wall-clock time read as UTC."""
    return (
        F.unix_date(F.to_date(ts_ntz)).cast("long") * F.lit(86_400)
        + F.hour(ts_ntz) * F.lit(3_600)
        + F.minute(ts_ntz) * F.lit(60)
        + F.second(ts_ntz)
    )


def hours_between(later_instant: Column, earlier_wall_clock: Column) -> Column:
    """Hours from a wall-clock time (read as UTC) to an instant."""
    return (F.unix_micros(later_instant) / F.lit(1_000_000) - wall_clock_epoch_seconds(earlier_wall_clock)) / F.lit(
        3_600.0
    )


def on_utc_date(instant: Column, day: dt.date) -> Column:
    """True for instants on the UTC calendar date ``day``.

    Written as a range on the raw column, so a Parquet scan can push it down.
    """
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (instant >= F.lit(start)) & (instant < F.lit(start + dt.timedelta(days=1)))
