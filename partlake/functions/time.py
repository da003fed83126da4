"""Time arithmetic that does not depend on the session time zone.

Epoch seconds are turned into ``timestamp_ntz`` UTC wall clock by adding
them to the epoch (``timestampadd`` on ``timestamp_ntz`` is zone-free), and
days, hours and weeks are cut by integer arithmetic on microseconds.
``date_trunc``, ``date_format``, ``from_unixtime`` and ``timestampdiff``
are avoided on purpose: all of them pass through the session zone, which
shifts wall-clock times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SECONDS_PER_DAY = 86400


def epoch_ntz() -> Column:
    """The epoch, 1970-01-01 00:00:00, as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ntz(seconds) -> Column:
    """Epoch seconds (bigint) as UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_ntz())


def epoch_to_text(seconds) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC; null stays null."""
    return epoch_to_ntz(seconds).cast("string")


def utc_day(seconds) -> Column:
    """The UTC calendar day (``date``) of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def ntz_micros(ts) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC.

    The value's text is given an explicit ``Z`` offset, so parsing it back
    as an instant never consults the session zone.
    """
    return F.unix_micros(F.concat(_col(ts).cast("string"), F.lit("Z")).cast("timestamp"))


def ntz_seconds(ts) -> Column:
    """Whole seconds since the epoch of a ``timestamp_ntz`` value."""
    return F.floor(ntz_micros(ts) / F.lit(1_000_000))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, fractions kept (microsecond precision)."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(1_000_000.0)


def trunc_minutes(ts, minutes: int) -> Column:
    """Start of the ``minutes``-wide clock window holding a ``timestamp_ntz``."""
    width = minutes * 60 * 1_000_000
    start = F.floor(ntz_micros(ts) / F.lit(width)) * F.lit(width)
    return F.timestamp_add("MICROSECOND", start, epoch_ntz())


def hour_of_day(ts) -> Column:
    """Hour (0-23) of a ``timestamp_ntz``."""
    return F.pmod(F.floor(ntz_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def day_of_week(ts) -> Column:
    """Day of week of a ``timestamp_ntz``, 1 = Monday ... 7 = Sunday."""
    days = F.floor(ntz_micros(ts) / F.lit(86_400_000_000))
    # 1970-01-01 was a Thursday (day 4).
    return (F.pmod(days + F.lit(3), F.lit(7)) + 1).cast("int")


def trunc_hour(ts) -> Column:
    """Start of the clock hour holding a ``timestamp_ntz``."""
    return trunc_minutes(ts, 60)


def week_monday(day) -> Column:
    """The Monday starting the week of a ``date`` (weeks start on Monday)."""
    d = F.unix_date(_col(day))
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))
