"""Job-log line grammar.

A timed line starts with ``yyyy-MM-dd HH:mm:ss,SSS`` and a space; daemon
lines then carry a level in upper case and a space.  Stack-trace lines and
stderr output carry no prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp prefix of a log line: date, time with milliseconds, then a space.
TIMED_LINE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} "
# Timed line followed by an upper-case level and a space.
LEVEL_LINE_RE = TIMED_LINE_RE + r"([A-Z]+) "
# Timed line at ERROR or FATAL level.
ERROR_LINE_RE = TIMED_LINE_RE + r"(ERROR|FATAL) "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timed_line(line) -> Column:
    return _col(line).rlike(TIMED_LINE_RE)


def is_error_line(line) -> Column:
    return _col(line).rlike(ERROR_LINE_RE)


def line_level(line) -> Column:
    """Level of a timed line, null for other lines."""
    c = _col(line)
    return F.when(c.rlike(LEVEL_LINE_RE), F.regexp_extract(c, LEVEL_LINE_RE, 1))


def line_time(line) -> Column:
    """Time written at the start of a timed line as ``timestamp_ntz``.

    Null when the prefix is missing or names no real instant.
    """
    c = _col(line)
    text = F.concat(F.substring(c, 1, 19), F.lit("."), F.substring(c, 21, 3))
    return F.when(c.rlike(TIMED_LINE_RE), text.try_cast("timestamp_ntz"))
