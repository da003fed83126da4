"""Column expressions shared by the operators.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation and
never call back into Python.  Time helpers are independent of the
session time zone: epoch values are read as UTC wall clock.
"""

from partlake.functions.time import (
    epoch_ntz,
    epoch_to_ntz,
    epoch_to_text,
    ntz_micros,
    ntz_seconds,
    hour_of_day,
    day_of_week,
    seconds_between,
    trunc_hour,
    trunc_minutes,
    utc_day,
    week_monday,
)
from partlake.functions.text import (
    file_name,
    glob_to_regex,
    json_keys,
    json_number,
    json_object,
    json_string,
    normalize_type,
)
from partlake.functions.money import cents_sum, to_cents
from partlake.functions.logs import (
    ERROR_LINE_RE,
    LEVEL_LINE_RE,
    TIMED_LINE_RE,
    is_error_line,
    is_timed_line,
    line_level,
    line_time,
)

__all__ = [
    "epoch_ntz", "epoch_to_ntz", "epoch_to_text", "ntz_micros", "ntz_seconds", "seconds_between", "hour_of_day", "day_of_week",
    "trunc_hour", "trunc_minutes", "utc_day", "week_monday",
    "file_name", "glob_to_regex", "json_keys", "json_number", "json_object",
    "json_string", "normalize_type", "cents_sum", "to_cents",
    "ERROR_LINE_RE", "LEVEL_LINE_RE", "TIMED_LINE_RE", "is_error_line",
    "is_timed_line", "line_level", "line_time",
]
