"""Readers: warehouse extracts, landing files and job-log folders."""

from partlake.sources.tables import read_source
from partlake.sources.landing import (
    parse_event_lines,
    parse_sales_lines,
    raw_log_lines,
    strip_line,
)

__all__ = [
    "read_source", "parse_event_lines", "parse_sales_lines", "raw_log_lines",
    "strip_line",
]
