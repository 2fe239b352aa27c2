"""Column expressions shared by the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from tidemark.functions.keys import split_side, split_unit
from tidemark.functions.text import (
    distinct_tokens,
    parse_day_month_year,
    parse_iso_utc_stamp,
    strip_whitespace,
)
from tidemark.functions.times import as_event_time, as_wall_clock, ntz_micros
from tidemark.functions.vectors import sparse_vector, first_set_position

__all__ = [
    "as_event_time",
    "as_wall_clock",
    "sparse_vector",
    "distinct_tokens",
    "first_set_position",
    "ntz_micros",
    "parse_day_month_year",
    "parse_iso_utc_stamp",
    "split_side",
    "split_unit",
    "strip_whitespace",
]
