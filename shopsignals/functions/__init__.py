"""Column expressions shared by the jobs: text cleanup, time parsing, arrays."""

from shopsignals.functions.text import blank_to_null, clean_id, clean_page_id, trim_ws
from shopsignals.functions.time import parse_wall_time, utc_day, utc_timestamp

__all__ = [
    "blank_to_null",
    "clean_id",
    "clean_page_id",
    "trim_ws",
    "parse_wall_time",
    "utc_day",
    "utc_timestamp",
]
