"""Column expressions shared by the operators: time arithmetic, JSON text forms, comparisons."""

from synclane.functions.time import (
    ISO_LOCAL_PATTERN, iso_local_text, ntz_hour_start, ntz_micros, seconds_between, utc_date,
    utc_hour_start,
)
from synclane.functions.values import differing_columns, same_value, uuid_from

__all__ = [
    "ISO_LOCAL_PATTERN", "iso_local_text", "ntz_hour_start", "ntz_micros", "seconds_between",
    "utc_date", "utc_hour_start", "differing_columns", "same_value", "uuid_from",
]
