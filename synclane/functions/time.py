"""Time expressions that give the same answer whatever the session time zone is.

Log record times are instants (``timestamp``); item times are zone-less (``timestamp_ntz``) and are
read as UTC wall time.  Hours and days are computed from epoch microseconds, so no expression here
depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# A zone-less ISO local date-time; seconds and a fraction of up to nine digits may be left out.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(col: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col)


def utc_hour_start(ts: Column) -> Column:
    """The UTC clock hour an instant falls in, as an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def ntz_hour_start(ts: Column) -> Column:
    """The clock hour of a zone-less time, still zone-less."""
    hours = F.floor(ntz_micros(ts) / MICROS_PER_HOUR)
    return F.timestamp_add("HOUR", hours, F.expr(_EPOCH_NTZ))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    """Difference of two epoch-microsecond values in seconds, fractions kept."""
    return (later_micros - earlier_micros).cast("double") / 1_000_000.0


def iso_local_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with a fraction only when it is non-zero, trailing zeros dropped."""
    return F.translate(ts.cast("timestamp_ntz").cast("string"), " ", "T")
