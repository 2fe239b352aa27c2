"""Wall-clock (``timestamp_ntz``) arithmetic that does not depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time ``c``."""
    day = F.unix_date(c.cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def as_event_time(c: Column) -> Column:
    """The wall-clock time as an instant read in UTC (``timestamp``), for
    watermarks and windows, which need instants; whole hours and days stay
    whole whatever the session zone."""
    return F.timestamp_micros(ntz_micros(c))


def as_wall_clock(c: Column) -> Column:
    """Inverse of ``as_event_time``: an instant back to the UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))
