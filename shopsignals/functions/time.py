"""Time parsing that does not depend on the session time zone.

Hit times are epoch milliseconds (UTC).  Order and member times are local
wall-clock text ``yyyy-MM-dd HH:mm:ss[.fraction]`` and stay zone-less
(``TIMESTAMP_NTZ``).  Junk such as ``0000-00-00 00:00:00`` becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction into TIMESTAMP_NTZ."""
    c = _col(c)
    return F.when(c.rlike(WALL_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` into a DATE; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def utc_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP (an instant); null stays null."""
    return F.timestamp_millis(_col(ms))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_day_number(ms: Column | str) -> Column:
    """Whole UTC days since the epoch, for date-change tests."""
    return F.floor(_col(ms) / MS_PER_DAY)


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c))


def micros_to_ntz(c: Column | str) -> Column:
    """Inverse of :func:`ntz_micros`."""
    return F.timestamp_add("MICROSECOND", _col(c).cast("long"), F.expr(_EPOCH_NTZ))


def ntz_millis(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a zone-less timestamp (floored)."""
    return F.floor(ntz_micros(c) / 1000)
