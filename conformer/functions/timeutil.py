"""UTC calendar arithmetic for daily batches, independent of the session time zone.

Days are computed from epoch microseconds, so a batch is the same UTC day
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding the instant."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def next_utc_midnight(ts: Column | str) -> Column:
    """The first UTC midnight strictly after the instant's UTC day began: the daily run time."""
    return F.timestamp_micros((utc_day(ts) + 1) * F.lit(MICROS_PER_DAY))


def _clock(ts: Column | str) -> list[Column]:
    """UTC date (yyyy-MM-dd), hour, minute, second and millisecond as text.

    Counted from epoch microseconds: formatting a timestamp would go through the session
    time zone, which has no text for the hour that a clock change skips.
    """
    millis = F.floor(F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY)) / 1000)
    parts = [(3_600_000, 24, 2), (60_000, 60, 2), (1000, 60, 2), (1, 1000, 3)]
    day = F.date_from_unix_date(utc_day(ts).cast("int")).cast("string")
    return [day, *[F.lpad((F.floor(millis / unit) % size).cast("string"), width, "0") for unit, size, width in parts]]


def utc_iso(ts: Column | str) -> Column:
    """The instant in UTC as yyyy-MM-ddTHH:mm:ss.SSS+0000."""
    day, hour, minute, second, milli = _clock(ts)
    return F.concat(day, F.lit("T"), hour, F.lit(":"), minute, F.lit(":"), second, F.lit("."), milli, F.lit("+0000"))


def batch_id(run_time: Column | str) -> Column:
    """BATCH_ID of a run: its time in UTC as yyyyMMddHHmmssSSS; string order is run order."""
    return F.translate(F.concat(*_clock(run_time)), "-", "")
