"""Time expressions. All floors work on epoch microseconds, so they are UTC
and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}

# An ISO-8601 date-time: date 'T' time, optional fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
_DIGITS = r"^\d+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute_floor(ts) -> Column:
    """Start of the UTC minute."""
    return floor_time(ts, 60)


def hour_floor(ts) -> Column:
    """Start of the UTC hour."""
    return floor_time(ts, 3600)


def epoch_minute(ts) -> Column:
    """Whole minutes since the epoch (for range frames over minutes)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS["minute"])).cast("long")


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of a timestamp, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def parse_event_time(text) -> Column:
    """Edit event-time text to a timestamp, null for anything unparseable.

    Digits only are epoch seconds, null beyond what a timestamp can hold. Otherwise an ISO-8601 date-time with an
    optional fraction and an optional 'Z' or +HH:MM/-HH:MM offset, none
    meaning UTC. Never raises: impossible dates give null.
    """
    t = _col(text)
    seconds = F.when(
        t.rlike(_DIGITS),
        F.timestamp_micros(F.try_multiply(t.try_cast("long"), F.lit(1_000_000))),
    )
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    iso = F.when(t.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))
    return F.coalesce(seconds, iso)


def event_time_of(dt, timestamp) -> Column:
    """Producer rule: ``meta.dt`` unless null or empty, else the text of
    ``timestamp``, else ''."""
    return F.coalesce(F.nullif(_col(dt), F.lit("")), _col(timestamp), F.lit(""))


def iso_time(ts) -> Column:
    """ISO-8601 text with a UTC offset, as the API renders times:
    'YYYY-MM-DDTHH:MM:SS+00:00', with '.ffffff' before the offset when the
    microseconds are not zero."""
    wall = utc_wall_clock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))
    return F.when(_col(ts).isNull(), F.lit(None)).when(
        frac == 0, F.concat(whole, F.lit("+00:00"))
    ).otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("+00:00")))


def time_of_day(ts) -> Column:
    """'HH:mm:ss' in UTC, 24-hour clock."""
    return F.date_format(utc_wall_clock(ts), "HH:mm:ss")
