"""Time handling on ISO-8601 text timestamps.

Alert times are stored as text such as ``2026-03-05T14:22:01.123+0000``. Every
job reads the first 19 characters and ignores the offset, so all time logic
here is text logic: it cannot be shifted by a session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar validity of the date part is checked with try_to_date; the clock part
# is checked by pattern (hours 00-23, minutes and seconds 00-59).
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]"
_WITH_SECONDS = _DATE_TIME + r":[0-5][0-9]\z"
_SECONDS_OPTIONAL = _DATE_TIME + r"(:[0-5][0-9])?\z"

BUCKET_LENGTH = {"minute": 16, "hour": 13, "day": 10}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts19(c) -> Column:
    """The first 19 characters of a timestamp text."""
    return F.substring(_col(c), 1, 19)


def _spaced(c) -> Column:
    return F.replace(ts19(c), F.lit("T"), F.lit(" "))


def _valid_date(s: Column) -> Column:
    return F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()


def normalized_ts(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` when the first 19 characters form one, else the text unchanged."""
    s = _spaced(c)
    ok = s.rlike(_WITH_SECONDS) & _valid_date(s)
    return F.when(ok, s).otherwise(_col(c))


def time_bucket(c, interval: str = "hour") -> Column:
    """Minute, hour or day label of a timestamp text; null when it is not a date and time.

    Seconds are optional, so the short form ``2026-03-05 14:22`` still buckets.
    """
    if interval not in BUCKET_LENGTH:
        raise ValueError(f"interval must be one of {sorted(BUCKET_LENGTH)}: {interval!r}")
    s = _spaced(c)
    ok = s.rlike(_SECONDS_OPTIONAL) & _valid_date(s)
    return F.when(ok, F.substring(s, 1, BUCKET_LENGTH[interval]))


def event_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp text, missing seconds as 00; null when it is not a date and time."""
    s = _spaced(c)
    ok = s.rlike(_SECONDS_OPTIONAL) & _valid_date(s)
    return F.when(ok, F.rpad(s, 19, ":00"))


def seconds_of(time) -> Column:
    """Seconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text, whatever the session's time zone."""
    t = _col(time)
    hours, minutes, seconds = (F.substring(t, at, 2).cast("long") for at in (12, 15, 18))
    return F.unix_date(F.substring(t, 1, 10).cast("date")) * F.lit(86400).cast("long") + hours * 3600 + minutes * 60 + seconds


def in_window(c, since: str | None = None, until: str | None = None) -> Column:
    """Inclusive window on the first 19 characters, compared as text.

    Returns ``True`` when no bound is given; null timestamps fail any bound.
    Each bound is paired with an implied bound on the raw column, which a
    Parquet scan can check against row-group statistics:
    prefix >= since implies text >= since, and prefix <= until implies
    text < until with its last character raised (text <= until when the bound
    is shorter than 19 characters).
    """
    cond = F.lit(True)
    col = _col(c)
    if since is not None:
        lo = since[:19]
        cond = cond & (col >= F.lit(lo)) & (ts19(c) >= F.lit(lo))
    if until is not None:
        hi = until[:19]
        raw = (col < F.lit(hi[:-1] + chr(ord(hi[-1]) + 1))) if len(hi) == 19 else (col <= F.lit(hi))
        cond = cond & raw & (ts19(c) <= F.lit(hi))
    return cond


def hour_of(c) -> Column:
    """Characters 12-13 of the timestamp as an integer, null unless both are digits."""
    h = F.substring(_col(c), 12, 2)
    return F.when(h.rlike(r"^[0-9]{2}\z"), h.cast("int"))
