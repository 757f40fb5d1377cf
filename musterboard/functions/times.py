"""Dates, weekdays and ``HHmm`` times.

Slot times are stored as four-character ``HHmm`` text, but older rows and form
fields carry ``05:30`` or ``530``; every comparison goes through ``norm_time``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first; the stored form of event_day_of_week.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_time(c) -> Column:
    """Remove ':' and left-pad with '0' to four characters (longer text is kept)."""
    t = F.replace(_col(c), F.lit(":"), F.lit(""))
    return F.when(F.length(t) < 4, F.lpad(t, 4, "0")).otherwise(t)


def is_hhmm(c) -> Column:
    """True when the text is exactly four digits HHmm with HH 00-23 and mm 00-59."""
    return F.coalesce(_col(c).rlike(_HHMM), F.lit(False))


def weekday_name(d) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(_col(d), "EEEE")


def canonical_weekday(c) -> Column:
    """The full weekday name equal to the trimmed text ignoring case, else NULL."""
    t = F.initcap(F.trim(_col(c)))
    return F.when(t.isin(*WEEKDAYS), t)


def monday_of(d) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def start_ts(date_col, time_col) -> Column:
    """Date at a (normalized) HHmm time, without time zone; NULL when the time is invalid."""
    t = norm_time(time_col)
    ok = is_hhmm(t)
    d = _col(date_col)
    return F.when(ok, F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"), F.substring(t, 3, 2).cast("int"), F.lit(0)))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour containing an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
