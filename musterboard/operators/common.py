"""Small helpers shared by operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a date or ISO text for the ``as_of`` parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def distinct_slots(slots: DataFrame) -> DataFrame:
    """Slot rows with identical repeats once (repeats of a key are exact copies)."""
    return slots.distinct()


def week_bounds(as_of) -> dict[str, dt.date]:
    """Current and next Monday-to-Sunday weeks; the current week contains the day after as_of."""
    tomorrow = as_date(as_of) + dt.timedelta(days=1)
    current_start = tomorrow - dt.timedelta(days=tomorrow.weekday())
    return {
        "current_start": current_start,
        "current_end": current_start + dt.timedelta(days=6),
        "next_start": current_start + dt.timedelta(days=7),
        "next_end": current_start + dt.timedelta(days=13),
    }
