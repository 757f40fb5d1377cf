"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from musterboard.functions.times import (
    WEEKDAYS, canonical_weekday, is_hhmm, monday_of, norm_time, start_ts,
    utc_date, utc_hour_start, weekday_name,
)
from musterboard.functions.names import resolved_name
