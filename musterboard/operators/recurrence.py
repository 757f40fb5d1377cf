"""Weekly rules and dated slots: week windows, rule expansion, horizon roll-forward and gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterboard.functions.times import WEEKDAYS, canonical_weekday, is_hhmm, norm_time, weekday_name
from musterboard.operators.common import as_date, distinct_slots

HORIZON_DAYS = 365
DEFAULT_EVENT_TYPE = "Beatdown"


def week_windows(dates: DataFrame, date_col: str = "as_of") -> DataFrame:
    """Current and next Monday-to-Sunday weeks of each date; the current week contains the next day."""
    start = F.trunc(F.date_add(date_col, 1), "week")
    return dates.select(F.col(date_col).alias("as_of"), start.alias("current_start"),
                        F.date_add(start, 6).alias("current_end"), F.date_add(start, 7).alias("next_start"),
                        F.date_add(start, 13).alias("next_end"))


def _weekday_index(name: Column) -> Column:
    """0 for Monday ... 6 for Sunday; NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), name)
    return F.when(pos > 0, pos - 1)


def dates_on_weekday(weekday: Column, first_allowed: Column, last_allowed: Column) -> Column:
    """Array of dates on a weekday within [first_allowed, last_allowed]; empty when none.

    The first date is found arithmetically, so an invalid weekday only yields NULL.
    """
    idx = _weekday_index(weekday)
    first = F.date_add(first_allowed, F.pmod(idx - F.weekday(first_allowed), F.lit(7)).cast("int"))
    return F.when(idx.isNotNull() & (first <= last_allowed),
                  F.sequence(first, last_allowed, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>"))


def expand_rules(requests: DataFrame, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One open slot per date on the rule's weekday from its start date to as_of + horizon (exclusive).

    Requests with an unknown weekday or an invalid time give no rows. A start in
    the past fills back; a start beyond the horizon gives nothing.
    """
    last = F.lit(as_date(as_of) + dt.timedelta(days=horizon_days - 1))
    wd = canonical_weekday("event_day_of_week")
    t = norm_time("event_time")
    valid = requests.select("*", wd.alias("_wd"), t.alias("_t")).where(F.col("_wd").isNotNull() & is_hhmm("_t"))
    return valid.select(
        "seq", "region_schema", "ao_channel_id",
        F.explode(dates_on_weekday(F.col("_wd"), F.col("start_date"), last)).alias("event_date"),
        F.col("_t").alias("event_time"), F.col("_wd").alias("event_day_of_week"),
        F.coalesce("event_type", F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        F.lit(True).alias("event_recurring"))


def _rule_dates(rules: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    wd = canonical_weekday("event_day_of_week")
    return rules.select("*", F.explode(dates_on_weekday(wd, F.lit(first), F.lit(last))).alias("d"))


def _slot_keys(slots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return (slots.where((F.col("event_date") >= F.lit(first)) & (F.col("event_date") <= F.lit(last)))
            .select("ao_channel_id", F.col("event_date").alias("d"), norm_time("event_time").alias("nt")))


def missing_rule_dates(rules: DataFrame, slots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rule occurrences in [first, last] with no slot at (venue, date, normalized time)."""
    occ = _rule_dates(rules, first, last).withColumn("nt", norm_time("event_time"))
    return occ.join(_slot_keys(slots, first, last), ["ao_channel_id", "d", "nt"], "left_anti")


def roll_rule_horizon(rules: DataFrame, slots: DataFrame, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """New open slots so every stored rule reaches a year past as_of; existing slots are untouched."""
    start = as_date(as_of)
    gaps = missing_rule_dates(rules, slots, start + dt.timedelta(days=1),
                              start + dt.timedelta(days=horizon_days - 1))
    return gaps.select(
        "region_schema", "ao_channel_id", F.col("d").alias("event_date"), "event_time",
        "event_day_of_week", "event_type", F.lit(None).cast("string").alias("event_special"),
        F.lit(True).alias("event_recurring"), F.lit(None).cast("string").alias("q_pax_id"),
        F.lit(None).cast("string").alias("q_pax_name"))


def rule_coverage_gaps(rules: DataFrame, slots: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Dates in (as_of, as_of + days] where a stored rule has no slot."""
    start = as_date(as_of)
    gaps = missing_rule_dates(rules, slots, start + dt.timedelta(days=1), start + dt.timedelta(days=days))
    return gaps.select("region_schema", "ao_channel_id", "event_day_of_week", "event_time",
                       F.col("d").alias("missing_date"))


def unruled_slots(slots: DataFrame, rules: DataFrame) -> DataFrame:
    """Recurring slots that no stored rule (venue, weekday of the date, normalized time) produces."""
    rec = distinct_slots(slots.where(F.col("event_recurring")))
    rec = rec.select("ao_channel_id", "event_date", "event_time", "event_day_of_week",
                     weekday_name("event_date").alias("actual_day"), norm_time("event_time").alias("nt"))
    keys = rules.select("ao_channel_id", F.col("event_day_of_week").alias("actual_day"),
                        norm_time("event_time").alias("nt"))
    return (rec.join(keys, ["ao_channel_id", "actual_day", "nt"], "left_anti")
            .select("ao_channel_id", "event_date", "event_time", "event_day_of_week", "actual_day"))
