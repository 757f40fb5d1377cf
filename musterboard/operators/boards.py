"""Boards, digests and lists shown to members: upcoming slots, sign-up and edit boards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterboard.functions.labels import board_label, board_status
from musterboard.functions.times import norm_time, start_ts
from musterboard.operators.common import as_date, distinct_slots, lit_date
from musterboard.operators.lookups import member_directory

DIGEST_HEADING = "You have some upcoming Qs:"

# Qualifiers offered by the edit form; any other stored value is shown as 'None'.
SPECIAL_CHOICES = ["The Forge", "First Lead", "Anniversary", "Birthday Lead", "Site Launch"]


def upcoming_slots(slots: DataFrame, venues: DataFrame, as_of, k: int = 5) -> DataFrame:
    """Each member's next ``k`` led slots strictly after ``as_of``, with the venue name.

    The per-member top-k is a rank filter, which Spark plans as a partial
    window group limit before the shuffle, so a member leading a large share
    of all slots sends at most ``k`` rows per input partition. Exact copies
    share a rank and are removed after the limit, on at most ``k`` rows each.
    """
    led = slots.where(F.col("q_pax_id").isNotNull() & (F.col("event_date") > lit_date(as_of)))
    w = Window.partitionBy("q_pax_id").orderBy("event_date", norm_time("event_time"), "ao_channel_id",
                                               "event_time")
    top = (led.select("q_pax_id", "ao_channel_id", "region_schema", "event_date", "event_time")
           .withColumn("slot_rank", F.dense_rank().over(w))
           .where(F.col("slot_rank") <= k)
           .distinct())
    names = venues.select("ao_channel_id", "ao_display_name")
    return (top.join(names, "ao_channel_id", "left")
            .select("q_pax_id", F.col("slot_rank").cast("int").alias("slot_rank"), "ao_channel_id",
                    "region_schema", "event_date", "event_time", "ao_display_name"))


def member_digest(upcoming: DataFrame) -> DataFrame:
    """One text per member: a heading, then '- MM-dd-yyyy @ HHmm at <venue>' per upcoming slot."""
    line = F.concat(F.lit("\n- "), F.date_format("event_date", "MM-dd-yyyy"), F.lit(" @ "),
                    F.col("event_time"), F.lit(" at "), F.coalesce("ao_display_name", "ao_channel_id"))
    return (upcoming.groupBy("q_pax_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_upcoming"),
                 F.array_sort(F.collect_list(F.struct("slot_rank", line.alias("line")))).alias("lines"))
            .select("q_pax_id", "n_upcoming",
                    F.concat(F.lit(DIGEST_HEADING), F.array_join(F.col("lines.line"), "")).alias("digest")))


def home_tab(members: DataFrame, digests: DataFrame) -> DataFrame:
    """Per member in the profiles: resolved name, management right and upcoming digest."""
    profiles = member_directory(members).select("user_id", "member_name", "can_manage")
    d = digests.select(F.col("q_pax_id").alias("user_id"), "n_upcoming", "digest")
    return (profiles.join(d, "user_id", "left")
            .select("user_id", "member_name", "can_manage",
                    F.coalesce("n_upcoming", F.lit(0)).cast("int").alias("n_upcoming"), "digest"))


def _board_window(slots: DataFrame, as_of, days: int) -> DataFrame:
    start = as_date(as_of)
    return distinct_slots(slots.where((F.col("event_date") > F.lit(start))
                                      & (F.col("event_date") <= F.lit(start + dt.timedelta(days=days)))))


def _board_columns():
    status = board_status()
    return [start_ts("event_date", "event_time").alias("start_ts"),
            F.col("q_pax_id").isNull().alias("is_open"),
            status.alias("status"),
            board_label(status=status).alias("label")]


def signup_board(slots: DataFrame, as_of, weeks: int = 10) -> DataFrame:
    """Every slot in the next ``weeks`` weeks at any venue, with open status and button label."""
    rows = _board_window(slots, as_of, 7 * weeks)
    return rows.select("ao_channel_id", "event_date", "event_time", *_board_columns())


def edit_board(slots: DataFrame, venues: DataFrame, as_of, weeks: int = 12) -> DataFrame:
    """Every slot in the next ``weeks`` weeks at a known venue, with venue name, status and label."""
    rows = _board_window(slots, as_of, 7 * weeks)
    named = rows.join(venues.select("ao_channel_id", "ao_display_name"), "ao_channel_id", "inner")
    return named.select("ao_channel_id", "ao_display_name", "event_date", "event_time", *_board_columns())


def taken_slot_details(slots: DataFrame, venues: DataFrame, as_of, weeks: int = 12) -> DataFrame:
    """Leader, qualifier choice and venue of every taken slot on the edit board."""
    rows = _board_window(slots.where(F.col("q_pax_id").isNotNull()), as_of, 7 * weeks)
    named = rows.join(venues.select("ao_channel_id", "ao_display_name"), "ao_channel_id", "inner")
    choice = F.when(F.col("event_special").isin(*SPECIAL_CHOICES), F.col("event_special")).otherwise("None")
    return named.select("ao_channel_id", "ao_display_name", "event_date", "event_time", "q_pax_id",
                        "q_pax_name", choice.alias("special_choice"))


def open_slot_alerts(slots: DataFrame, venues: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Open slots at known venues within ``days`` days after as_of, with days until the slot."""
    rows = _board_window(slots.where(F.col("q_pax_id").isNull()), as_of, days)
    named = rows.join(venues.select("ao_channel_id", "ao_display_name"), "ao_channel_id", "inner")
    return named.select("region_schema", "ao_channel_id", "ao_display_name", "event_date", "event_time",
                        F.datediff("event_date", lit_date(as_of)).alias("days_until"))


def published_grids(grid_links: DataFrame, venues: DataFrame) -> DataFrame:
    """Each region's two published grid links (NULL when missing)."""
    regions = (venues.select("region_schema").unionByName(grid_links.select("region_schema"))
               .where(F.col("region_schema").isNotNull()).distinct())
    links = grid_links.groupBy("region_schema").agg(
        F.max("current_week_weinke").alias("current_week_weinke"),
        F.max("next_week_weinke").alias("next_week_weinke"))
    return regions.join(links, "region_schema", "left")
