"""Reports over slots, members and the click archive.

All grouping is done with aggregations that Spark combines map-side before
the shuffle, so a leader or actor with a large share of rows (such as a desk
account) adds one partial row per input partition, not all of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterboard.functions.times import monday_of, norm_time, utc_date, weekday_name
from musterboard.operators.common import as_date, distinct_slots, lit_date
from musterboard.operators.lookups import member_names

FIRST_LEAD = "First Lead"


def region_week_summary(slots: DataFrame) -> DataFrame:
    """Per region and week: slots, open slots, distinct leaders and fill rate."""
    s = distinct_slots(slots).withColumn("week_start", monday_of("event_date"))
    return (s.groupBy("region_schema", "week_start")
            .agg(F.count(F.lit(1)).alias("n_slots"),
                 F.count(F.when(F.col("q_pax_id").isNull(), 1)).alias("n_open"),
                 F.count_distinct("q_pax_id").alias("n_leaders"))
            .withColumn("fill_rate", ((F.col("n_slots") - F.col("n_open")) / F.col("n_slots")).cast("double")))


def venue_fill_rates(slots: DataFrame) -> DataFrame:
    """Per venue and month: slots, filled slots and fill rate."""
    s = distinct_slots(slots).withColumn("month_start", F.trunc("event_date", "month"))
    return (s.groupBy("ao_channel_id", "month_start")
            .agg(F.max("region_schema").alias("region_schema"), F.count(F.lit(1)).alias("n_slots"),
                 F.count("q_pax_id").alias("n_filled"))
            .withColumn("fill_rate", (F.col("n_filled") / F.col("n_slots")).cast("double"))
            .select("ao_channel_id", "month_start", "region_schema", "n_slots", "n_filled", "fill_rate"))


def leader_leaderboard(slots: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Slots led per member and region in the year up to as_of, dense-ranked within the region."""
    end = as_date(as_of)
    s = distinct_slots(slots.where(F.col("q_pax_id").isNotNull()
                                   & (F.col("event_date") >= F.lit(end - dt.timedelta(days=364)))
                                   & (F.col("event_date") <= F.lit(end))))
    counts = (s.groupBy("region_schema", "q_pax_id")
              .agg(F.count(F.lit(1)).alias("n_led"), F.min("event_date").alias("first_date"),
                   F.max("event_date").alias("last_date")))
    # The window runs over one pre-aggregated row per leader, not over slots.
    w = Window.partitionBy("region_schema").orderBy(F.desc("n_led"))
    names = member_names(members).select(F.col("user_id").alias("q_pax_id"), "member_name")
    return (counts.withColumn("leader_rank", F.dense_rank().over(w).cast("int"))
            .join(names, "q_pax_id", "left")
            .select("region_schema", "q_pax_id", "member_name", "n_led", "first_date", "last_date", "leader_rank"))


def first_time_leaders(slots: DataFrame) -> DataFrame:
    """Each leader's first slot (by date, normalized time, venue) and their 'First Lead' marks."""
    s = distinct_slots(slots.where(F.col("q_pax_id").isNotNull()))
    order = F.struct("event_date", norm_time("event_time").alias("nt"), "ao_channel_id", "event_time")
    agg = s.groupBy("q_pax_id").agg(
        F.min_by(F.struct("ao_channel_id", "event_date", "event_time", "event_special"), order).alias("f"),
        F.count(F.when(F.col("event_special") == FIRST_LEAD, 1)).alias("n_first_lead_marks"))
    return agg.select("q_pax_id", F.col("f.ao_channel_id").alias("ao_channel_id"),
                      F.col("f.event_date").alias("first_date"), F.col("f.event_time").alias("first_time"),
                      F.coalesce(F.col("f.event_special") == FIRST_LEAD, F.lit(False)).alias("marked"),
                      "n_first_lead_marks")


def leader_name_refresh(slots: DataFrame, members: DataFrame) -> DataFrame:
    """Slots whose stored leader name differs from the member's current resolved name."""
    names = member_names(members).select(F.col("user_id").alias("q_pax_id"), F.col("member_name").alias("current_name"))
    s = distinct_slots(slots.where(F.col("q_pax_id").isNotNull()))
    return (s.join(names, "q_pax_id", "inner")
            .where(~F.col("q_pax_name").eqNullSafe(F.col("current_name")))
            .select("ao_channel_id", "event_date", "event_time", "q_pax_id",
                    F.col("q_pax_name").alias("stored_name"), "current_name"))


def refresh_leader_names(slots: DataFrame, members: DataFrame) -> DataFrame:
    """The slot table with every known leader's name replaced by the current resolved name."""
    names = member_names(members).select(F.col("user_id").alias("q_pax_id"), F.col("member_name").alias("_cur"),
                                         F.lit(True).alias("_known"))
    s = distinct_slots(slots).join(names, "q_pax_id", "left")
    cols = [F.when(F.col("_known").isNotNull(), F.col("_cur")).otherwise(F.col("q_pax_name")).alias(c)
            if c == "q_pax_name" else F.col(c) for c in slots.columns]
    return s.select(*cols)


def stale_weekday_repair(slots: DataFrame) -> DataFrame:
    """Slots whose stored weekday disagrees with their date, with the correct weekday."""
    s = distinct_slots(slots)
    return (s.select("ao_channel_id", "event_date", "event_time", F.col("event_day_of_week").alias("stored_day"),
                     weekday_name("event_date").alias("correct_day"))
            .where(~F.col("stored_day").eqNullSafe(F.col("correct_day"))))


def repair_weekdays(slots: DataFrame) -> DataFrame:
    """The slot table with every weekday recomputed from its date."""
    s = distinct_slots(slots)
    return s.select(*[weekday_name("event_date").alias(c) if c == "event_day_of_week" else F.col(c)
                      for c in slots.columns])


def orphan_slots(slots: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue id missing from the registry: its slots, led slots and date range."""
    s = distinct_slots(slots).join(venues.select("ao_channel_id"), "ao_channel_id", "left_anti")
    return (s.groupBy("ao_channel_id")
            .agg(F.max("region_schema").alias("region_schema"), F.count(F.lit(1)).alias("n_slots"),
                 F.count("q_pax_id").alias("n_led"), F.min("event_date").alias("first_date"),
                 F.max("event_date").alias("last_date")))


def double_booked_leaders(slots: DataFrame) -> DataFrame:
    """Leaders holding slots at two or more venues at the same date and normalized time."""
    s = distinct_slots(slots.where(F.col("q_pax_id").isNotNull())).withColumn("nt", norm_time("event_time"))
    return (s.groupBy("q_pax_id", "event_date", "nt")
            .agg(F.count(F.lit(1)).alias("n_slots"),
                 F.array_sort(F.collect_set("ao_channel_id")).alias("venue_ids"))
            .where(F.size("venue_ids") >= 2)
            .select("q_pax_id", "event_date", F.col("nt").alias("event_time"), "n_slots", "venue_ids"))


def member_click_activity(decoded: DataFrame) -> DataFrame:
    """Per actor and region: clicks by kind, bad clicks, first and last click time."""
    d = decoded.withColumn("actor", F.coalesce("actor_id", "user_id"))
    ok = F.col("reason").isNull()

    def n(cond):
        return F.count(F.when(cond, 1))

    return (d.groupBy(F.col("actor").alias("actor_id"), "region_schema")
            .agg(F.count(F.lit(1)).alias("n_clicks"), n(ok & (F.col("command") == "claim")).alias("n_claims"),
                 n(ok & (F.col("command") == "clear")).alias("n_clears"),
                 n(ok & (F.col("command") == "edit")).alias("n_edits"),
                 n(F.col("reason").isin("malformed", "bad_field")).alias("n_bad"),
                 F.min("action_ts").alias("first_action_ts"), F.max("action_ts").alias("last_action_ts")))


def late_arrival_report(interactions: DataFrame, threshold_seconds: int = 300,
                        bucket_bits: int = 16) -> DataFrame:
    """Clicks whose first delivery came more than ``threshold_seconds`` after the click.

    ``overtaken`` means some later seq arrived first. It needs the minimum
    first arrival over all greater seqs: seqs are cut into buckets of
    2**bucket_bits consecutive values, a window gives the suffix minimum within
    each bucket, and a much smaller table of bucket minimums gives it across
    buckets, so no single task scans the whole archive in order.
    """
    firsts = (interactions.groupBy("seq")
              .agg(F.min("received_at").alias("first_received_at"),
                   F.min_by(F.struct("region_schema", "user_id", "action_ts"), "received_at").alias("r"))
              .select("seq", "r.region_schema", "r.user_id", "r.action_ts", "first_received_at")
              .withColumn("bucket", F.shiftright("seq", bucket_bits)))
    in_bucket = Window.partitionBy("bucket").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("later_in_bucket", F.min("first_received_at").over(in_bucket))
    bucket_min = firsts.groupBy("bucket").agg(F.min("first_received_at").alias("bmin"))
    later_buckets = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    bucket_min = bucket_min.select("bucket", F.min("bmin").over(later_buckets).alias("later_buckets"))
    delay = (F.unix_micros("first_received_at") - F.unix_micros("action_ts")) / F.lit(1e6)
    late = firsts.where(delay > threshold_seconds).join(bucket_min, "bucket", "left")
    later = F.least("later_in_bucket", "later_buckets")
    return late.select("seq", "region_schema", "user_id", "action_ts", "first_received_at",
                       delay.cast("double").alias("delay_seconds"),
                       F.coalesce(later < F.col("first_received_at"), F.lit(False)).alias("overtaken"))


def approx_active_members(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clicking members per region and UTC week (HyperLogLog++)."""
    return (interactions.groupBy("region_schema", monday_of(utc_date("action_ts")).alias("week_start"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_members")))


def approx_claim_lead_days(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of days between claim click and slot date, per region."""
    lead = F.datediff("event_date", utc_date("action_ts"))
    return (claims.groupBy("region_schema")
            .agg(F.count(F.lit(1)).alias("n_claims"),
                 F.percentile_approx(lead, [0.5, 0.9], accuracy).alias("q"))
            .select("region_schema", "n_claims", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def heavy_actors(interactions: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Members behind at least ``min_share`` of a region's distinct clicks.

    Counts are exact: per (region, actor) aggregation combines map-side, so the
    shuffle is bounded by the number of actors, not clicks.
    """
    clicks = interactions.select("region_schema", "user_id", "seq").distinct()
    per_actor = clicks.groupBy("region_schema", "user_id").agg(F.count(F.lit(1)).alias("est_clicks"))
    totals = per_actor.groupBy("region_schema").agg(F.sum("est_clicks").alias("total"))
    return (per_actor.join(totals, "region_schema")
            .withColumn("share", (F.col("est_clicks") / F.col("total")).cast("double"))
            .where(F.col("share") >= min_share)
            .select("region_schema", "user_id", "est_clicks", "share"))


def leader_retention(slots: DataFrame, as_of) -> DataFrame:
    """How many of the members who first led in a month lead again in each later month, per region.

    Every cohort has a row for each month up to that of ``as_of``, also for
    those in which none of its members led.
    """
    led = slots.where(F.col("q_pax_id").isNotNull() & (F.col("event_date") <= lit_date(as_of)))
    months = led.groupBy("region_schema", "q_pax_id").agg(F.collect_set(F.trunc("event_date", "month")).alias("months")).withColumn("cohort_month", F.array_min("months"))
    offset = lambda month: F.months_between(month, F.col("cohort_month")).cast("int")
    cohorts = months.groupBy("region_schema", "cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = cohorts.withColumn("month_offset", F.explode(F.sequence(F.lit(0), offset(F.trunc(lit_date(as_of), "month")))))
    active = months.select("region_schema", "cohort_month", F.explode("months").alias("month")).groupBy(
        "region_schema", "cohort_month", offset(F.col("month")).alias("month_offset")).agg(F.count("*").alias("n"))
    n_active = F.coalesce("n", F.lit(0)).cast("long")
    return grid.join(active, ["region_schema", "cohort_month", "month_offset"], "left").select(
        "region_schema", "cohort_month", "month_offset", "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention"))
