"""Keyed table changes judged against the table as it stood: claims, clears, edits, new venues,
new rules and grid links.

Each operator returns the per-request outcomes (``applied``, ``superseded``,
``no_match``, ``duplicate_key`` or ``invalid``) and, separately, the new
table built from the applied requests. Winners per key are chosen with
aggregations (map-side partial aggregation), not windows, so a hot slot or
venue does not pull all of its requests into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.functions.times import canonical_weekday, is_hhmm, norm_time, weekday_name
from musterboard.operators.common import distinct_slots
from musterboard.operators.lookups import attach_venue_ids, member_names
from musterboard.operators.recurrence import DEFAULT_EVENT_TYPE, expand_rules
from musterboard.sources.tables import SLOT_COLUMNS

NKEY = ["ao_channel_id", "event_date", "nt"]
MAX_TEXT = 255


def slot_keys(slots: DataFrame) -> DataFrame:
    """Distinct (venue, date, normalized time) keys present in a slot table."""
    return slots.select("ao_channel_id", "event_date", norm_time("event_time").alias("nt")).distinct()


def _targets(commands: DataFrame, venue_col: str) -> DataFrame:
    return commands.withColumn("ao_channel_id", F.col(venue_col)).withColumn("nt", norm_time("event_time"))


def claim_outcomes(claims: DataFrame, slots: DataFrame, venues: DataFrame) -> DataFrame:
    """One outcome per claim: the highest seq per existing target is applied."""
    c = _targets(attach_venue_ids(claims, venues), "resolved_venue_id")
    present = slot_keys(slots).withColumn("present", F.lit(True))
    c = c.join(present, NKEY, "left")
    latest = (c.where(F.col("present").isNotNull()).groupBy(*NKEY).agg(F.max("seq").alias("win_seq")))
    c = c.join(latest, NKEY, "left")
    outcome = (F.when(F.col("present").isNull(), F.lit("no_match"))
               .when(F.col("seq") == F.col("win_seq"), F.lit("applied"))
               .otherwise(F.lit("superseded")))
    return c.select("seq", "ao_channel_id", "event_date", "event_time", "actor_id", outcome.alias("outcome"))


def apply_claims(slots: DataFrame, outcomes: DataFrame, members: DataFrame) -> DataFrame:
    """New slot table: applied claims set the leader id and the leader's resolved name."""
    names = member_names(members).select(F.col("user_id").alias("actor_id"), "member_name")
    applied = (outcomes.where(F.col("outcome") == "applied")
               .select(*[c for c in ("ao_channel_id", "event_date")], norm_time("event_time").alias("nt"),
                       "actor_id").join(names, "actor_id", "left"))
    s = distinct_slots(slots).withColumn("nt", norm_time("event_time"))
    j = s.join(applied.withColumn("hit", F.lit(True)), NKEY, "left")
    hit = F.col("hit").isNotNull()
    return j.select(*[F.when(hit, F.col("actor_id")).otherwise(F.col("q_pax_id")).alias(c) if c == "q_pax_id"
                      else F.when(hit, F.col("member_name")).otherwise(F.col("q_pax_name")).alias(c)
                      if c == "q_pax_name" else F.col(c) for c in SLOT_COLUMNS])


def clear_outcomes(clears: DataFrame, slots: DataFrame, venues: DataFrame) -> DataFrame:
    """One outcome per clear: applied when the slot exists, else no_match."""
    c = _targets(attach_venue_ids(clears, venues), "resolved_venue_id")
    present = slot_keys(slots).withColumn("present", F.lit(True))
    c = c.join(present, NKEY, "left")
    outcome = F.when(F.col("present").isNull(), F.lit("no_match")).otherwise(F.lit("applied"))
    return c.select("seq", "ao_channel_id", "event_date", "event_time", outcome.alias("outcome"))


def apply_clears(slots: DataFrame, outcomes: DataFrame) -> DataFrame:
    """New slot table: cleared slots lose leader id and name; qualifier and the rest stay."""
    keys = (outcomes.where(F.col("outcome") == "applied")
            .select("ao_channel_id", "event_date", norm_time("event_time").alias("nt")).distinct()
            .withColumn("hit", F.lit(True)))
    s = distinct_slots(slots).withColumn("nt", norm_time("event_time"))
    j = s.join(keys, NKEY, "left")
    hit = F.col("hit").isNotNull()
    return j.select(*[F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                      if c in ("q_pax_id", "q_pax_name") else F.col(c) for c in SLOT_COLUMNS])


def edit_outcomes(edits: DataFrame, slots: DataFrame) -> DataFrame:
    """One outcome per edit, judged against the table as it stood.

    Invalid without a new leader; per source the valid edit of highest seq
    counts (others superseded); a missing source is no_match; a target held by
    another slot is duplicate_key; among edits to one free target the lowest
    seq is applied and the rest are duplicate_key.
    """
    e = (edits.withColumn("ao_channel_id", F.col("venue_id"))
         .withColumn("nt", norm_time("event_time")).withColumn("new_nt", norm_time("new_time")))
    valid = F.col("new_q_pax_id").isNotNull()
    latest = (e.where(valid).groupBy(*NKEY).agg(F.max("seq").alias("src_win")))
    e = e.join(latest, NKEY, "left")
    keys = slot_keys(slots)
    e = e.join(keys.withColumn("src_present", F.lit(True)), NKEY, "left")
    tgt = keys.select("ao_channel_id", F.col("event_date").alias("new_date"), F.col("nt").alias("new_nt"),
                      F.lit(True).alias("tgt_taken"))
    e = e.join(tgt, ["ao_channel_id", "new_date", "new_nt"], "left")
    moves = (F.col("new_date") != F.col("event_date")) | (F.col("new_nt") != F.col("nt"))
    stage = (F.when(~valid, F.lit("invalid"))
             .when(F.col("seq") != F.col("src_win"), F.lit("superseded"))
             .when(F.col("src_present").isNull(), F.lit("no_match"))
             .when(moves & F.col("tgt_taken").isNotNull(), F.lit("duplicate_key")))
    e = e.withColumn("stage", stage)
    first = (e.where(F.col("stage").isNull()).groupBy("ao_channel_id", "new_date", "new_nt")
             .agg(F.min("seq").alias("tgt_win")))
    e = e.join(first, ["ao_channel_id", "new_date", "new_nt"], "left")
    outcome = F.coalesce(F.col("stage"), F.when(F.col("seq") == F.col("tgt_win"), F.lit("applied"))
                         .otherwise(F.lit("duplicate_key")))
    return e.select("seq", "ao_channel_id", "event_date", "event_time", "new_date", "new_time",
                    "new_q_pax_id", "new_special", outcome.alias("outcome"))


def apply_edits(slots: DataFrame, outcomes: DataFrame, members: DataFrame) -> DataFrame:
    """New slot table: applied edits move the slot and set leader, name, qualifier and weekday."""
    names = member_names(members).select(F.col("user_id").alias("new_q_pax_id"), "member_name")
    applied = (outcomes.where(F.col("outcome") == "applied")
               .select("ao_channel_id", "event_date", norm_time("event_time").alias("nt"), "new_date",
                       "new_time", "new_q_pax_id", "new_special")
               .join(names, "new_q_pax_id", "left").withColumn("hit", F.lit(True)))
    s = distinct_slots(slots).withColumn("nt", norm_time("event_time"))
    j = s.join(applied, NKEY, "left")
    hit = F.col("hit").isNotNull()
    new_values = {
        "event_date": F.col("new_date"), "event_time": F.col("new_time"),
        "event_day_of_week": weekday_name("new_date"), "q_pax_id": F.col("new_q_pax_id"),
        "q_pax_name": F.col("member_name"), "event_special": F.col("new_special"),
    }
    return j.select(*[F.when(hit, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values
                      else F.col(c) for c in SLOT_COLUMNS])


def add_venue_outcomes(requests: DataFrame, venues: DataFrame) -> DataFrame:
    """Outcome per add-venue request: invalid, duplicate_key (existing id or lower seq) or applied."""
    fields = ["venue_id", "venue_name", "location"]
    bad = F.lit(False)
    for f in fields:
        bad = bad | F.col(f).isNull() | (F.length(f) > MAX_TEXT)
    r = requests.withColumn("is_invalid", bad)
    existing = venues.select(F.col("ao_channel_id").alias("venue_id"), F.lit(True).alias("exists"))
    first = r.where(~F.col("is_invalid")).groupBy("venue_id").agg(F.min("seq").alias("first_seq"))
    r = r.join(existing, "venue_id", "left").join(first, "venue_id", "left")
    outcome = (F.when(F.col("is_invalid"), F.lit("invalid"))
               .when(F.col("exists").isNotNull() | (F.col("seq") != F.col("first_seq")), F.lit("duplicate_key"))
               .otherwise(F.lit("applied")))
    return r.select("seq", "region_schema", "venue_id", "venue_name", "location", outcome.alias("outcome"))


def apply_add_venues(venues: DataFrame, outcomes: DataFrame) -> DataFrame:
    added = outcomes.where(F.col("outcome") == "applied").select(
        F.col("venue_id").alias("ao_channel_id"), "region_schema", F.col("venue_name").alias("ao_display_name"),
        F.col("location").alias("ao_location_subtitle"))
    return venues.select("ao_channel_id", "region_schema", "ao_display_name", "ao_location_subtitle") \
        .unionByName(added)


def add_rule_outcomes(requests: DataFrame, rules: DataFrame, slots: DataFrame, venues: DataFrame, as_of):
    """Judge rule requests; return (outcomes, added_rules, added_slots).

    Only the lowest-seq valid request per rule key counts. Its rule is stored
    unless the key exists; its expanded slots are added only when none of them
    collides with an existing slot.
    """
    wd = canonical_weekday("event_day_of_week")
    t = norm_time("event_time")
    known = venues.select("ao_channel_id", F.lit(True).alias("known_venue")).distinct()
    r = requests.withColumn("wd", wd).withColumn("nt", t).join(known, "ao_channel_id", "left")
    invalid = F.col("wd").isNull() | ~is_hhmm("nt") | F.col("known_venue").isNull()
    r = r.withColumn("is_invalid", invalid)
    rkey = ["ao_channel_id", "wd", "nt"]
    first = r.where(~F.col("is_invalid")).groupBy(*rkey).agg(F.min("seq").alias("first_seq"))
    stored = rules.select("ao_channel_id", canonical_weekday("event_day_of_week").alias("wd"),
                          norm_time("event_time").alias("nt"), F.lit(True).alias("rule_exists")).distinct()
    r = r.join(first, rkey, "left").join(stored, rkey, "left")
    counting = r.where(~F.col("is_invalid") & (F.col("seq") == F.col("first_seq")))
    expanded = expand_rules(counting.select("seq", "region_schema", "ao_channel_id", "event_day_of_week",
                                            "event_time", "event_type", "start_date"), as_of)
    collide = (expanded.join(slot_keys(slots).select("ao_channel_id", "event_date",
                                                     F.col("nt").alias("event_time")),
                             ["ao_channel_id", "event_date", "event_time"], "left_semi")
               .select("seq").distinct().withColumn("collides", F.lit(True)))
    r = r.join(collide, "seq", "left")
    rule_outcome = (F.when(F.col("is_invalid"), F.lit("invalid"))
                    .when(F.col("seq") != F.col("first_seq"), F.lit("superseded"))
                    .when(F.col("rule_exists").isNotNull(), F.lit("duplicate_key"))
                    .otherwise(F.lit("applied")))
    slots_outcome = (F.when(F.col("is_invalid"), F.lit("invalid"))
                     .when(F.col("seq") != F.col("first_seq"), F.lit("superseded"))
                     .when(F.col("collides").isNotNull(), F.lit("duplicate_key"))
                     .otherwise(F.lit("applied")))
    outcomes = r.select("seq", "ao_channel_id", F.col("wd").alias("event_day_of_week"),
                        F.col("nt").alias("event_time"), rule_outcome.alias("rule_outcome"),
                        slots_outcome.alias("slots_outcome"))
    added_rules = (r.where(~F.col("is_invalid") & (F.col("seq") == F.col("first_seq"))
                           & F.col("rule_exists").isNull())
                   .select("region_schema", "ao_channel_id", F.col("wd").alias("event_day_of_week"),
                           F.col("nt").alias("event_time"),
                           F.coalesce("event_type", F.lit(DEFAULT_EVENT_TYPE)).alias("event_type")))
    added_slots = (expanded.join(collide, "seq", "left_anti")
                   .select("seq", "region_schema", "ao_channel_id", "event_date", "event_time",
                           "event_day_of_week", "event_type", F.lit(None).cast("string").alias("event_special"),
                           "event_recurring", F.lit(None).cast("string").alias("q_pax_id"),
                           F.lit(None).cast("string").alias("q_pax_name")))
    return outcomes, added_rules, added_slots


# Public permalink and direct image link of an uploaded grid picture.
PERMALINK_PATTERN = r"^https://share\.chatfiles\.invalid/([^-/]+)-([^-/]+)-([^-/]+)\z"
DIRECT_LINK_PREFIX = "https://files.chatfiles.invalid/files-pri/"
GRID_OUTPUTS = ["current_week_weinke", "next_week_weinke"]


def derive_direct_links(uploads: DataFrame) -> DataFrame:
    """Direct image link of each distinct upload, or reason 'bad_permalink' when it does not fit."""
    p = F.col("permalink_public")
    ok = F.coalesce(p.rlike(PERMALINK_PATTERN), F.lit(False))
    def part(i):
        return F.regexp_extract(p, PERMALINK_PATTERN, i)
    link = F.concat(F.lit(DIRECT_LINK_PREFIX), part(1), F.lit("-"), part(2), F.lit("/"), F.col("output_name"),
                    F.lit(".png?pub_secret="), part(3))
    return uploads.distinct().select("region_schema", "output_name", "uploaded_at", "permalink_public",
                                     F.when(ok, link).alias("direct_link"),
                                     F.when(~ok, F.lit("bad_permalink")).alias("reason"))


def register_grid_links(grid_links: DataFrame, direct: DataFrame) -> DataFrame:
    """Upsert each region's latest direct link per week column into the grid links table."""
    u = direct.where(F.col("direct_link").isNotNull() & F.col("output_name").isin(*GRID_OUTPUTS))
    latest = {o: F.max_by(F.when(F.col("output_name") == o, F.col("direct_link")),
                          F.when(F.col("output_name") == o, F.struct("uploaded_at", "direct_link"))).alias(f"n_{o}")
              for o in GRID_OUTPUTS}
    new = u.groupBy("region_schema").agg(*latest.values())
    j = grid_links.join(new, "region_schema", "full_outer")
    return j.select("region_schema", *[F.coalesce(F.col(f"n_{o}"), F.col(o)).alias(o) for o in GRID_OUTPUTS])
