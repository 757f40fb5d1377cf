"""The whole calendar after a log of clicks: venues, weekly rules and slots, as the live app would hold them.

Venues and rules change by their own keys alone, so the first valid request for
a key settles it. What a click names is looked up as the venues stood at that
click. Slots then follow from the sequential replay, in which a new rule adds
all of its dates or none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterboard.functions.times import canonical_weekday, norm_time, utc_date
from musterboard.operators.changes import add_venue_outcomes, apply_add_venues
from musterboard.operators.lookups import member_names
from musterboard.operators.recurrence import DEFAULT_EVENT_TYPE, HORIZON_DAYS, dates_on_weekday
from musterboard.operators.replay import Replay, named_commands, replay_resolved
from musterboard.session import saved

REPLAYED = ["add_rule", "claim", "clear", "edit"]


@dataclass
class Calendar:
    """The tables after the last click, and one outcome for each command."""

    venues: DataFrame
    weekly_rules: DataFrame
    slots: DataFrame
    outcomes: DataFrame  # seq, command, ao_channel_id, outcome
    replay: Replay


def names_in_force(venues: DataFrame, added: DataFrame) -> DataFrame:
    """Which venue a name means from which click on: region_schema, venue_name, vid, from_seq, to_seq.

    A name means the least id among the venues that bear it. ``added`` holds
    the venues of the click log with the ``seq`` that added them. A null bound
    is open.
    """
    both = venues.select("region_schema", F.col("ao_display_name").alias("venue_name"), F.col("ao_channel_id").alias("id"), F.lit(None).cast("long").alias("seq")).unionByName(
        added.select("region_schema", "venue_name", F.col("venue_id").alias("id"), "seq"))
    first = both.groupBy("region_schema", "venue_name", "seq").agg(F.min("id").alias("id"))
    by_name = Window.partitionBy("region_schema", "venue_name").orderBy(F.asc_nulls_first("seq"))
    least = first.withColumn("vid", F.min("id").over(by_name))
    changed = least.withColumn("old", F.lag("vid").over(by_name)).where("old is null or vid < old")
    return changed.select("region_schema", "venue_name", "vid", F.col("seq").alias("from_seq"), F.lead("seq").over(by_name).alias("to_seq"))


def replay_calendar(slots: DataFrame, decoded: DataFrame, venues: DataFrame, rules: DataFrame, members: DataFrame,
                    changes: bool = True) -> Calendar:
    """Apply every decoded command once, in seq order, to the three tables; ``changes`` as in ``replay_resolved``.

    ``decoded`` must hold the fields of incomplete add-venue clicks. A rule
    whose venue nobody knows is no_match; one with another weekday than a full
    English name is invalid; one with a slot in its way is duplicate_key, though
    the rule itself is stored if it is new.
    """
    requests = decoded.where("command = 'add_venue' and (reason is null or reason = 'bad_field')")
    venue_outcomes = saved(add_venue_outcomes(requests, venues), "venue-outcomes")
    names = names_in_force(venues, venue_outcomes.where("outcome = 'applied'"))

    clicks = decoded.where(F.col("reason").isNull() & F.col("command").isin(REPLAYED)).alias("c")
    named = clicks.join(names.alias("n"), (F.col("c.region_schema") == F.col("n.region_schema")) & (F.col("c.venue_name") == F.col("n.venue_name"))
                        & (F.col("c.command") != "edit") & (F.col("from_seq").isNull() | (F.col("from_seq") < F.col("c.seq")))
                        & (F.col("to_seq").isNull() | (F.col("c.seq") < F.col("to_seq"))), "left")
    named = named.select("c.*", F.when(F.col("c.command") == "edit", F.col("c.venue_id")).otherwise(F.col("vid")).alias("vid"))
    last = F.date_add(utc_date("action_ts"), HORIZON_DAYS - 1)
    day = canonical_weekday("weekday")
    dates = F.when(F.col("command") == "add_rule", dates_on_weekday(day, F.col("start_date"), last))
    commands = saved(named_commands(named.withColumn("day", day).withColumn("dates", dates), members, "day", "dates", "start_date"), "calendar-commands")
    invalid = (F.col("command") == "add_rule") & F.col("vid").isNotNull() & F.col("day").isNull()
    good = commands.where(~invalid).withColumn("event_date", F.coalesce("event_date", F.get("dates", F.lit(0)), "start_date"))
    done = replay_resolved(slots, good.drop("day", "start_date"), changes)

    key = ["ao_channel_id", "event_day_of_week", "event_time"]
    asked = commands.where("command = 'add_rule' and vid is not null and day is not null").select(
        "seq", "region_schema", F.col("vid").alias("ao_channel_id"), F.col("day").alias("event_day_of_week"), "event_time")
    stored = rules.select("ao_channel_id", canonical_weekday("event_day_of_week").alias("event_day_of_week"), norm_time("event_time").alias("event_time"))
    new = asked.groupBy(*key).agg(F.min_by("region_schema", "seq").alias("region_schema")).join(stored, key, "left_anti")
    new = new.withColumn("event_type", F.lit(DEFAULT_EVENT_TYPE)).select(rules.columns)

    outcome = ["seq", "command", "ao_channel_id", "outcome"]
    outcomes = done.outcomes.select(outcome).unionByName(
        commands.where(invalid).select("seq", "command", F.col("vid").alias("ao_channel_id"), F.lit("invalid").alias("outcome"))).unionByName(
        venue_outcomes.select("seq", F.lit("add_venue").alias("command"), F.col("venue_id").alias("ao_channel_id"), "outcome"))
    return Calendar(apply_add_venues(venues.distinct(), venue_outcomes), rules.distinct().unionByName(new), done.final_slots, outcomes, done)


def click_replies(calendar: Calendar, decoded: DataFrame, members: DataFrame) -> DataFrame:
    """What a member reads after each click that changed the calendar: seq, actor_id, command and message."""
    applied = calendar.outcomes.where("outcome = 'applied'").select("seq")
    names = member_names(members)
    told = decoded.join(applied, "seq").join(names.select(F.col("user_id").alias("actor_id"), F.col("member_name").alias("actor")), "actor_id", "left").join(
        names.select(F.col("user_id").alias("new_q_pax_id"), F.col("member_name").alias("leader")), "new_q_pax_id", "left")
    text = lambda c: F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("None"))
    when = F.concat(F.date_format("event_date", "EEEE, MMMM d"), F.lit(" @ "), norm_time("event_time"))

    def message(template: str, *values):
        parts = template.split("{}")
        return F.concat(*[x for part, value in zip(parts, [*map(text, values), F.lit("")]) for x in (F.lit(part), value)])

    messages = {
        "claim": message("Got it, {}! I have you down for the Q at *{}* on *{}*", "actor", "venue_name", when),
        "clear": message("Got it, {}! I have cleared the Q slot at *{}* on *{}*", "actor", "venue_name", when),
        "edit": message("Got it! I've edited this slot with the following values: {} @ {} @ {} - Q: {} - Special: {}.",
                        F.date_format("new_date", "yyyy-MM-dd"), norm_time("new_time"), "venue_name", "leader", "new_special"),
        "add_venue": message("Success! Added {} to the list of AOs on the schedule", "venue_name"),
        "add_rule": message("Thanks, I got it! I've added 1 year's worth of Beatdowns to the schedule for {}s at {} at {}.",
                            canonical_weekday("weekday"), norm_time("event_time"), "venue_name"),
    }
    chosen = F.coalesce(*[F.when(F.col("command") == name, text) for name, text in messages.items()])
    return told.select("seq", "actor_id", "command", chosen.alias("message"))


def leader_history(replay: Replay) -> DataFrame:
    """Who led each slot from when to when, for slots whose leader a command changed.

    A slot keeps the key that it has in the starting table, through all its
    moves. Spells are numbered from 1; a null leader means that the slot was
    open, a null bound that the log doesn't show the spell's begin or end.
    """
    slot = ["ao_channel_id", "orig_date", "orig_time"]
    changes = replay.leader_changes
    at_first = changes.groupBy(*slot).agg(F.min_by("old_q_pax_id", "seq").alias("q_pax_id")).withColumn("seq", F.lit(None).cast("long"))
    begun = at_first.unionByName(changes.select(*slot, F.col("new_q_pax_id").alias("q_pax_id"), "seq"))
    begun = begun.join(replay.commands.select("seq", "action_ts"), "seq", "left")
    inside = Window.partitionBy(*slot).orderBy(F.asc_nulls_first("seq"))
    return begun.select(*slot, F.row_number().over(inside).alias("spell"), "q_pax_id", F.col("seq").alias("from_seq"), F.col("action_ts").alias("from_ts"),
                        F.lead("seq").over(inside).alias("to_seq"), F.lead("action_ts").over(inside).alias("to_ts"))
