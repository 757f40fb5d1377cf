"""Jobs over the click archive: decoding, ingestion, batch changes and the sequential replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard.operators import calendar, changes, decode, feed, lookups, reports, sessions
from musterboard.operators.replay import Replay, replay_commands
from musterboard.session import new_work_dir, saved
from musterboard.sources.tables import SCHEMAS, SLOT_COLUMNS, Tables
from musterboard.sources.versions import read_current, write_version


def decoded(spark: SparkSession, data_dir: str, keep_payload: bool = False) -> DataFrame:
    return decode.decode_interactions(Tables(spark, data_dir).interactions, keep_payload)


def commands_of(spark: SparkSession, data_dir: str, command: str) -> DataFrame:
    d = decoded(spark, data_dir)
    return d.where(F.col("reason").isNull() & (F.col("command") == command))


def decode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed command (or reason) per distinct click."""
    return decoded(spark, data_dir).select(*decode.DECODED_COLUMNS)


def dedupe_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click with its delivery statistics."""
    return decode.dedupe_interactions(Tables(spark, data_dir).interactions)


def ingest_commands(decoded_df: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Append newly seen commands and quarantined clicks under ``out_root``; each seq is stored once.

    Seqs already in the command table (or quarantine) are skipped, so a rerun
    over the same archive, or over a larger one containing it, adds each seq
    exactly once. Each append is one job commit: a failed run adds nothing.
    """
    spark = decoded_df.sparkSession
    cmd_path, q_path = f"{out_root}/commands", f"{out_root}/quarantine"
    commands, quarantine = decode.split_ingest(decoded_df)
    for df, path in ((commands, cmd_path), (quarantine, q_path)):
        try:
            seen = spark.read.parquet(path).select("seq")
            df = df.join(seen, "seq", "left_anti")
        except Exception as err:  # first run: nothing stored yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
        df.write.mode("append").parquet(path)
    return spark.read.parquet(cmd_path), spark.read.parquet(q_path)


def ingest_interactions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the click archive into the command table and quarantine; returns the command table."""
    out_root = out_root or new_work_dir(spark, "ingest")
    commands, _ = ingest_commands(decoded(spark, data_dir, keep_payload=True), out_root)
    return commands.select(*decode.COMMAND_COLUMNS)


def member_click_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by kind per member and region."""
    return reports.member_click_activity(decoded(spark, data_dir))


def signup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's clicks grouped into visits, with the claims made and the time to the first."""
    return sessions.signup_sessions(decoded(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that reached the archive more than five minutes late."""
    return reports.late_arrival_report(Tables(spark, data_dir).interactions)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clicking members per region and week."""
    return reports.approx_active_members(Tables(spark, data_dir).interactions)


def approx_claim_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of claim lead days per region."""
    return reports.approx_claim_lead_days(commands_of(spark, data_dir, "claim"))


def approx_heavy_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members behind at least 5% of a region's clicks."""
    return reports.heavy_actors(Tables(spark, data_dir).interactions)


def resolve_venue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue ids of the names used by claim, clear and add-rule clicks."""
    d = decoded(spark, data_dir).where(F.col("reason").isNull() & F.col("command").isin("claim", "clear", "add_rule"))
    return lookups.resolve_venue_names(d, Tables(spark, data_dir).venues)


def authorize_slot_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management and modification rights of every clear and edit click."""
    t = Tables(spark, data_dir)
    d = decoded(spark, data_dir).where(F.col("reason").isNull() & F.col("command").isin("clear", "edit"))
    d = lookups.attach_venue_ids(d, t.venues)
    d = d.select("seq", "actor_id", F.when(F.col("command") == "edit", F.col("venue_id"))
                 .otherwise(F.col("resolved_venue_id")).alias("ao_channel_id"), "event_date",
                 F.col("event_time").alias("nt"))
    leaders = (t.slots.select("ao_channel_id", "event_date", changes.norm_time("event_time").alias("nt"), "q_pax_id")
               .groupBy("ao_channel_id", "event_date", "nt")
               .agg(F.collect_set("q_pax_id").alias("leaders")))
    rights = lookups.member_names(t.members).select(F.col("user_id").alias("actor_id"), "can_manage")
    j = d.join(leaders, ["ao_channel_id", "event_date", "nt"], "left").join(rights, "actor_id", "left")
    can_manage = F.coalesce("can_manage", F.lit(False))
    found = F.col("leaders").isNotNull()
    leads = F.coalesce(F.array_contains("leaders", F.col("actor_id")), F.lit(False))
    return j.select("seq", "actor_id", "ao_channel_id", found.alias("slot_found"), can_manage.alias("can_manage"),
                    (can_manage | (found & leads)).alias("can_modify"))


def _write_outcomes_and_table(spark, outcomes: DataFrame, build_table, out_root: str | None, name: str):
    root = out_root or new_work_dir(spark, name)
    write_version(outcomes, f"{root}/outcomes")
    stored = read_current(spark, f"{root}/outcomes")
    write_version(build_table(stored), f"{root}/slots")
    return stored


def claim_requests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply a batch of claims (latest per slot wins); writes the new slot table, returns outcomes."""
    t = Tables(spark, data_dir)
    out = changes.claim_outcomes(commands_of(spark, data_dir, "claim"), t.slots, t.venues)
    stored = _write_outcomes_and_table(spark, out, lambda o: changes.apply_claims(t.slots, o, t.members),
                                       out_root, "claims")
    return stored.select("seq", "ao_channel_id", "event_date", "event_time", "outcome")


def clear_requests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply a batch of clears; writes the new slot table, returns outcomes."""
    t = Tables(spark, data_dir)
    out = changes.clear_outcomes(commands_of(spark, data_dir, "clear"), t.slots, t.venues)
    stored = _write_outcomes_and_table(spark, out, lambda o: changes.apply_clears(t.slots, o), out_root, "clears")
    return stored.select("seq", "ao_channel_id", "event_date", "event_time", "outcome")


def edit_requests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply a batch of edits against the table as it stood; writes the new slot table, returns outcomes."""
    t = Tables(spark, data_dir)
    out = changes.edit_outcomes(commands_of(spark, data_dir, "edit"), t.slots)
    stored = _write_outcomes_and_table(spark, out, lambda o: changes.apply_edits(t.slots, o, t.members),
                                       out_root, "edits")
    return stored.select("seq", "ao_channel_id", "event_date", "event_time", "new_date", "new_time", "outcome")


def add_venue_requests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Register venues from add-venue clicks; writes outcomes and the new venue table, returns it."""
    t = Tables(spark, data_dir)
    root = out_root or new_work_dir(spark, "venues")
    requests = decode.decode_interactions(t.interactions, venue_fields=True).where(F.col("command") == "add_venue")
    out = changes.add_venue_outcomes(requests, t.venues)
    write_version(out, f"{root}/outcomes")
    stored = read_current(spark, f"{root}/outcomes")
    write_version(changes.apply_add_venues(t.venues, stored), f"{root}/venues")
    return read_current(spark, f"{root}/venues", SCHEMAS["venues"])


def replay(spark: SparkSession, data_dir: str, changes: bool = False) -> Replay:
    """The sequential replay of the whole click archive against the slot table; ``changes`` as in ``replay_resolved``."""
    t = Tables(spark, data_dir)
    return replay_commands(t.slots, decoded(spark, data_dir), t.venues, t.members, changes)


def apply_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every claim, clear and edit replayed one at a time in seq order."""
    return replay(spark, data_dir).outcomes.select("seq", "command", "ao_channel_id", "outcome")


def apply_interactions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the whole click archive in click order; writes the new slot table and outcomes, returns the table."""
    root = out_root or new_work_dir(spark, "applied")
    r = replay(spark, data_dir)
    write_version(r.outcomes, f"{root}/outcomes")
    write_version(r.final_slots, f"{root}/slots")
    return read_current(spark, f"{root}/slots", SCHEMAS["slots"]).select(*SLOT_COLUMNS)


def move_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every slot moved by edits ends after the whole chain of moves."""
    return replay(spark, data_dir).moves


def claim_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied claims that replaced another member as leader."""
    return replay(spark, data_dir).claim_overwrites


def command_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily command outcome counts per region after the replay."""
    from musterboard.functions.times import utc_date
    o = replay(spark, data_dir).outcomes
    return (o.groupBy("region_schema", utc_date("action_ts").alias("action_day"), "command", "outcome")
            .agg(F.count(F.lit(1)).alias("n")))


def _replayed_calendar(spark: SparkSession, data_dir: str, changes: bool = False) -> tuple[calendar.Calendar, DataFrame, Tables]:
    t = Tables(spark, data_dir)
    clicks = saved(decode.decode_interactions(t.interactions, venue_fields=True).where(F.col("command").isNotNull()), "decoded-clicks")
    return calendar.replay_calendar(t.slots, clicks, t.venues, t.weekly_rules, t.members, changes), clicks, t


def replay_calendar(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply every click that changes data, new venues and rules included, in click order.

    Writes the venues, weekly_rules and slots tables and one outcome per
    command; returns the slots.
    """
    root = out_root or new_work_dir(spark, "calendar")
    done, _, _ = _replayed_calendar(spark, data_dir)
    for name, table in (("venues", done.venues), ("weekly_rules", done.weekly_rules), ("outcomes", done.outcomes), ("slots", done.slots)):
        write_version(table, f"{root}/{name}")
    return read_current(spark, f"{root}/slots", SCHEMAS["slots"]).select(*SLOT_COLUMNS)


def click_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confirmation that a member reads after each click that changed the calendar."""
    done, clicks, t = _replayed_calendar(spark, data_dir)
    return calendar.click_replies(done, clicks, t.members)


def slot_leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who led each slot from when to when, for slots whose leader changed in the click log."""
    return calendar.leader_history(replay(spark, data_dir, changes=True))


def slot_change_feed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every change that clicks made to the slot table, stored so that any earlier state can be restored."""
    done, _, t = _replayed_calendar(spark, data_dir, changes=True)
    return feed.store_feed(feed.slot_change_feed(done.replay, t.slots), f"{out_root or new_work_dir(spark, 'feed')}/feed")
