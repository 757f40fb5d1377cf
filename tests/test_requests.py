"""Request batches on small rows built here: outcomes and the tables they lead to."""

import datetime as dt

from pyspark.sql import functions as F

from musterboard.operators import changes
from musterboard.sources.tables import SCHEMAS
from test_edge_cases import D, slots_df

DAY = D(2024, 1, 3)


def venues_df(spark):
    return spark.createDataFrame([("C2", "north", "Field", "Park"), ("C1", "north", "Field", "Lot"), ("C3", "south", "Field", "Pier")], SCHEMAS["venues"])


def commands_df(spark, rows):
    return spark.createDataFrame([(seq, "north", name, day, time, actor) for seq, name, day, time, actor in rows],
                                 "seq long, region_schema string, venue_name string, event_date date, event_time string, actor_id string")


def outcomes(df, column="outcome"):
    return {r.seq: r[column] for r in df.collect()}


def test_latest_claim_of_a_slot_wins(spark):
    slots = slots_df(spark, [{"event_date": DAY, "event_time": "5:30", "q_pax_id": "U9", "q_pax_name": "nine"}, {"event_date": DAY, "ao_channel_id": "C2"}])
    members = spark.createDataFrame([("U1", "old", "One", False, False, dt.datetime(2024, 1, 1)), ("U1", "", "One", False, False, dt.datetime(2024, 1, 2))], SCHEMAS["members"])
    claims = commands_df(spark, [(1, "Field", DAY, "0530", "U2"), (2, "Field", DAY, "0530", "U1"), (3, "field", DAY, "0530", "U3"), (4, "Field", DAY, "0600", "U4")])
    out = changes.claim_outcomes(claims, slots, venues_df(spark))
    assert outcomes(out) == {1: "superseded", 2: "applied", 3: "no_match", 4: "no_match"}
    assert outcomes(out, "ao_channel_id") == {1: "C1", 2: "C1", 3: None, 4: "C1"}
    table = {r.ao_channel_id: (r.event_time, r.q_pax_id, r.q_pax_name) for r in changes.apply_claims(slots, out, members).collect()}
    assert table == {"C1": ("5:30", "U1", "One"), "C2": ("0530", None, None)}


def test_clear_keeps_the_qualifier(spark):
    slots = slots_df(spark, [{"event_date": DAY, "event_special": "VQ", "q_pax_id": "U9", "q_pax_name": "nine"},
                             {"event_date": DAY, "ao_channel_id": "C2", "q_pax_id": "U8", "q_pax_name": "eight"}])
    clears = commands_df(spark, [(1, "Field", DAY, "530", "U1"), (2, "Field", DAY, "0530", "U2"), (3, "Field", D(2024, 1, 4), "0530", "U2")])
    out = changes.clear_outcomes(clears, slots, venues_df(spark))
    assert outcomes(out) == {1: "applied", 2: "applied", 3: "no_match"}
    table = {r.ao_channel_id: (r.event_special, r.q_pax_id, r.q_pax_name) for r in changes.apply_clears(slots, out).collect()}
    assert table == {"C1": ("VQ", None, None), "C2": (None, "U8", "eight")}


def test_new_venues_need_a_free_id_and_all_fields(spark):
    rows = [(1, "C1", "Again", "x"), (2, "C7", None, "x"), (3, "C7", " Hill ", ""), (4, "C7", "Other", "x"), (5, "C8", "n" * 256, "x"), (6, "C9", "n" * 255, "x")]
    asked = spark.createDataFrame([(s, "north", *r) for s, *r in rows], "seq long, region_schema string, venue_id string, venue_name string, location string")
    out = changes.add_venue_outcomes(asked, venues_df(spark))
    assert outcomes(out) == {1: "duplicate_key", 2: "invalid", 3: "applied", 4: "duplicate_key", 5: "invalid", 6: "applied"}
    table = {r.ao_channel_id: (r.ao_display_name, r.ao_location_subtitle) for r in changes.apply_add_venues(venues_df(spark), out).collect()}
    assert table == {"C1": ("Field", "Lot"), "C2": ("Field", "Park"), "C3": ("Field", "Pier"), "C7": (" Hill ", ""), "C9": ("n" * 255, "x")}


def test_new_rules_add_all_their_slots_or_none(spark):
    rows = [("C1", "wednesday", "5:30"), ("C1", "Wednesday", "0530"), ("C2", "Thursday", "0600"), ("C9", "Monday", "0530"), ("C1", "Wed", "0530"), ("C3", "Friday", "0700")]
    asked = spark.createDataFrame([(i + 1, dt.datetime(2024, 1, 1), "north", "U1", venue, day, time, None, DAY) for i, (venue, day, time) in enumerate(rows)],
                                  SCHEMAS["rule_requests"])
    rules = spark.createDataFrame([("north", "C3", "Friday", "0700", "Ruck")], SCHEMAS["weekly_rules"])
    slots = slots_df(spark, [{"ao_channel_id": "C2", "event_date": D(2024, 2, 1), "event_time": "6:00"}])
    out, new_rules, new_slots = changes.add_rule_outcomes(asked, rules, slots, venues_df(spark), "2024-01-03")
    assert outcomes(out, "rule_outcome") == {1: "applied", 2: "superseded", 3: "applied", 4: "invalid", 5: "invalid", 6: "duplicate_key"}
    assert outcomes(out, "slots_outcome") == {1: "applied", 2: "superseded", 3: "duplicate_key", 4: "invalid", 5: "invalid", 6: "applied"}
    assert {(r.ao_channel_id, r.event_day_of_week, r.event_time, r.event_type) for r in new_rules.collect()} == {
        ("C1", "Wednesday", "0530", "Beatdown"), ("C2", "Thursday", "0600", "Beatdown")}
    assert {r.seq: r["n"] for r in new_slots.groupBy("seq").agg(F.count("*").alias("n")).collect()} == {1: 53, 6: 52}
