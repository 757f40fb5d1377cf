"""The calendar replay equals applying clicks one at a time to plain lists; replies and leader history follow from it."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from musterboard.operators import calendar, feed
from musterboard.operators.decode import DECODED_COLUMNS
from musterboard.plans import clicks
from musterboard.sources.tables import SCHEMAS, SLOT_COLUMNS, Tables
from musterboard.sources.versions import current_version, read_current, version_parts

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
CLICK = ("seq long, region_schema string, actor_id string, action_ts timestamp, received_at timestamp, command string, venue_id string, venue_name string, event_date date, "
         "event_time string, new_date date, new_time string, new_q_pax_id string, new_special string, weekday string, start_date date, location string, reason string")


def one_at_a_time(slots, venues, rules, names, commands):
    """The three tables and the outcomes, as lists of dicts changed by one command after another."""
    norm = lambda t: t.replace(":", "").rjust(4, "0")
    rule_keys = {(r["ao_channel_id"], r["event_day_of_week"], norm(r["event_time"])) for r in rules}
    outcomes = {}

    def at(venue, day, time):
        return [s for s in slots if (s["ao_channel_id"], s["event_date"], norm(s["event_time"])) == (venue, day, time)]

    def judge(c):
        if c["command"] == "add_venue":
            fields = [c["venue_id"], c["venue_name"], c["location"]]
            if any(x is None or len(x) > 255 for x in fields):
                return c["venue_id"], "invalid"
            if any(v["ao_channel_id"] == c["venue_id"] for v in venues):
                return c["venue_id"], "duplicate_key"
            venues.append(dict(zip(["ao_channel_id", "ao_display_name", "ao_location_subtitle"], fields), region_schema=c["region_schema"]))
            return c["venue_id"], "applied"
        called = [v["ao_channel_id"] for v in venues if (v["region_schema"], v["ao_display_name"]) == (c["region_schema"], c["venue_name"])]
        venue = c["venue_id"] if c["command"] == "edit" else min(called, default=None)
        if venue is None:
            return None, "no_match"
        if c["command"] == "add_rule":
            day = c["weekday"].strip().capitalize()
            if day not in DAYS:
                return venue, "invalid"
            if (venue, day, c["event_time"]) not in rule_keys:
                rule_keys.add((venue, day, c["event_time"]))
                rules.append({"region_schema": c["region_schema"], "ao_channel_id": venue, "event_day_of_week": day, "event_time": c["event_time"], "event_type": "Beatdown"})
            end = c["action_ts"].date() + dt.timedelta(365)
            dates = [d for i in range(max(0, (end - c["start_date"]).days)) if DAYS[(d := c["start_date"] + dt.timedelta(i)).weekday()] == day]
            if any(at(venue, d, c["event_time"]) for d in dates):
                return venue, "duplicate_key"
            slots.extend(dict.fromkeys(SLOT_COLUMNS) | {"region_schema": c["region_schema"], "ao_channel_id": venue, "event_date": d, "event_time": c["event_time"],
                                                        "event_day_of_week": day, "event_type": "Beatdown", "event_recurring": True} for d in dates)
            return venue, "applied"
        held = at(venue, c["event_date"], c["event_time"])
        if c["command"] == "edit" and c["new_q_pax_id"] is None:
            return venue, "invalid"
        if not held:
            return venue, "no_match"
        if c["command"] == "edit":
            target = c["new_date"], c["new_time"]
            if target != (c["event_date"], c["event_time"]) and at(venue, *target):
                return venue, "duplicate_key"
            change = {"event_date": target[0], "event_time": target[1], "event_day_of_week": DAYS[target[0].weekday()], "event_special": c["new_special"],
                      "q_pax_id": c["new_q_pax_id"], "q_pax_name": names.get(c["new_q_pax_id"])}
        else:
            leader = c["actor_id"] if c["command"] == "claim" else None
            change = {"q_pax_id": leader, "q_pax_name": names.get(leader)}
        for s in held:
            s.update(change)
        return venue, "applied"

    for c in sorted(commands, key=lambda c: c["seq"]):
        outcomes[c["seq"]] = judge(c)
    return outcomes


def plain(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def compare(t, decoded, names):
    """Replay ``decoded`` both ways and compare all tables."""
    done = calendar.replay_calendar(t["slots"], decoded, t["venues"], t["weekly_rules"], t["members"])
    slots, venues, rules = ([r.asDict() for r in t[n].distinct().collect()] for n in ("slots", "venues", "weekly_rules"))
    commands = [r.asDict() for r in decoded.where("command is not null and (reason is null or command = 'add_venue')").collect()]
    outcomes = one_at_a_time(slots, venues, rules, names, commands)
    assert {r.seq: (r.ao_channel_id, r.outcome) for r in done.outcomes.collect()} == outcomes
    assert plain(done.slots.collect(), SLOT_COLUMNS) == plain(slots, SLOT_COLUMNS)
    for got, want, name in ((done.venues, venues, "venues"), (done.weekly_rules, rules, "weekly_rules")):
        assert plain(got.collect(), SCHEMAS[name].names) == plain(want, SCHEMAS[name].names)
    return outcomes, done


@pytest.fixture(scope="module")
def small(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    d = dt.date(2026, 3, 9)
    slots = [("north", v, d + dt.timedelta(i), t, DAYS[i % 7], "Beatdown", None, True, leader, None) for v, t, leader in (("C1", "0530", "U1"), ("C2", "530", None)) for i in range(0, 21, 7)]
    return {"slots": frame("slots", slots + slots[:2]), "venues": frame("venues", [("C1", "north", "Park", ""), ("C2", "north", "Hill", ""), ("C3", "north", "Park", "")]),
            "weekly_rules": frame("weekly_rules", [("north", "C1", "Monday", "0530", "Beatdown")]),
            "members": frame("members", [("U1", "one", "", False, False, dt.datetime(2026, 1, 1)), ("U2", "", "Two", True, False, dt.datetime(2026, 1, 1))])}


def made_up_clicks(spark, seed, n=250):
    """Clicks made up for the test, on few keys, so that most of them meet."""
    r = random.Random(seed)
    day = lambda: dt.date(2026, 3, 9) + dt.timedelta(r.choice([0, 7, 14, 21, 1]))
    time = lambda: r.choice(["0530", "0600"])
    rows = []
    for seq in r.sample(range(1000), n):
        c = dict.fromkeys(DECODED_COLUMNS) | {"seq": seq, "region_schema": r.choice(["north"] * 9 + ["south"]), "actor_id": r.choice(["U1", "U2", "U3"]),
                                              "action_ts": dt.datetime(2026, 3, 1, 23, 59), "received_at": dt.datetime(2026, 3, 2),
                                              "command": r.choice(["claim", "claim", "clear", "edit", "edit", "add_rule", "add_venue"]), "venue_name": r.choice(["Park", "Hill", "Lake", "Dock"])}
        if c["command"] == "add_venue":
            c |= {"venue_id": r.choice(["C0", "C4", "C5", "C6", "C7"]), "location": r.choice(["", "", "there", None])}
            c["reason"] = None if c["location"] is not None else "bad_field"
        elif c["command"] == "add_rule":
            c |= {"weekday": r.choice([" monday", "Monday", "TUESDAY", "Mon"]), "event_time": time(), "start_date": r.choice([day(), dt.date(2027, 2, 20), dt.date(2028, 1, 1)])}
        else:
            c |= {"event_date": day(), "event_time": time()}
        if c["command"] == "edit":
            c |= {"venue_id": r.choice(["C1", "C2", "C4"]), "new_date": day(), "new_time": time(), "new_q_pax_id": r.choice(["U1", "U2", "U9", None]), "new_special": r.choice([None, "AO Launch"])}
        rows.append(tuple(c[name] for name in DECODED_COLUMNS))
    return spark.createDataFrame(rows, CLICK)


@pytest.mark.parametrize("seed", [1, 2])
def test_calendar_equals_one_at_a_time(spark, small, seed):
    outcomes, _ = compare(small, made_up_clicks(spark, seed), {"U1": "one", "U2": "Two"})
    assert {o for _, o in outcomes.values()} == {"applied", "no_match", "invalid", "duplicate_key"}


def test_calendar_of_the_archive(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    decoded = clicks.decode.decode_interactions(t.interactions, venue_fields=True)
    names = {r.user_id: r.member_name for r in clicks.lookups.member_names(t.members).collect()}
    _, done = compare({n: getattr(t, n) for n in ("slots", "venues", "weekly_rules", "members")}, decoded, names)
    returned = clicks.replay_calendar(spark, data_dir("sf0.01"), scratch)
    assert plain(returned.collect(), SLOT_COLUMNS) == plain(done.slots.collect(), SLOT_COLUMNS)
    for name, table in (("venues", done.venues), ("weekly_rules", done.weekly_rules), ("outcomes", done.outcomes)):
        assert read_current(spark, f"{scratch}/{name}").count() == table.count()


def test_replies(spark, small):
    at, d = dt.datetime(2026, 3, 1), dt.date(2026, 3, 9)
    click = lambda seq, command, **fields: tuple((dict.fromkeys(DECODED_COLUMNS) | {"seq": seq, "region_schema": "north", "actor_id": "U2", "action_ts": at, "command": command} | fields)[c]
                                                 for c in DECODED_COLUMNS)
    log = spark.createDataFrame([
        click(1, "claim", venue_name="Park", event_date=d, event_time="0530"), click(2, "clear", venue_name="Park", event_date=d, event_time="0530", actor_id="U3"),
        click(3, "edit", venue_id="C1", venue_name="Park", event_date=d, event_time="0530", new_date=dt.date(2026, 3, 4), new_time="0600", new_q_pax_id="U1"),
        click(4, "claim", venue_name="Lake", event_date=d, event_time="0530"), click(5, "add_venue", venue_id="C9", venue_name="Lake", location=""),
        click(6, "add_rule", venue_name="Lake", weekday="friday ", event_time="1730", start_date=d)], CLICK)
    done = calendar.replay_calendar(small["slots"], log, small["venues"], small["weekly_rules"], small["members"])
    assert {r.seq: r.message for r in calendar.click_replies(done, log, small["members"]).collect()} == {
        1: "Got it, Two! I have you down for the Q at *Park* on *Monday, March 9 @ 0530*",
        2: "Got it, None! I have cleared the Q slot at *Park* on *Monday, March 9 @ 0530*",
        3: "Got it! I've edited this slot with the following values: 2026-03-04 @ 0600 @ Park - Q: one - Special: None.",
        5: "Success! Added Lake to the list of AOs on the schedule",
        6: "Thanks, I got it! I've added 1 year's worth of Beatdowns to the schedule for Fridays at 1730 at Lake."}


def test_the_feed_restores_any_state(spark, small, scratch):
    log = made_up_clicks(spark, 5)
    replayed = lambda clicks: calendar.replay_calendar(small["slots"], clicks, small["venues"], small["weekly_rules"], small["members"])
    early, late = log.where("seq < 900"), log
    first = feed.store_feed(feed.slot_change_feed(replayed(early).replay, small["slots"]), scratch, block=100)
    old_parts = version_parts(spark, scratch, current_version(spark, scratch))
    stored = feed.store_feed(feed.slot_change_feed(replayed(late).replay, small["slots"]), scratch, block=100)
    assert set(old_parts) < set(version_parts(spark, scratch, current_version(spark, scratch)))  # only the last block is new
    assert first.count() == stored.where("seq < 900").count()
    assert feed.store_feed(stored, scratch, block=100).count() == stored.count() and len(version_parts(spark, scratch, current_version(spark, scratch))) >= len(old_parts)

    slots, venues, rules = ([r.asDict() for r in small[n].distinct().collect()] for n in ("slots", "venues", "weekly_rules"))
    commands = sorted((r.asDict() for r in log.collect()), key=lambda c: c["seq"])
    start, rows = {tuple(s[c] for c in feed.KEY): tuple(s[c] for c in SLOT_COLUMNS) for s in slots}, stored.collect()
    changed = {}
    for r in rows:
        changed.setdefault(r.seq, []).append(r)
    assert len({(r.seq, *(r[c] for c in feed.KEY)) for r in rows}) == len(rows) and {r.change for r in rows} == {"insert", "update", "delete"}
    for i, c in enumerate(commands):
        one_at_a_time(slots, venues, rules, {"U1": "one", "U2": "Two"}, [c])
        for r in sorted(changed.get(c["seq"], []), key=lambda r: r.change):  # deletes before inserts
            key = tuple(r[n] for n in feed.KEY)
            assert (key in start) == (r.change != "insert")
            if r.change == "delete":
                del start[key]
            else:
                assert start.get(key) != (row := tuple(r[n] for n in SLOT_COLUMNS))
                start[key] = row
        assert sorted(start.values(), key=repr) == plain(slots, SLOT_COLUMNS)
        if i == 120:
            assert plain(feed.slots_at(small["slots"], stored, c["seq"]).collect(), SLOT_COLUMNS) == plain(slots, SLOT_COLUMNS)
