"""Date boundaries, quirks and round trips on small rows built here (including odd rows)."""

import datetime as dt

from pyspark.sql import functions as F

from musterboard.operators import boards, changes, conform, decode, recurrence
from musterboard.operators.common import week_bounds
from musterboard.sources.tables import SCHEMAS, SLOT_COLUMNS

D = dt.date


def slots_df(spark, rows):
    full = []
    for r in rows:
        base = {"region_schema": "north", "ao_channel_id": "C1", "event_time": "0530", "event_type": "Beatdown",
                "event_special": None, "event_recurring": True, "q_pax_id": None, "q_pax_name": None}
        base.update(r)
        base.setdefault("event_day_of_week", base["event_date"].strftime("%A"))
        full.append(tuple(base[c] for c in SLOT_COLUMNS))
    return spark.createDataFrame(full, SCHEMAS["slots"])


def test_week_windows_saturday_and_sunday():
    assert week_bounds("2024-01-06")["current_start"] == D(2024, 1, 1)
    assert week_bounds("2024-01-07")["current_start"] == D(2024, 1, 8)
    b = week_bounds("2026-03-04")
    assert (b["current_start"], b["current_end"], b["next_start"], b["next_end"]) == (
        D(2026, 3, 2), D(2026, 3, 8), D(2026, 3, 9), D(2026, 3, 15))


def test_week_windows_column_form_matches(spark):
    dates = spark.createDataFrame([(D(2024, 1, 6),), (D(2024, 1, 7),)], "as_of date")
    got = {r.as_of: r.current_start for r in recurrence.week_windows(dates).collect()}
    assert got == {D(2024, 1, 6): D(2024, 1, 1), D(2024, 1, 7): D(2024, 1, 8)}


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 1), "north", "U1", "C1", wd, t, None, start) for i, (wd, t, start) in
         enumerate(rows)], SCHEMAS["rule_requests"])


def test_expand_rules_horizon_and_weekdays(spark):
    req = _requests(spark, [("Wednesday", "0530", D(2024, 1, 3)), (" thursday", "5:30", D(2024, 1, 3)),
                            ("Thursday", "0530", D(2025, 1, 2)), ("Thu", "0530", D(2024, 1, 3)),
                            ("Monday", "25:00", D(2024, 1, 3))])
    out = recurrence.expand_rules(req, "2024-01-03").collect()
    by_seq = {}
    for r in out:
        by_seq.setdefault(r.seq, []).append(r)
    assert len(by_seq[1]) == 53 and max(r.event_date for r in by_seq[1]) == D(2025, 1, 1)
    assert len(by_seq[2]) == 52 and by_seq[2][0].event_time == "0530"
    assert by_seq[2][0].event_day_of_week == "Thursday" and by_seq[2][0].event_type == "Beatdown"
    assert set(by_seq) == {1, 2}


def test_boards_exclude_today_and_bound(spark):
    s = slots_df(spark, [{"event_date": D(2024, 1, 3)}, {"event_date": D(2024, 1, 4)},
                         {"event_date": D(2024, 3, 13)}, {"event_date": D(2024, 3, 14)}])
    got = sorted(r.event_date for r in boards.signup_board(s, "2024-01-03").collect())
    assert got == [D(2024, 1, 4), D(2024, 3, 13)]
    label = boards.signup_board(s, "2024-01-03").where(F.col("event_date") == D(2024, 1, 4)).first().label
    assert label == "Thu, 01-04 @ 0530: OPEN!"


def test_upcoming_keeps_unknown_venue_and_ranks_five(spark):
    rows = [{"ao_channel_id": "CX" if i == 0 else "C1", "event_date": D(2024, 1, 4 + i), "q_pax_id": "U1",
             "q_pax_name": "one"} for i in range(6)]
    s = slots_df(spark, rows + rows[:1])  # an exact repeat counts once
    venues = spark.createDataFrame([("C1", "north", "Field", "Park")], SCHEMAS["venues"])
    up = boards.upcoming_slots(s, venues, "2024-01-03").orderBy("slot_rank").collect()
    assert [r.slot_rank for r in up] == [1, 2, 3, 4, 5]
    assert up[0].ao_channel_id == "CX" and up[0].ao_display_name is None
    digest = boards.member_digest(boards.upcoming_slots(s, venues, "2024-01-03")).first().digest
    assert digest.startswith("You have some upcoming Qs:\n- 01-04-2024 @ 0530 at CX\n- 01-05-2024 @ 0530 at Field")


def test_decode_odd_payloads(spark):
    # made-up click payloads: valid claim, impossible time, URL-encoded, truncated, a non-command and a quote
    payloads = [
        '{"user":{"id":"U1"},"actions":[{"action_id":"date_select_button","value":"2026-03-05 05:30:00"}],'
        '"view":{"blocks":[{"text":{"text":"x"}},{"text":{"text":"*Field | \\"A\\" @ B*"}}]}}',
        '{"user":{"id":"U1"},"actions":[{"action_id":"date_select_button","value":"2026-03-05 25:90:00"}],'
        '"view":{"blocks":[{},{"text":{"text":"*Field*"}}]}}',
        'payload=%7B%22type%22%7D',
        '{"user":{"id":"U1"},"actions":[{"',
        '{"user":{"id":"U1"},"actions":[{"action_id":"ao-select","value":"C1"}]}',
        '{"user":{"id":"U1"},"actions":[{"action_id":"clear_slot_button","value":"2026-03-05 06:00:00|A|B"}]}',
        None,
    ]
    ts = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(i, "U1", "north", ts, ts, p) for i, p in enumerate(payloads)],
                               SCHEMAS["interactions"])
    got = {r.seq: r for r in decode.decode_interactions(df).collect()}
    assert got[0].command == "claim" and got[0].reason is None and got[0].venue_name == 'Field | "A" @ B'
    assert got[0].event_time == "0530" and got[0].event_date == D(2026, 3, 5)
    assert got[1].reason == "bad_field"
    assert got[2].reason == "malformed" and got[3].reason == "malformed" and got[6].reason == "malformed"
    assert got[4].reason == "not_a_command"
    assert got[5].venue_name == "A|B" and got[5].event_time == "0600"


def test_conform_keeps_one_of_identical_copies(spark):
    s = slots_df(spark, [{"event_date": D(2026, 3, 3)}, {"event_date": D(2026, 3, 3)},
                         {"event_date": D(2026, 3, 4)}, {"event_date": D(2026, 3, 4), "q_pax_id": "U1"},
                         {"event_date": D(2026, 3, 5), "event_time": "05:30"},
                         {"event_date": D(2026, 3, 6), "event_day_of_week": "friday"}])
    reasons = sorted((r.event_date.day, r.reason or "") for r in conform.conform_slots(s).collect())
    assert reasons == [(3, ""), (3, "duplicate_key"), (4, "duplicate_key"), (4, "duplicate_key"),
                       (5, "bad_time"), (6, "bad_weekday")]


def test_direct_links(spark):
    ts = dt.datetime(2026, 1, 1)
    up = spark.createDataFrame([
        ("north", "current_week_weinke", ts, "https://share.chatfiles.invalid/T1-F2-s3"),
        ("north", "next_week_weinke", ts, "https://share.chatfiles.invalid/T1-F2"),
        ("north", "next_week_weinke", ts, "http://share.chatfiles.invalid/T1-F2-s3"),
        ("north", "next_week_weinke", ts, None)], SCHEMAS["grid_uploads"])
    got = sorted((r.direct_link or "", r.reason or "") for r in changes.derive_direct_links(up).collect())
    assert got[-1] == ("https://files.chatfiles.invalid/files-pri/T1-F2/current_week_weinke.png?pub_secret=s3", "")
    assert [g[1] for g in got[:-1]] == ["bad_permalink"] * 3
    links = spark.createDataFrame([], SCHEMAS["grid_links"])
    reg = changes.register_grid_links(links, changes.derive_direct_links(up)).collect()
    assert len(reg) == 1 and reg[0].next_week_weinke is None and reg[0].current_week_weinke.endswith("=s3")


def test_edit_batch_refuses_taken_target(spark):
    s = slots_df(spark, [{"event_date": D(2026, 3, 3)}, {"event_date": D(2026, 3, 4)}])
    base = dict(region_schema="north", actor_id="U1", venue_id="C1", event_time="0530", new_time="0530",
                new_q_pax_id="U1", new_special=None)
    edits = spark.createDataFrame([
        dict(base, seq=1, event_date=D(2026, 3, 3), new_date=D(2026, 3, 4)),
        dict(base, seq=2, event_date=D(2026, 3, 4), new_date=D(2026, 3, 6)),
        dict(base, seq=3, event_date=D(2026, 3, 4), new_date=D(2026, 3, 5)),
        dict(base, seq=4, event_date=D(2026, 3, 9), new_date=D(2026, 3, 10)),
        dict(base, seq=5, event_date=D(2026, 3, 3), new_date=D(2026, 3, 5), new_q_pax_id=None)],
        "region_schema string, actor_id string, venue_id string, event_time string, new_time string, "
        "new_q_pax_id string, new_special string, seq bigint, event_date date, new_date date")
    got = {r.seq: r.outcome for r in changes.edit_outcomes(edits, s).collect()}
    assert got == {1: "duplicate_key", 2: "superseded", 3: "applied", 4: "no_match", 5: "invalid"}
