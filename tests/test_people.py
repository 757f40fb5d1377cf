"""Visits, retention and the fill model's honesty, on small made-up tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import data_dir
from musterboard.operators import learning, reports, sessions
from musterboard.plans import clicks
from musterboard.sources.tables import SCHEMAS

START = dt.datetime(2026, 1, 5, 23, 0)


def visits(rows, gap=dt.timedelta(minutes=30)):
    """The visits of (member, region, time, is a claim), click by click."""
    out = []
    for who, region, at, claim in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if not out or out[-1][:2] != [who, region] or at - out[-1][3] > gap:
            out.append([who, region, at, at, 0, 0, None])
        v = out[-1]
        v[3], v[4], v[5] = at, v[4] + 1, v[5] + claim
        if claim and v[6] is None:
            v[6] = (at - v[2]).total_seconds()
    return sorted(map(tuple, out))


def frame(spark, rows):
    return spark.createDataFrame([(w if i % 3 else None, w, r, t, "claim" if c else None, None if c else "not_a_command") for i, (w, r, t, c) in enumerate(rows)],
                                 "actor_id string, user_id string, region_schema string, action_ts timestamp, command string, reason string")


def test_visits_end_after_a_break(spark):
    minutes = [0, 30, 60, 90.5, 120, 150, 400, 400]  # over midnight; exactly 30 minutes still belong
    rows = [("U1", "north", START + dt.timedelta(minutes=m), m == 60) for m in minutes] + [("U1", "south", START, True)]
    got = sorted(map(tuple, sessions.signup_sessions(frame(spark, rows)).collect()))
    assert got == visits(rows)
    assert [(r[4], r[5], r[6]) for r in got] == [(3, 1, 3600.0), (3, 0, None), (2, 0, None), (1, 1, 0.0)]


def test_visits_of_a_desk_account(spark):
    r = random.Random(9)
    rows = [("U0" if r.random() < 0.7 else f"U{r.randrange(5)}", r.choice(["north", "south"]), START + dt.timedelta(seconds=round(r.expovariate(1 / 400)) + 700 * i), r.random() < 0.2) for i in range(1500)]
    assert sorted(map(tuple, sessions.signup_sessions(frame(spark, rows)).collect())) == visits(rows)


def test_visits_hold_every_click_once(spark):
    got = clicks.signup_sessions(spark, data_dir("sf0.01")).agg(F.sum("n_clicks"), F.sum("n_claims")).first()
    decoded = clicks.decoded(spark, data_dir("sf0.01"))
    assert tuple(got) == (decoded.count(), decoded.where("command = 'claim' and reason is null").count())


def slot(region, day, leader, venue="C1", special=None):
    return (region, venue, day, "0530", day.strftime("%A"), "Beatdown", special, True, leader, None)


def test_retention_has_all_months(spark):
    d = dt.date
    rows = [slot("north", d(2025, 11, 30), "U1"), slot("north", d(2026, 2, 1), "U1"), slot("north", d(2025, 11, 2), "U2"), slot("north", d(2025, 11, 2), "U2"),
            slot("north", d(2026, 1, 9), "U3"), slot("south", d(2026, 2, 28), "U1"), slot("south", d(2026, 3, 5), "U1"), slot("south", d(2025, 11, 1), None)]
    got = reports.leader_retention(spark.createDataFrame(rows, SCHEMAS["slots"]), "2026-03-04").collect()
    assert sorted(map(tuple, got)) == sorted(
        [("north", d(2025, 11, 1), i, 2, n, n / 2) for i, n in enumerate([2, 0, 0, 1, 0])] + [("north", d(2026, 1, 1), i, 1, n, float(n)) for i, n in enumerate([1, 0, 0])]
        + [("south", d(2026, 2, 1), i, 1, n, float(n)) for i, n in enumerate([1, 0])])


def test_the_fill_model_sees_no_outcome(spark):
    r = random.Random(2)
    days = [dt.date(2025, 1, 6) + dt.timedelta(i) for i in range(200)]
    rows = [slot("north", day, "U1" if r.random() < p else None, venue, "None") for day in days for venue, p in (("C1", 0.9), ("C2", 0.2))]
    slots = spark.createDataFrame(rows, SCHEMAS["slots"])
    venues = spark.createDataFrame([("C1", "north", "Park", "")], SCHEMAS["venues"])
    score = learning.fit_fill_model(slots, venues, "2025-06-01")
    recent = learning.slots_between(slots, "2025-06-01", "2025-07-24")
    honest = learning.leakage_check(score, recent).collect()
    assert len(honest) == recent.count() and not any(x.leaks for x in honest)
    means = {v: sum(x.p_filled for x in honest if x.ao_channel_id == v) for v in ("C1", "C2")}
    assert means["C1"] > 2 * means["C2"]

    def peeking(some):  # a model that has been given the outcome by mistake
        return some.select("ao_channel_id", "event_date", "event_time", F.when(F.col("q_pax_id").isNull(), 0.1).otherwise(0.9).alias("p_filled"))

    assert {x.leaks for x in learning.leakage_check(peeking, recent).collect()} == {True, False}
