"""A night equals its jobs one after another; nights add up, and one that stops halfway changes nothing."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from musterboard.plans import clicks, nightly, upkeep, weekly
from musterboard.sources.tables import SCHEMAS, SLOT_COLUMNS, Tables
from musterboard.sources.versions import current_version, folders, publish_version, read_current, version_parts

CALENDAR = ["venues", "weekly_rules", "slots", "week_snapshot_files", "members", "interactions"]


def copy_tables(spark, target, source=None, **other):
    """A data folder with the tables of another one, some of them replaced."""
    source = source or data_dir("sf0.001")
    for name in CALENDAR:
        other.get(name, getattr(Tables(spark, source), name)).write.parquet(f"{target}/{name}.parquet")
    return target


def same(got, want, columns=None):
    columns = columns or want.columns
    got, want = got.select(*columns), want.select(*columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_night_equals_its_jobs_in_turn(spark, scratch):
    source, root = data_dir("sf0.001"), f"{scratch}/nights"
    got = nightly.nightly_calendar_run(spark, source, root=root)

    clicks.replay_calendar(spark, source, f"{scratch}/one")
    replayed = {n: read_current(spark, f"{scratch}/one/{n}", SCHEMAS[n]) for n in ("venues", "weekly_rules", "slots")}
    second = copy_tables(spark, f"{scratch}/two", **replayed)
    upkeep.roll_rule_horizon(spark, second, out_root=f"{scratch}/rolled")
    third = copy_tables(spark, f"{scratch}/three", second, slots=read_current(spark, f"{scratch}/rolled/slots", SCHEMAS["slots"]))
    want = weekly.weekly_grid_refresh(spark, third)
    assert not want.isEmpty() and got.columns == want.columns
    same(got, want)
    for name in ("venues", "weekly_rules", "slots"):
        same(nightly.read_night(spark, root, name), getattr(Tables(spark, third), name))
    same(nightly.read_night(spark, root, "outcomes"), read_current(spark, f"{scratch}/one/outcomes"))
    quarantined = clicks.decode.split_ingest(clicks.decoded(spark, source, keep_payload=True))[1]
    same(nightly.read_night(spark, root, "quarantine"), quarantined)

    version = current_version(spark, root)
    assert nightly.nightly_calendar_run(spark, source, root=root).isEmpty() and current_version(spark, root) == version


def test_nights_add_up_and_survive_a_stop(spark, scratch, monkeypatch):
    rows = Tables(spark, data_dir("sf0.001")).interactions
    middle = rows.agg(F.percentile_approx("received_at", 0.9)).first()[0]
    early = copy_tables(spark, f"{scratch}/early", interactions=rows.where(F.col("received_at") <= F.lit(middle)))
    root, calm = f"{scratch}/nights", f"{scratch}/calm"
    nightly.nightly_calendar_run(spark, early, root=root)
    before, taken = current_version(spark, root), {r[0] for r in nightly.read_night(spark, root, "taken").collect()}
    publish_version(spark, calm, version_parts(spark, root, before))
    left = {n: nightly.read_night(spark, root, n) for n in ("venues", "weekly_rules", "slots")}

    # The second night stops before its last step, then runs again.
    with monkeypatch.context() as patched:
        def stop(*_):
            raise RuntimeError("stopped for the test")
        patched.setattr(nightly, "publish_version", stop)
        with pytest.raises(RuntimeError):
            nightly.nightly_calendar_run(spark, data_dir("sf0.001"), root=root)
    assert current_version(spark, root) == before and len(folders(spark, f"{root}/work")) == 2
    got = nightly.nightly_calendar_run(spark, data_dir("sf0.001"), root=root)
    same(got, nightly.nightly_calendar_run(spark, data_dir("sf0.001"), root=calm))

    # The second night took the other clicks only, each on what the first one left.
    all_taken = [r[0] for r in nightly.read_night(spark, root, "taken").collect()]
    assert len(all_taken) == len(set(all_taken)) == rows.select("seq").distinct().count() > len(taken)
    late = rows.where(~F.col("seq").isin(list(taken)))
    apart = clicks.replay_calendar(spark, copy_tables(spark, f"{scratch}/late", interactions=late, **left))
    now = nightly.read_night(spark, root, "slots")
    assert apart.exceptAll(now.select(*SLOT_COLUMNS)).isEmpty()
