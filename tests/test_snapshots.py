"""Week snapshot files survive any field and any partitioning."""

import datetime as dt

from conftest import data_dir
from helpers import rows_of
from musterboard.operators.learning import suggest_leaders
from musterboard.plans import weekly
from musterboard.sources.snapshots import parse_snapshot_files, read_snapshot_folder, write_snapshot_files
from musterboard.sources.tables import SCHEMAS, SNAPSHOT_COLUMNS


def test_long_empty_and_quoted_fields_round_trip(spark, scratch):
    day = dt.date(2026, 3, 3)
    rows = [("r+1 /%", "current_week_weinke", c, day, "0530", "Tuesday", "x", special, True, None, "", name, 'say ""hi"",\r\nthere')
            for c, special, name in ((None, None, "a" * 100_000 + '",'), ("C1", "", '"' * 3001), ("C2", "x,y", ","))]
    schema = "region_schema string, output_name string, " + ", ".join(
        f"{c} {'date' if c == 'event_date' else 'boolean' if c == 'event_recurring' else 'string'}" for c in SNAPSHOT_COLUMNS)
    df = spark.createDataFrame(rows, schema).repartition(3)
    weeks = spark.createDataFrame([("r+1 /%", "current_week_weinke"), ("r2", "next_week_weinke")], "region_schema string, output_name string").repartition(2)
    write_snapshot_files(df, weeks, f"{scratch}/csv")
    files = read_snapshot_folder(spark, f"{scratch}/csv")
    assert sorted(r.region_schema for r in files.collect()) == ["r+1 /%", "r2"]
    assert rows_of(parse_snapshot_files(files, normalize_time=False), df.columns) == rows_of(df)


def test_missing_column_is_null(spark):
    files = spark.createDataFrame([("r", "current_week_weinke", None, "event_date,event_time\n2026-03-03,530")], SCHEMAS["week_snapshot_files"])
    row = parse_snapshot_files(files).first()
    assert (row.event_time, row.q_pax_id) == ("0530", None)


def test_second_refresh_finds_nothing(spark, scratch):
    assert weekly.weekly_grid_refresh(spark, data_dir("sf0.1"), snapshot_root=scratch).count() > 0
    assert weekly.weekly_grid_refresh(spark, data_dir("sf0.1"), snapshot_root=scratch).count() == 0


def test_busy_members_leave_room_for_others(spark):
    slot = lambda venue, day, who: ("r", venue, day, "0530", "Tuesday", "x", None, True, who, who)
    day = dt.date(2026, 3, 10)
    rows = [slot("C1", dt.date(2024, 1, 2) + dt.timedelta(7 * (10 * i + j)), f"U{i}") for i in range(7) for j in range(8 - i)]
    rows += [slot(f"B{i}", day, f"U{i}") for i in range(5)] + [slot("C1", day, None)]
    venues = spark.createDataFrame([("C1", "r", "one", "")], SCHEMAS["venues"])
    got = suggest_leaders(spark.createDataFrame(rows, SCHEMAS["slots"]), venues, spark.createDataFrame([], SCHEMAS["members"]), "2026-03-04")
    assert [r.q_pax_id for r in got.orderBy("suggestion_rank").collect()] == ["U5", "U6"]
