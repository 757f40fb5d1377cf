"""Versions of a table that share folders, and the upkeep jobs that add to a table without copying it."""

import datetime as dt

from conftest import data_dir
from musterboard.operators import recurrence
from musterboard.plans import upkeep
from musterboard.sources.tables import SLOT_COLUMNS, Tables, table_path
from musterboard.sources.versions import append_version, current_version, publish_version, read_current, version_parts, write_version


def test_appended_versions_share_the_old_rows(spark, scratch):
    rows = lambda *n: spark.createDataFrame([(x,) for x in n], "n long")
    first = write_version(rows(1, 2), scratch)
    second = append_version(rows(3), scratch, to=version_parts(spark, scratch, first))
    third = append_version(rows(4), scratch, to=version_parts(spark, scratch, second))
    values = lambda before: sorted(r.n for r in read_current(spark, scratch, before=before).collect())
    assert (first, second, third) == ("v000001", "v000002", "v000003")
    assert [values(v) for v in (second, third, None)] == [[1, 2], [1, 2, 3], [1, 2, 3, 4]]
    assert version_parts(spark, scratch, third)[0] == f"{scratch}/{first}"
    assert publish_version(spark, scratch, [], third) == third and values(None) == [1, 2, 3, 4]  # a complete version stays


def test_the_rule_horizon_adds_files_only(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    added = upkeep.roll_rule_horizon(spark, data_dir("sf0.001"), out_root=scratch)
    parts = version_parts(spark, f"{scratch}/slots", current_version(spark, f"{scratch}/slots"))
    assert parts[0] == table_path(data_dir("sf0.001"), "slots") and len(parts) == 2
    table = read_current(spark, f"{scratch}/slots", t.slots.schema)
    assert table.count() == t.slots.count() + added.count() and added.count() > 0
    # Rolled a second time over the result, the rules have no gap left.
    assert recurrence.roll_rule_horizon(t.weekly_rules, table, dt.date(2026, 3, 4)).count() == 0


def test_rule_requests_add_files_only(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    added = upkeep.add_rule_requests(spark, data_dir("sf0.01"), out_root=scratch)
    for name, more in (("slots", added.count()), ("weekly_rules", None)):
        parts = version_parts(spark, f"{scratch}/{name}", current_version(spark, f"{scratch}/{name}"))
        assert parts[0] == table_path(data_dir("sf0.01"), name) and len(parts) == 2
        old, new = getattr(t, name), read_current(spark, f"{scratch}/{name}", getattr(t, name).schema)
        assert old.exceptAll(new).count() == 0 and (more is None or new.count() == old.count() + more)
    assert set(SLOT_COLUMNS) < set(added.columns)
