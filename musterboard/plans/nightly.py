"""The nightly job: new clicks, a year of slots for every rule, and the week grids that changed.

All that a night leaves is one version: a list of folders, each named after the
table whose rows it holds. The version appears in one step at the end, so
readers get all tables of a night or none, and a night that stopped halfway
counts as not begun. Tables that a night does not change keep their folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from musterboard import DEFAULT_AS_OF
from musterboard.operators import calendar, decode, grid, recurrence
from musterboard.session import new_work_dir, saved
from musterboard.sources.snapshots import parse_snapshot_files, replace_snapshots
from musterboard.sources.tables import SCHEMAS, SLOT_COLUMNS, table_path
from musterboard.sources.versions import current_version, publish_version, read_parts, version_parts

GIVEN = ["venues", "weekly_rules", "slots", "week_snapshot_files"]
SCHEMA_OF = SCHEMAS | {
    "taken": "seq long",  # every click that a night has read, whatever came of it
    "outcomes": "seq long, command string, ao_channel_id string, outcome string",
    "quarantine": "seq long, region_schema string, user_id string, action_ts timestamp, received_at timestamp, payload string, reason string",
    "grids": "region_schema string, output_name string, week_start date, ao_channel_id string, row_label string, " + ", ".join(f"{d} string" for d in grid.DAY_COLUMNS),
}


class Night:
    """The tables as the last complete night under ``root`` left them, and the changes of this one."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.root, self.changed = spark, root, False
        self.work = f"{root}/work/{uuid.uuid4().hex}"
        version = current_version(spark, root)
        parts = version_parts(spark, root, version) if version else [table_path(data_dir, n) for n in GIVEN]
        self.folders: dict[str, list[str]] = {}
        for part in parts:
            self.folders.setdefault(part.rsplit("/", 1)[1].removesuffix(".parquet"), []).append(part)

    def table(self, name: str) -> DataFrame:
        return read_parts(self.spark, self.folders.get(name, []), SCHEMA_OF[name])

    def put(self, name: str, rows: DataFrame, step: str, add: bool = False) -> None:
        """Write ``rows`` as the table's new content, or beside what it holds."""
        folder = f"{self.work}/{step}/{name}"
        rows.write.parquet(folder)
        self.folders[name] = [*(self.folders.get(name, []) if add else []), folder]
        self.changed = True

    def publish(self) -> None:
        if self.changed:
            publish_version(self.spark, self.root, [p for parts in self.folders.values() for p in parts])


def apply_new_clicks(night: Night, interactions: DataFrame, members: DataFrame) -> None:
    """Replay the clicks that no earlier night took, in seq order, on the tables that the last one left."""
    decoded = decode.decode_interactions(interactions, keep_payload=True, venue_fields=True)
    new = saved(decoded.join(night.table("taken"), "seq", "left_anti"), "new-clicks")
    if new.isEmpty():
        return
    done = calendar.replay_calendar(night.table("slots"), new, night.table("venues"), night.table("weekly_rules"), members, changes=False)
    for name, rows in (("venues", done.venues), ("weekly_rules", done.weekly_rules), ("slots", done.slots.select(*SLOT_COLUMNS))):
        night.put(name, rows, "replayed")
    for name, rows in (("outcomes", done.outcomes), ("quarantine", decode.split_ingest(new)[1]), ("taken", new.select("seq"))):
        night.put(name, rows, "replayed", add=True)


def extend_rules(night: Night, as_of) -> None:
    """Add the open slots that rules lack up to a year ahead, beside the slots there are."""
    added = saved(recurrence.roll_rule_horizon(night.table("weekly_rules"), night.table("slots"), as_of), "rolled-slots")
    if not added.isEmpty():
        night.put("slots", added.select(*SLOT_COLUMNS), "rolled", add=True)


def refresh_grids(night: Night, as_of) -> DataFrame:
    """Rebuild the grids of weeks that differ from their snapshot, then save new snapshots of those; returns the grids."""
    current, files = grid.week_schedule(night.table("slots"), night.table("venues"), as_of), night.table("week_snapshot_files")
    changed = saved(grid.changed_weeks(current, parse_snapshot_files(files)), "changed-weeks")
    if changed.isEmpty():
        return night.spark.createDataFrame([], SCHEMA_OF["grids"])
    night.put("grids", grid.week_grid(grid.grid_cells(current)).join(changed, ["region_schema", "output_name"], "left_semi"), "refreshed")
    night.put("week_snapshot_files", replace_snapshots(files, current, changed, f"{night.work}/refreshed/csv"), "refreshed")
    return night.table("grids")


def nightly_calendar_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Apply new clicks, extend all rules to a year ahead and rebuild the week grids that changed; returns those grids.

    The first run under ``root`` starts from the tables of ``data_dir``, later
    ones from what the last run left; clicks and members always come from
    ``data_dir``. A run that finds nothing to do returns no rows and leaves no
    new version. ``read_night`` reads the tables.
    """
    night = Night(spark, data_dir, root or new_work_dir(spark, "nightly"))
    read = lambda name: spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    apply_new_clicks(night, read("interactions"), read("members"))
    extend_rules(night, as_of)
    grids = refresh_grids(night, as_of)
    night.publish()
    return grids


def read_night(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the last complete night left it: a calendar table, outcomes, quarantine, taken or grids."""
    if current_version(spark, root) is None:
        raise FileNotFoundError(f"no complete night under {root}")
    return Night(spark, "", root).table(name)
