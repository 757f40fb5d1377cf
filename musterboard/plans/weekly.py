"""Weekly grid batch and week snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterboard import DEFAULT_AS_OF
from musterboard.operators import grid
from musterboard.session import new_work_dir, work_root
from musterboard.sources.snapshots import parse_snapshot_files, read_snapshot_folder, replace_snapshots, write_snapshot_files
from musterboard.sources.tables import SCHEMAS, Tables
from musterboard.sources.versions import current_version, read_current, write_version


def read_week_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every saved week snapshot file."""
    return parse_snapshot_files(Tables(spark, data_dir).week_snapshot_files)


def write_week_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Save each region's current and next week as CSV files; returns the rows parsed back from them."""
    t = Tables(spark, data_dir)
    rows = grid.week_schedule(t.slots, t.venues, as_of)
    weeks = rows.select("region_schema", "output_name").distinct()
    out_dir = out_dir or new_work_dir(spark, "week_snapshots")
    write_snapshot_files(rows, weeks, out_dir)
    back = parse_snapshot_files(read_snapshot_folder(spark, out_dir), normalize_time=False)
    return back.drop("saved_at")


def snapshot_diff(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Added, removed and changed slots of the current and next week against the saved snapshots."""
    t = Tables(spark, data_dir)
    current = grid.week_schedule(t.slots, t.venues, as_of)
    return grid.snapshot_diff(current, parse_snapshot_files(t.week_snapshot_files))


def weekly_grid_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        snapshot_root: str | None = None) -> DataFrame:
    """Rebuild the grid of every week that changed since its saved snapshot, then save new snapshots.

    Saved snapshots live as versions of a week_snapshot_files table under
    ``snapshot_root`` (seeded from the data folder's table on the first run).
    Steps: compare each week with its snapshot by slot key; write the grids of
    changed weeks (returned, for rendering); write a CSV file per changed week;
    then publish a new snapshot table version in which only changed weeks
    have new files. A second run right after returns no rows.
    """
    t = Tables(spark, data_dir)
    snapshot_root = snapshot_root or new_work_dir(spark, "weekly_grid")
    files_root = f"{snapshot_root}/week_snapshot_files"
    if current_version(spark, files_root) is None:
        prior_files = t.week_snapshot_files
    else:
        prior_files = read_current(spark, files_root, SCHEMAS["week_snapshot_files"])
    current = grid.week_schedule(t.slots, t.venues, as_of)
    work_root(spark)
    changed = grid.changed_weeks(current, parse_snapshot_files(prior_files)).checkpoint()  # three steps read it
    grids = grid.week_grid(grid.grid_cells(current)).join(changed, ["region_schema", "output_name"], "left_semi")
    grid_version = write_version(grids, f"{snapshot_root}/grids")
    write_version(replace_snapshots(prior_files, current, changed, f"{snapshot_root}/csv/{grid_version}"), files_root)
    return spark.read.parquet(f"{snapshot_root}/grids/{grid_version}").select(
        "region_schema", "output_name", "week_start", "ao_channel_id", "row_label", *grid.DAY_COLUMNS)
