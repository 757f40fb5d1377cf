"""Jobs over slots, venues, rules and members: boards, digests, schedules and rule upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard import DEFAULT_AS_OF
from musterboard.operators import boards, grid, lookups, recurrence
from musterboard.sources.tables import Tables


def upcoming_slots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Each member's next five led slots after as_of, with the venue name."""
    t = Tables(spark, data_dir)
    return boards.upcoming_slots(t.slots, t.venues, as_of, k)


def member_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One digest text per member with upcoming led slots, as on the member's home view."""
    return boards.member_digest(upcoming_slots(spark, data_dir, as_of))


def home_tab_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Home view data of every member: name, management right and upcoming digest."""
    t = Tables(spark, data_dir)
    return boards.home_tab(t.members, member_digest(spark, data_dir, as_of))


def signup_board(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ten-week sign-up board of every venue."""
    return boards.signup_board(Tables(spark, data_dir).slots, as_of)


def edit_board(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve-week edit board of every known venue."""
    t = Tables(spark, data_dir)
    return boards.edit_board(t.slots, t.venues, as_of)


def taken_slot_details(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Edit-form details of every taken slot on the edit board."""
    t = Tables(spark, data_dir)
    return boards.taken_slot_details(t.slots, t.venues, as_of)


def open_slot_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Open slots in the coming week at known venues."""
    t = Tables(spark, data_dir)
    return boards.open_slot_alerts(t.slots, t.venues, as_of, days)


def list_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue pick list per region, sorted by display name."""
    return lookups.list_venues(Tables(spark, data_dir).venues)


def duplicate_venue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue names shared by several venues of a region."""
    return lookups.duplicate_venue_names(Tables(spark, data_dir).venues)


def published_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's two published grid links."""
    t = Tables(spark, data_dir)
    return boards.published_grids(t.grid_links, t.venues)


def member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per member."""
    return lookups.member_directory(Tables(spark, data_dir).members)


def resolve_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved name of every slot leader id."""
    t = Tables(spark, data_dir)
    return lookups.resolve_member_names(t.slots, t.members)


def week_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and next week of every slot date, taken as as_of."""
    dates = Tables(spark, data_dir).slots.select(F.col("event_date").alias("as_of")).distinct()
    return recurrence.week_windows(dates)


def week_schedule(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Slots of the current and next week with venue fields, for every region."""
    t = Tables(spark, data_dir)
    return grid.week_schedule(t.slots, t.venues, as_of)


def grid_cells(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The week grid in long form."""
    return grid.grid_cells(week_schedule(spark, data_dir, as_of))


def week_grid(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The venue-by-weekday grid of the current and next week."""
    return grid.week_grid(grid_cells(spark, data_dir, as_of))


def expand_rules(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open slots generated by every rule request up to a year past as_of."""
    return recurrence.expand_rules(Tables(spark, data_dir).rule_requests, as_of)


def rule_coverage_gaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Dates in the next four weeks where a stored rule has no slot."""
    t = Tables(spark, data_dir)
    return recurrence.rule_coverage_gaps(t.weekly_rules, t.slots, as_of, days)


def unruled_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring slots no stored rule produces."""
    t = Tables(spark, data_dir)
    return recurrence.unruled_slots(t.slots, t.weekly_rules)
