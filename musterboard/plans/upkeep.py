"""Table upkeep jobs: rules, grid links, validation, slot versions and slot reports."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard import DEFAULT_AS_OF
from musterboard.operators import changes, conform, recurrence, reports
from musterboard.operators.pseudonyms import Pseudonyms, hide_members
from musterboard.session import new_work_dir
from musterboard.sources.tables import SCHEMAS, SLOT_COLUMNS, Tables, table_path
from musterboard.sources.versions import append_version, publish_version, read_current, write_version


def add_rule_requests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Store new weekly rules and insert their open slots; returns the added slots.

    Writes the weekly_rules table with the added rules, the slot table with the
    added slots appended, and one rule outcome and one slots outcome per request.
    """
    t = Tables(spark, data_dir)
    root = out_root or new_work_dir(spark, "rules")
    outcomes, added_rules, added_slots = changes.add_rule_outcomes(t.rule_requests, t.weekly_rules, t.slots,
                                                                   t.venues, as_of)
    write_version(outcomes, f"{root}/outcomes")
    write_version(added_slots, f"{root}/added_slots")
    added = read_current(spark, f"{root}/added_slots")
    append_version(added_rules, f"{root}/weekly_rules", to=[table_path(data_dir, "weekly_rules")])
    append_version(added.select(*SLOT_COLUMNS), f"{root}/slots", to=[table_path(data_dir, "slots")])
    return added


def roll_rule_horizon(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Add open slots so every stored rule reaches a year past as_of; returns the added slots."""
    t = Tables(spark, data_dir)
    root = out_root or new_work_dir(spark, "horizon")
    version = write_version(recurrence.roll_rule_horizon(t.weekly_rules, t.slots, as_of), f"{root}/added_slots")
    publish_version(spark, f"{root}/slots", [table_path(data_dir, "slots"), f"{root}/added_slots/{version}"])
    return read_current(spark, f"{root}/added_slots", SCHEMAS["slots"])


def derive_direct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct image link of every uploaded grid, or 'bad_permalink'."""
    return changes.derive_direct_links(Tables(spark, data_dir).grid_uploads)


def register_grid_links(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Upsert each region's latest grid images into grid_links; writes and returns the new table."""
    t = Tables(spark, data_dir)
    root = out_root or new_work_dir(spark, "grid_links")
    new = changes.register_grid_links(t.grid_links, changes.derive_direct_links(t.grid_uploads))
    write_version(new, f"{root}/grid_links")
    return read_current(spark, f"{root}/grid_links", SCHEMAS["grid_links"])


def _conformed(spark: SparkSession, checked: DataFrame, name: str, out_root: str | None) -> DataFrame:
    root = out_root or new_work_dir(spark, f"conform_{name}")
    write_version(checked, f"{root}/checked")
    stored = read_current(spark, f"{root}/checked")
    write_version(stored.where(F.col("reason").isNull()).drop("reason"), f"{root}/{name}")
    write_version(stored.where(F.col("reason").isNotNull()), f"{root}/{name}_rejected")
    return stored


def conform_slots(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate slot rows; writes valid and rejected rows; returns every row with its reason."""
    return _conformed(spark, conform.conform_slots(Tables(spark, data_dir).slots), "slots", out_root)


def conform_venues(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate venue rows; writes valid and rejected rows; returns every row with its reason."""
    return _conformed(spark, conform.conform_venues(Tables(spark, data_dir).venues), "venues", out_root)


def conform_weekly_rules(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate weekly rule rows; writes valid and rejected rows; returns every row with its reason."""
    return _conformed(spark, conform.conform_weekly_rules(Tables(spark, data_dir).weekly_rules), "weekly_rules",
                      out_root)


def conform_grid_links(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate grid link rows; writes valid and rejected rows; returns every row with its reason."""
    return _conformed(spark, conform.conform_grid_links(Tables(spark, data_dir).grid_links), "grid_links", out_root)


def conform_rule_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rule requests with the first failing check."""
    t = Tables(spark, data_dir)
    return conform.conform_rule_requests(t.rule_requests, t.venues)


def write_slots_version(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Persist the slot table as a new version beside the old one; returns the new version read back."""
    root = table_root or new_work_dir(spark, "slot_versions")
    write_version(Tables(spark, data_dir).slots.distinct(), root)
    return read_current(spark, root, SCHEMAS["slots"]).select(*SLOT_COLUMNS)


def pseudonymous_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, key: bytes | None = None) -> DataFrame:
    """Copy clicks, slots, members and rule requests without members' ids and names; returns the clicks.

    ``out_dir`` becomes a data folder that the other jobs can read. Exports made
    with the same ``key`` have the same pseudonyms. Without one, a random key is
    used and forgotten. The key is written nowhere.
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "export")
    names = ("interactions", "slots", "members", "rule_requests")
    for name, table in hide_members({n: getattr(t, n) for n in names}, Pseudonyms(key or secrets.token_bytes(32))).items():
        table.write.parquet(table_path(out_dir, name))
    return Tables(spark, out_dir).interactions


def leader_name_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Slots whose stored leader name is stale; writes the slot table with refreshed names."""
    t = Tables(spark, data_dir)
    root = out_root or new_work_dir(spark, "names")
    write_version(reports.refresh_leader_names(t.slots, t.members), f"{root}/slots")
    return reports.leader_name_refresh(t.slots, t.members)


def stale_weekday_repair(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Slots whose stored weekday disagrees with the date; writes the slot table with corrected weekdays."""
    t = Tables(spark, data_dir)
    root = out_root or new_work_dir(spark, "weekdays")
    write_version(reports.repair_weekdays(t.slots), f"{root}/slots")
    return reports.stale_weekday_repair(t.slots)


def region_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots, open slots and leaders per region and week."""
    return reports.region_week_summary(Tables(spark, data_dir).slots)


def venue_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fill rate per venue."""
    return reports.venue_fill_rates(Tables(spark, data_dir).slots)


def leader_leaderboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members ranked by slots led in the past year per region."""
    t = Tables(spark, data_dir)
    return reports.leader_leaderboard(t.slots, t.members, as_of)


def leader_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many members of each first-lead cohort lead again in later months, per region."""
    return reports.leader_retention(Tables(spark, data_dir).slots, as_of)


def first_time_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's first led slot and first-lead marks."""
    return reports.first_time_leaders(Tables(spark, data_dir).slots)


def orphan_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots at venue ids missing from the registry, per venue id."""
    t = Tables(spark, data_dir)
    return reports.orphan_slots(t.slots, t.venues)


def double_booked_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaders holding two venues at the same date and time."""
    return reports.double_booked_leaders(Tables(spark, data_dir).slots)


def slot_fill_model(spark: SparkSession, data_dir: str, train_before="2025-12-01", score_from="2025-12-01",
                    score_to=DEFAULT_AS_OF) -> DataFrame:
    """Fill probability of recent slots from a model trained on older ones."""
    from musterboard.operators import learning
    t = Tables(spark, data_dir)
    return learning.slot_fill_model(t.slots, t.venues, train_before, score_from, score_to)


def slot_fill_leakage_check(spark: SparkSession, data_dir: str, train_before="2025-12-01", score_from="2025-12-01",
                            score_to=DEFAULT_AS_OF) -> DataFrame:
    """Fill probabilities of recent slots as they are and with the outcome hidden, which must not differ."""
    from musterboard.operators import learning
    t = Tables(spark, data_dir)
    score = learning.fit_fill_model(t.slots, t.venues, train_before)
    return learning.leakage_check(score, learning.slots_between(t.slots, score_from, score_to))


def suggest_leaders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Likely leaders for each open slot of the next four weeks."""
    from musterboard.operators import learning
    t = Tables(spark, data_dir)
    return learning.suggest_leaders(t.slots, t.venues, t.members, as_of)
