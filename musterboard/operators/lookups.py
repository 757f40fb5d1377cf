"""Lookups: current member profiles, member names and venue names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.functions.names import resolved_name


def member_directory(members: DataFrame) -> DataFrame:
    """One current profile per member from the latest fetch (greatest fetched_at).

    A plain aggregation (``max_by`` with map-side partial aggregation), so a
    member fetched very often does not concentrate work in one task.
    """
    latest = F.max_by(F.struct("display_name", "real_name", "is_admin", "is_site_lead"), "fetched_at")
    agg = members.groupBy("user_id").agg(
        latest.alias("p"), F.count(F.lit(1)).alias("n_fetches"),
        F.max("fetched_at").alias("last_fetched_at"))
    return agg.select(
        "user_id",
        resolved_name("p.display_name", "p.real_name").alias("member_name"),
        F.col("p.is_admin").alias("is_admin"),
        F.col("p.is_site_lead").alias("is_site_lead"),
        (F.coalesce(F.col("p.is_admin"), F.lit(False)) | F.coalesce(F.col("p.is_site_lead"), F.lit(False)))
        .alias("can_manage"),
        "n_fetches", "last_fetched_at")


def member_names(members: DataFrame) -> DataFrame:
    """user_id -> member_name, can_manage, from the latest profile."""
    return member_directory(members).select("user_id", "member_name", "can_manage")


def resolve_member_names(slots: DataFrame, members: DataFrame) -> DataFrame:
    """Each distinct leader id in slots with its resolved name and whether any profile exists."""
    ids = slots.where(F.col("q_pax_id").isNotNull()).select("q_pax_id").distinct()
    names = member_names(members).select(F.col("user_id").alias("q_pax_id"), "member_name",
                                         F.lit(True).alias("known"))
    return (ids.join(names, "q_pax_id", "left")
            .select("q_pax_id", "member_name", F.coalesce("known", F.lit(False)).alias("known")))


def venue_name_index(venues: DataFrame) -> DataFrame:
    """(region_schema, exact display name) -> smallest venue id and number of venues with that name."""
    return (venues.groupBy("region_schema", F.col("ao_display_name").alias("venue_name"))
            .agg(F.min("ao_channel_id").alias("ao_channel_id"),
                 F.count(F.lit(1)).alias("match_count")))


def resolve_venue_names(names: DataFrame, venues: DataFrame) -> DataFrame:
    """Map (region_schema, venue_name) pairs to the smallest matching venue id, exact comparison."""
    pairs = names.select("region_schema", "venue_name").where(F.col("venue_name").isNotNull()).distinct()
    return (pairs.join(venue_name_index(venues), ["region_schema", "venue_name"], "left")
            .select("region_schema", "venue_name", "ao_channel_id",
                    F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count")))


def attach_venue_ids(commands: DataFrame, venues: DataFrame, name_col: str = "venue_name",
                     out_col: str = "resolved_venue_id") -> DataFrame:
    """Add the resolved venue id of each command's venue name within its region."""
    index = venue_name_index(venues).select(
        "region_schema", F.col("venue_name").alias(name_col), F.col("ao_channel_id").alias(out_col))
    return commands.join(index, ["region_schema", name_col], "left")


def duplicate_venue_names(venues: DataFrame) -> DataFrame:
    """Venue names (trimmed, lower-cased) held by at least two venues of a region."""
    key = F.lower(F.regexp_replace("ao_display_name", r"(?U)^\s+|\s+$", ""))
    return (venues.withColumn("name_key", key)
            .groupBy("region_schema", "name_key")
            .agg(F.count(F.lit(1)).alias("n_venues"),
                 F.array_sort(F.collect_list("ao_channel_id")).alias("venue_ids"),
                 F.count_distinct("ao_display_name").alias("n_exact"))
            .where(F.col("n_venues") >= 2)
            .select("region_schema", "name_key", "n_venues", "venue_ids",
                    (F.col("n_exact") < F.col("n_venues")).alias("exact_clash")))


def list_venues(venues: DataFrame) -> DataFrame:
    """Venue pick list: 1-based position by display name (code point order), then id, per region."""
    from pyspark.sql import Window
    w = Window.partitionBy("region_schema").orderBy("ao_display_name", "ao_channel_id")
    return venues.select("ao_channel_id", "region_schema", "ao_display_name", "ao_location_subtitle",
                         F.row_number().over(w).alias("sort_position"))
