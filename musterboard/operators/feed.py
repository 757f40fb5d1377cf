"""The feed of changes to the slot table: stored in blocks of clicks, and read back as the table at any click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard.operators.replay import Replay
from musterboard.session import saved
from musterboard.sources.tables import SLOT_COLUMNS
from musterboard.sources.versions import current_version, folders, publish_version, read_parts, version_parts

KEY = ["ao_channel_id", "event_date", "event_time"]
BLOCK = 100_000  # seqs in one folder
FEED = ("seq long, action_ts timestamp, command string, change string, region_schema string, ao_channel_id string, event_date date, event_time string, "
        "event_day_of_week string, event_type string, event_special string, event_recurring boolean, q_pax_id string, q_pax_name string")


def slot_change_feed(replay: Replay, slots: DataFrame) -> DataFrame:
    """One row for each slot row that a click inserted, updated or deleted."""
    clicks = replay.commands.select("seq", "action_ts", "command")
    return replay.slot_changes(slots).join(clicks, "seq").select("seq", "action_ts", "command", "change", *SLOT_COLUMNS)


def store_feed(feed: DataFrame, root: str, block: int = BLOCK) -> DataFrame:
    """Make ``feed`` the newest version under ``root`` and return it as stored.

    A click changes nothing before it. So blocks before the first difference
    from the version before stay as they are, and only later ones are written.
    """
    spark = feed.sparkSession
    feed, version, kept = saved(feed, "feed"), current_version(spark, root), []
    if version:
        old = version_parts(spark, root, version)
        before = read_parts(spark, old, FEED)
        first = before.exceptAll(feed).unionByName(feed.exceptAll(before)).agg(F.min("seq")).first()[0]
        if first is None:
            return before
        kept = [p for p in old if int(p.rsplit("=", 1)[1]) < first // block]
        feed = feed.where(F.col("seq") >= first // block * block)
    written = f"{root}/blocks/{len(folders(spark, f'{root}/blocks'))}"
    feed.withColumn("block", F.floor(F.col("seq") / block)).repartition("block").write.mode("overwrite").partitionBy("block").parquet(written)
    publish_version(spark, root, kept + folders(spark, written))
    return read_feed(spark, root)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored feed."""
    return read_parts(spark, version_parts(spark, root, current_version(spark, root)), FEED)


def slots_at(slots: DataFrame, feed: DataFrame, seq: int) -> DataFrame:
    """The slot table right after click ``seq``, from the table before all clicks and the feed."""
    last = feed.where(F.col("seq") <= seq).groupBy(*KEY).agg(F.max_by(F.struct("change", *[c for c in SLOT_COLUMNS if c not in KEY]), "seq").alias("r"))
    there = last.where("r.change != 'delete'").select(*[F.col(c) if c in KEY else F.col(f"r.{c}").alias(c) for c in SLOT_COLUMNS])
    return slots.distinct().join(last, KEY, "left_anti").select(*SLOT_COLUMNS).unionByName(there)
