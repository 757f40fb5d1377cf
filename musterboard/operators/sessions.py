"""Visits: runs of one member's clicks without a long break.

Clicks are first joined into visits within pieces of an hour, so a desk account
with a large share of all clicks is spread over as many groups as it has hours.
Only the first and the last visit of a piece can go on in another one; these
few are then joined in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30
_PIECE = 3_600_000_000  # microseconds


def _joined(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join ``parts`` (start, end, clicks, claims, first_claim) of equal ``keys`` that follow each other within ``gap``; count them in ``place``."""
    inside = Window.partitionBy(*keys).orderBy("start", "end")
    latest = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    numbered = parts.withColumn("begins", F.when(F.col("start") - latest <= gap, 0).otherwise(1)).withColumn("place", F.sum("begins").over(inside))
    return numbered.groupBy(*keys, "place").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("clicks").alias("clicks"),
                                                F.sum("claims").alias("claims"), F.min("first_claim").alias("first_claim"))


def signup_sessions(decoded: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit of a member to a region, with its clicks and claims and the time up to the first claim.

    ``decoded`` has one row per click. A click belongs to the visit if it comes
    ``gap_minutes`` or less after the one before.
    """
    gap, who = gap_minutes * 60_000_000, ["actor_id", "region_schema"]
    at, claim = F.unix_micros("action_ts"), F.col("reason").isNull() & (F.col("command") == "claim")
    clicks = decoded.select(F.coalesce("actor_id", "user_id").alias("actor_id"), "region_schema", F.floor(at / _PIECE).alias("piece"), at.alias("start"), at.alias("end"),
                            F.lit(1).cast("long").alias("clicks"), F.coalesce(claim.cast("long"), F.lit(0)).alias("claims"), F.when(claim, at).alias("first_claim"))
    local = _joined(clicks, [*who, "piece"], gap)
    ends = local.groupBy(*who, "piece").agg(F.max("place").alias("n"))
    local = local.join(ends, [*who, "piece"])
    inner = (F.col("place") > 1) & (F.col("place") < F.col("n"))
    columns = [*who, "start", "end", "clicks", "claims", "first_claim"]
    visits = local.where(inner).select(columns).unionByName(_joined(local.where(~inner).select(columns), who, gap).select(columns))
    time = lambda c: F.timestamp_micros(F.col(c))
    return visits.select(*who, time("start").alias("session_start"), time("end").alias("session_end"), F.col("clicks").alias("n_clicks"), F.col("claims").alias("n_claims"),
                         ((F.col("first_claim") - F.col("start")) / 1e6).alias("seconds_to_claim"))
