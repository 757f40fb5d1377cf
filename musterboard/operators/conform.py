"""Validation of incoming rows against the stored table definitions.

Every input row comes out once, with ``reason`` NULL when valid. Checks run
in order and the first failing one names the reason. Key uniqueness is judged
with an aggregation per key (partial aggregation merges exact copies before
the shuffle), not with a window, so a key held by many copies stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from musterboard.functions.times import WEEKDAYS, canonical_weekday, is_hhmm, norm_time
from musterboard.operators.recurrence import DEFAULT_EVENT_TYPE

MAX_TEXT = 255


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def conform(df: DataFrame, columns: list[str], not_null: list[str], key: list[str],
            extra_checks: list[tuple[str, Column]] = ()) -> DataFrame:
    """Mark each row valid or with the first failing reason.

    Checks: 'null_column', 'too_long' (text over 255 characters), then the
    ``extra_checks`` in order, then 'duplicate_key': a key held only by
    identical rows keeps exactly one valid row, a key held by differing rows
    marks them all.
    """
    text_cols = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    reason = F.when(_any([F.col(c).isNull() for c in not_null]), F.lit("null_column")) \
        .when(_any([F.length(c) > MAX_TEXT for c in text_cols]), F.lit("too_long"))
    for name, bad in extra_checks:
        reason = reason.when(F.coalesce(bad, F.lit(True)), F.lit(name))
    checked = df.select(*columns).withColumn("reason", reason)
    failed = checked.where(F.col("reason").isNotNull())
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    row = F.struct(*columns)
    per_key = passing.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias("_lo"),
                                        F.max(row).alias("_hi"))
    uniform = per_key.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    copies = uniform.select(F.col("_lo").alias("_r"), F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
    copies = copies.select(*[F.col(f"_r.{c}").alias(c) for c in columns],
                           F.when(F.col("_i") > 1, F.lit("duplicate_key")).alias("reason"))
    clashing = per_key.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*key)
    clashed = passing.join(clashing, key, "left_semi").withColumn("reason", F.lit("duplicate_key"))
    return failed.unionByName(copies).unionByName(clashed)


def _weekday_exact(c: str) -> Column:
    return ~F.col(c).isin(*WEEKDAYS)


SLOT_COLUMNS = ["region_schema", "ao_channel_id", "event_date", "event_time", "event_day_of_week", "event_type",
                "event_special", "event_recurring", "q_pax_id", "q_pax_name"]


def conform_slots(slots: DataFrame) -> DataFrame:
    return conform(slots, SLOT_COLUMNS,
                   ["ao_channel_id", "event_date", "event_time", "event_day_of_week", "event_type",
                    "event_recurring"],
                   ["ao_channel_id", "event_date", "event_time"],
                   [("bad_time", ~is_hhmm("event_time")), ("bad_weekday", _weekday_exact("event_day_of_week"))])


def conform_venues(venues: DataFrame) -> DataFrame:
    cols = ["ao_channel_id", "region_schema", "ao_display_name", "ao_location_subtitle"]
    return conform(venues, cols, cols, ["ao_channel_id"])


def conform_weekly_rules(rules: DataFrame) -> DataFrame:
    cols = ["region_schema", "ao_channel_id", "event_day_of_week", "event_time", "event_type"]
    return conform(rules, cols, cols, ["ao_channel_id", "event_day_of_week", "event_time"],
                   [("bad_time", ~is_hhmm("event_time")), ("bad_weekday", _weekday_exact("event_day_of_week"))])


def conform_grid_links(links: DataFrame) -> DataFrame:
    cols = ["region_schema", "current_week_weinke", "next_week_weinke"]
    return conform(links, cols, ["region_schema"], ["region_schema"])


def conform_rule_requests(requests: DataFrame, venues: DataFrame) -> DataFrame:
    """Normalize weekday, time and type of each rule request and give the first failing reason.

    'repeat' marks a request equal in venue, weekday, time and start date to
    a lower-seq request that passed the earlier checks.
    """
    t = norm_time("event_time")
    r = requests.select("seq", "ao_channel_id", canonical_weekday("event_day_of_week").alias("weekday"),
                        F.when(is_hhmm(t), t).alias("event_time"),
                        F.coalesce("event_type", F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"), "start_date")
    known = venues.select("ao_channel_id", F.lit(True).alias("_known")).distinct()
    r = r.join(known, "ao_channel_id", "left")
    early = (F.when(F.col("weekday").isNull(), F.lit("bad_weekday"))
             .when(F.col("event_time").isNull(), F.lit("bad_time"))
             .when(F.col("_known").isNull(), F.lit("unknown_venue")))
    r = r.withColumn("_early", early)
    rk = ["ao_channel_id", "weekday", "event_time", "start_date"]
    first = r.where(F.col("_early").isNull()).groupBy(*rk).agg(F.min("seq").alias("_first"))
    r = r.join(first, rk, "left")
    reason = F.coalesce(F.col("_early"), F.when(F.col("seq") != F.col("_first"), F.lit("repeat")))
    return r.select("seq", "ao_channel_id", "weekday", "event_time", "event_type", "start_date",
                    reason.alias("reason"))
