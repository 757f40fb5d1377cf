"""Learning from past slots: fill probability and leader suggestions.

Both are plain Spark jobs: features are aggregations over past slots joined
back by key, the model is Spark ML logistic regression, and suggestions are a
per-pattern top-k over pre-aggregated leader statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterboard.functions.times import norm_time
from musterboard.operators.common import as_date, distinct_slots
from musterboard.operators.lookups import member_names
from musterboard.session import saved

PRIOR_WEIGHT = 20.0


def _rate(df: DataFrame, keys: list[str], name: str, prior: float) -> DataFrame:
    """Smoothed fill rate per key: (filled + w * prior) / (n + w)."""
    return (df.groupBy(*keys).agg(F.sum("label").alias("_f"), F.count(F.lit(1)).alias("_n"))
            .select(*keys, ((F.col("_f") + F.lit(PRIOR_WEIGHT * prior)) / (F.col("_n") + F.lit(PRIOR_WEIGHT)))
                    .alias(name), F.log1p("_n").alias(f"{name}_support")))


def fit_fill_model(slots: DataFrame, venues: DataFrame, train_before):
    """Learn from slots dated before ``train_before`` which find a leader; returns a function that scores slots.

    Features: smoothed past fill rates of the venue, venue and weekday, venue
    and time, region, and of the venue over the last eight weeks of training;
    distinct past leaders of the venue; weekday; hour; recurring flag; whether
    the venue is registered. Scored slots contribute no leader or qualifier
    information.
    """
    train_before = as_date(train_before)

    def prepared(some: DataFrame) -> DataFrame:
        return (some.select("region_schema", "ao_channel_id", "event_date", "event_time", "event_recurring",
                            F.col("q_pax_id").isNotNull().cast("double").alias("label"), "q_pax_id")
                .withColumn("nt", norm_time("event_time"))
                .withColumn("wd", F.weekday("event_date"))
                .withColumn("hour", F.coalesce(F.substring("nt", 1, 2).cast("double"), F.lit(6.0))))

    train = saved(prepared(distinct_slots(slots).where(F.col("event_date") < F.lit(train_before))), "training-slots")
    prior = train.agg(F.avg("label")).first()[0] or 0.5
    recent = train.where(F.col("event_date") >= F.lit(train_before - dt.timedelta(days=56)))
    feats = [
        _rate(train, ["ao_channel_id"], "venue_rate", prior),
        _rate(train, ["ao_channel_id", "wd"], "venue_day_rate", prior),
        _rate(train, ["ao_channel_id", "nt"], "venue_time_rate", prior),
        _rate(train, ["region_schema"], "region_rate", prior),
        _rate(recent, ["ao_channel_id"], "recent_rate", prior),
        train.groupBy("ao_channel_id").agg(F.log1p(F.count_distinct("q_pax_id")).alias("venue_leaders")),
    ]
    known = venues.select("ao_channel_id", F.lit(1.0).alias("known_venue")).distinct()

    def featurize(df: DataFrame) -> DataFrame:
        out = df.drop("q_pax_id")
        for f in feats:
            keys = [c for c in f.columns if c in ("ao_channel_id", "wd", "nt", "region_schema")]
            out = out.join(f, keys, "left")
        out = out.join(known, "ao_channel_id", "left")
        defaults = {c: prior for c in ("venue_rate", "venue_day_rate", "venue_time_rate", "region_rate", "recent_rate")}
        out = out.fillna(defaults).fillna(0.0)
        days = [(F.col("wd") == i).cast("double").alias(f"wd_{i}") for i in range(7)]
        return out.select("*", *days, F.col("event_recurring").cast("double").alias("recurring"))

    columns = ["venue_rate", "venue_rate_support", "venue_day_rate", "venue_time_rate", "region_rate", "recent_rate",
               "recent_rate_support", "venue_leaders", "known_venue", "hour", "recurring"] + [f"wd_{i}" for i in range(7)]
    assembler = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembler.transform(featurize(train)))

    def score(some: DataFrame) -> DataFrame:
        pred = model.transform(assembler.transform(featurize(prepared(some).withColumn("label", F.lit(0.0)))))
        return pred.select("ao_channel_id", "event_date", "event_time", vector_to_array("probability")[1].cast("double").alias("p_filled"))

    return score


def slots_between(slots: DataFrame, first, last) -> DataFrame:
    return distinct_slots(slots).where(F.col("event_date").between(F.lit(as_date(first)), F.lit(as_date(last))))


def slot_fill_model(slots: DataFrame, venues: DataFrame, train_before, score_from, score_to) -> DataFrame:
    """Probability that each slot dated in [score_from, score_to] finds a leader."""
    return fit_fill_model(slots, venues, train_before)(slots_between(slots, score_from, score_to))


def leakage_check(score, slots: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Whether ``score`` gives ``slots`` other probabilities once their leaders and qualifiers are hidden.

    A model that predicts who finds a leader must not see the outcome; ``leaks``
    is true where it does.
    """
    hidden = {c: F.lit(None).cast("string") for c in ("q_pax_id", "q_pax_name", "event_special")}
    key = ["ao_channel_id", "event_date", "event_time"]
    blind = score(slots.withColumns(hidden).distinct()).withColumnRenamed("p_filled", "p_blind")
    return score(slots).join(blind, key).select(*key, "p_filled", "p_blind", (F.abs(F.col("p_filled") - F.col("p_blind")) > tolerance).alias("leaks"))


def suggest_leaders(slots: DataFrame, venues: DataFrame, members: DataFrame, as_of, days: int = 28,
                    k: int = 3) -> DataFrame:
    """Up to ``k`` likely leaders for each open slot at a known venue in the next ``days`` days.

    A member's score for a slot pattern (venue, weekday, time) counts their
    past slots there: 3 points per slot with the same weekday and time, 1 per
    other slot at the venue, plus 2 when they led there in the last 90 days.
    Candidates come from pre-aggregated leader rows, not slot pairs; members
    already leading at that date and time are left out before the ranking.
    """
    start = as_date(as_of)
    s = distinct_slots(slots).withColumn("nt", norm_time("event_time")).withColumn("wd", F.weekday("event_date"))
    past = s.where(F.col("q_pax_id").isNotNull() & (F.col("event_date") <= F.lit(start)))
    known = venues.select("ao_channel_id").distinct()
    open_slots = (s.where(F.col("q_pax_id").isNull() & (F.col("event_date") > F.lit(start))
                          & (F.col("event_date") <= F.lit(start + dt.timedelta(days=days))))
                  .join(known, "ao_channel_id", "left_semi"))
    patterns = open_slots.select("ao_channel_id", "wd", "nt").distinct()
    venue_stats = past.groupBy("ao_channel_id", "q_pax_id").agg(
        F.count(F.lit(1)).alias("n_venue"),
        F.max((F.col("event_date") > F.lit(start - dt.timedelta(days=90))).cast("int")).alias("recent"))
    pattern_stats = past.groupBy("ao_channel_id", "wd", "nt", "q_pax_id").agg(F.count(F.lit(1)).alias("n_pattern"))
    cand = (patterns.join(venue_stats, "ao_channel_id")
            .join(pattern_stats, ["ao_channel_id", "wd", "nt", "q_pax_id"], "left")
            .fillna(0, ["n_pattern"])
            .withColumn("score", (3 * F.col("n_pattern") + (F.col("n_venue") - F.col("n_pattern"))
                                  + 2 * F.col("recent")).cast("double")))
    busy = s.where(F.col("q_pax_id").isNotNull()).select("q_pax_id", "event_date", "nt").distinct()
    per_slot = (open_slots.select("ao_channel_id", "event_date", "event_time", "wd", "nt")
                .join(cand, ["ao_channel_id", "wd", "nt"])
                .join(busy, ["q_pax_id", "event_date", "nt"], "left_anti"))
    w2 = Window.partitionBy("ao_channel_id", "event_date", "event_time").orderBy(F.desc("score"), "q_pax_id")
    names = member_names(members).select(F.col("user_id").alias("q_pax_id"), "member_name")
    return (per_slot.withColumn("suggestion_rank", F.row_number().over(w2).cast("int"))
            .where(F.col("suggestion_rank") <= k)
            .join(names, "q_pax_id", "left")
            .select("ao_channel_id", "event_date", "event_time", "suggestion_rank", "q_pax_id", "member_name", "score"))
