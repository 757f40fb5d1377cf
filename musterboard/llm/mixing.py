"""Mix sources to target weights along a training curriculum.

Each source has a weight for each phase of training. The mean weights set how
many words every source gives in total; the phases set when it gives them. The
integral of a source's weights is its cumulative demand for words, so inverting
it at a document's place in its source gives the document's training position.
Everything is DataFrame expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterboard.llm.common import spread

MAX_REPEATS = 3
ROWS_PER_BUCKET = 50_000


def ranked_weights(sources: DataFrame, weights=(5.0, 2.0, 1.0), ramps=((0.5, 1.0, 1.5), (1.0, 1.0, 1.0), (1.5, 1.0, 0.5))) -> DataFrame:
    """(source, phases): repeating ``weights`` over the sources in code-point order, null last.

    ``ramps`` shape each weight over equal phases of training. Each has mean 1,
    so the totals follow ``weights`` alone.
    """
    table = F.array(*[F.array(*[F.lit(float(w * r)) for r in ramp]) for w, ramp in zip(weights, ramps)])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.get(table, place % len(weights)).alias("phases"))


def _targets(sizes: DataFrame, schedule: DataFrame, repeats: int) -> DataFrame:
    """(source, source_size, target, phases), one row per source.

    Every source gets ``level * weight`` words, at most ``repeats`` times its
    size, with the level at which all targets sum to the corpus. Sources reach
    their limit in order of size / weight, so running sums over that order give
    the level directly instead of by repeated resharing.
    """
    t = sizes.alias("a").join(schedule.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select(
        "a.source", "source_size", "phases",
        F.coalesce(F.aggregate("phases", F.lit(0.0), lambda a, x: a + x) / F.size("phases"), F.lit(0.0)).alias("w"))
    limit = F.col("source_size") * float(repeats)
    order = Window.orderBy(F.when(F.col("w") > 0, limit / F.col("w")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    capped_before = F.coalesce(F.sum(F.when(F.col("w") > 0, limit)).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped_before) / F.sum("w").over(after)
    fits = (F.col("w") > 0) & (F.col("level") * F.col("w") <= limit)
    return (t.withColumn("level", F.when(F.col("w") > 0, level))
            .withColumn("final", F.min(F.when(fits, F.struct(limit / F.col("w"), "level"))).over(everything)["level"])
            .select("source", "source_size", "phases",
                    F.when(F.col("w") <= 0, 0.0).otherwise(
                        F.least(limit, F.coalesce(F.col("final") * F.col("w"), limit))).alias("target")))


def _position(share: Column, phases: Column) -> Column:
    """The time in [0, 1] by which a source has given ``share`` of its words."""
    total = F.aggregate(phases, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(F.lit(0.0).alias("given"), F.lit(0.0).alias("time"))

    def step(a, x):
        part = F.when(x > 0, F.least(F.greatest(share * total - a["given"], F.lit(0.0)) / x, F.lit(1.0))).otherwise(
            F.when(share * total > a["given"], 1.0).otherwise(0.0))
        return F.struct((a["given"] + x).alias("given"), (a["time"] + part).alias("time"))

    return F.aggregate(phases, start, step, lambda a: a["time"] / F.size(phases))


def mix_sources(docs: DataFrame, schedule: DataFrame | None = None, repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Plan the mix of ``docs`` (doc_id, source, size) under ``schedule`` (source, phases).

    Returns one row per input row: the input columns doc_id, source and size,
    source_size, target, taken (words used, repeats counted) and positions, one
    training position in [0, 1] for each time the document is used.

    A document is used whole or not at all, up to ``repeats`` times; a source
    misses its target by half a document at most. A source without a weight
    gives nothing. A null source is a source of its own; null sizes count as 0.
    Documents without words are used as often as their neighbours and cost
    nothing. Repeated rows are separate documents. An empty table gives an
    empty plan. Other columns of ``docs`` are ignored.

    Order within a source is a hash of the id, in buckets whose sums are added
    up first, so that a source of any size is spread over many tasks.
    """
    rows = docs.select("doc_id", "source", F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long").alias("size"))
    buckets = spread(rows.count(), ROWS_PER_BUCKET, least=256)
    rows = rows.withColumn("h", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod("h", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = _targets(sizes, schedule if schedule is not None else ranked_weights(sizes), repeats)
    sums = sums.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
    starts = sums.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("s"), F.col("bucket").alias("b"), "before", "source_size", "target", "phases")
    inside = Window.partitionBy("source", "bucket").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(
        F.when(F.col("target").isNotNull() & F.col("phases").isNotNull(), 1).otherwise(0)).cast("int")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    times = F.col("passes") + F.when((F.col("passes") < repeats) & (middle < rest), 1).otherwise(0)
    share = lambda i: (i * F.col("source_size") + middle) / F.greatest(F.col("target"), F.lit(1.0))
    return (placed.withColumn("passes", passes).withColumn("times", times)
            .select("doc_id", "source", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"),
                    F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(0), F.col("times") - 1),
                                                           lambda i: _position(F.least(share(i), F.lit(1.0)), F.col("phases"))))
                    .otherwise(F.array().cast("array<double>")).alias("positions")))


def in_training_order(plan: DataFrame) -> DataFrame:
    """Rows range-sorted by first position; unused documents come last."""
    first = F.get("positions", 0)
    return plan.orderBy(first.asc_nulls_last(), "doc_id")
