"""Connected components of a graph whose links are rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.session import saved

# Links are shortened in Python workers, which then need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODES_AT_ONCE = 500_000  # nodes that one task remembers


def _shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link every node to the least node that the links of this task reach from it, itself included."""
    above: dict[str, str] = {}

    def least(node: str) -> str:
        top = node
        while (up := above.setdefault(top, top)) != top:
            top = up
        while node != top:
            above[node], node = top, above[node]
        return top

    def found() -> pd.DataFrame:
        nodes = list(above)
        return pd.DataFrame({"node": nodes, "component": [least(n) for n in nodes]}, dtype=object)

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((least(a), least(b)))
            above[high] = low
        if len(above) > NODES_AT_ONCE:
            yield found()
            above.clear()
    yield found()


def _to_least(links: DataFrame) -> DataFrame:
    """Join every node's neighbours to the least of them; each link is (a, b) with a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least, "a")
    return near.select("a", F.col("least").alias("b")).union(near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the least of all its neighbours and itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (a, b) with the least node that it can reach.

    Links may repeat, point either way or lead from a node to itself; those
    with a null end are ignored. No links give no rows.

    Rounds of two steps turn each component into a star around its least node;
    their number grows with the logarithm of a component's size. Each step
    takes minima before its shuffle and never gathers a node's neighbours, and
    each round is saved, so that the plan stays short.
    """
    now = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    loose = now.where("a = b")
    now, state = saved(now.where("a > b").distinct(), "links"), None
    while True:
        # A star forest has one link for each node that is not a centre, and no centre is linked to another.
        found = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if found == state or found["n"] == 0:
            break
        state = found
        now = saved(_to_least(_larger_to_least(now).distinct()).distinct(), "links")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select("b", "b")).union(loose.select("a", "a")).groupBy("node").agg(F.min("component").alias("component"))


def gathered_components(links: DataFrame) -> DataFrame:
    """The same as ``components`` for nodes that are strings, where most links of a component lie in one partition.

    Each task first shortens the links that it holds. That settles components
    that lie in one partition. Whatever is left takes rounds over all tasks.
    """
    short = links.where("a is not null and b is not null").select("a", "b").mapInPandas(_shorten, "node string, component string")
    found = saved(short.groupBy("node").agg(F.min("component").alias("component"), F.collect_set("component").alias("all")), "links")
    if found.where(F.size("all") > 1).isEmpty():
        return found.select("node", "component")
    return components(found.select(F.col("node").alias("a"), F.explode("all").alias("b")))
