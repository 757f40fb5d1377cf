"""The component-partitioned replay equals a plain sequential model over the whole log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from musterboard.operators import components as graph
from musterboard.operators.decode import DECODED_COLUMNS
from musterboard.sources.tables import SLOT_COLUMNS


def _norm(t):
    t = t.replace(":", "")
    return t.rjust(4, "0") if len(t) < 4 else t


def sequential_model(slots, commands):
    """Apply commands one at a time over the whole table (no partitioning)."""
    table = [dict(r) for r in slots]
    outcomes = {}

    def at(v, d, t):
        return [r for r in table if r["ao_channel_id"] == v and r["event_date"] == d and _norm(r["event_time"]) == t]

    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["vid"] is None:
            outcomes[c["seq"]] = "no_match"
            continue
        held = at(c["vid"], c["event_date"], c["event_time"])
        if c["command"] == "edit" and c["new_q_pax_id"] is None:
            outcomes[c["seq"]] = "invalid"
        elif not held:
            outcomes[c["seq"]] = "no_match"
        elif c["command"] == "claim":
            for r in held:
                r["q_pax_id"], r["q_pax_name"] = c["actor_id"], c["actor_name"]
            outcomes[c["seq"]] = "applied"
        elif c["command"] == "clear":
            for r in held:
                r["q_pax_id"], r["q_pax_name"] = None, None
            outcomes[c["seq"]] = "applied"
        else:
            same = (c["new_date"], c["new_time"]) == (c["event_date"], c["event_time"])
            if not same and at(c["vid"], c["new_date"], c["new_time"]):
                outcomes[c["seq"]] = "duplicate_key"
                continue
            for r in held:
                r.update(event_date=c["new_date"], event_time=c["new_time"],
                         event_day_of_week=c["new_date"].strftime("%A"), q_pax_id=c["new_q_pax_id"],
                         q_pax_name=c["new_name"], event_special=c["new_special"])
            outcomes[c["seq"]] = "applied"
    return table, outcomes


def _key(r):
    return tuple(str(r[c]) for c in SLOT_COLUMNS)


def _slot(v, d, t, leader=None, name=None):
    return (("north", v, d, t, d.strftime("%A"), "Beatdown", None, True, leader, name))


def test_long_chain_of_moves_needs_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "saved", lambda df, purpose, keep=graph.saved: rounds.append(purpose) or keep(df, purpose))
    links = spark.range(1000).select(F.format_string("%04d", "id").alias("a"), F.format_string("%04d", F.col("id") + 1).alias("b"))
    found = graph.components(links)
    assert found.count() == 1001 and found.where("component != '0000'").count() == 0
    assert len(rounds) < 16


def test_links_that_lie_together_take_no_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "saved", lambda df, purpose, keep=graph.saved: rounds.append(purpose) or keep(df, purpose))
    # Two chains of a hundred nodes, each in one partition, and a node linked to itself.
    chains = spark.range(200).where("id % 100 > 0").selectExpr("id div 100 as chain", "format_string('%04d', id) as a", "format_string('%04d', id - 1) as b")
    links = chains.union(spark.sql("select 2L, 'x', 'x'")).repartition(3, "chain")
    want = {f"{i:04d}": "0100" if i >= 100 else "0000" for i in range(200)} | {"x": "x"}
    assert {r.node: r.component for r in graph.gathered_components(links).collect()} == want
    assert len(rounds) == 1
    # A task that may remember few nodes leaves the rest to the rounds.
    monkeypatch.setattr(graph, "NODES_AT_ONCE", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert {r.node: r.component for r in graph.gathered_components(links).collect()} == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rounds) > 2
