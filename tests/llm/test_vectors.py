"""Embedding search against all pairs, on small made-up vectors."""

import math

import numpy as np
import pytest

from musterboard.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


@pytest.fixture
def rows():
    r = np.random.default_rng(3)
    centres = r.normal(size=(30, 16))
    near = [(i, (centres[i % 30] + r.normal(size=16) * 0.12).astype(np.float32).tolist()) for i in range(600)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] + [1.0] * 15), (1004, [float("nan")] + [1.0] * 15), (1005, [float("inf")] + [1.0] * 15),
           (1006, near[0][1]), (1007, near[0][1]), (1008, [1.0, 2.0]), (1009, [2.0, 4.0])]
    return near + odd


def usable(rows):
    return [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all()]


def test_near_vectors_equal_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", 16)  # so that full keys are cut into blocks
    good = [(i, v / np.linalg.norm(v)) for i, v in usable(rows) if v.any()]
    near = {i: {j for j, w in good if i != j and len(v) == len(w) and v @ w >= 0.95} for i, v in good}
    root = {}
    for i in sorted(near):
        todo = [i] if i not in root else []
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += near[j]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), miss=1e-9).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(near.get(i, ())), root.get(i, i), root.get(i, i) == i) for i, _ in rows}
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_products_equal_a_full_scan(spark, rows):
    good = [(i, np.floor(1024 * v).astype(int)) for i, v in usable(rows)]
    want = []
    for i, v in good:
        if i % 100 == 0 or i > 1006:
            best = sorted((-int(v @ w), j) for j, w in good if j != i and len(v) == len(w))[:10]
            want += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = vectors.top_products(df, df.where("vec_id % 100 = 0 or vec_id > 1006"), per_shard=64)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vectors.top_products(df.limit(0), df).count() == 0


def test_top_products_of_components_of_any_size(spark, rows):
    many = rows[:300] + [(2000, [2e5] * 16), (2001, [-3e9] + [1.0] * 15), (2002, [1e300] * 16), (2003, [-1e300] + [0.0] * 15), (2100, [1.7e308] * 16)]
    exact = [(i, [math.floor(1024 * x) if abs(x) < 1e290 else int(x) * 1024 for x in v]) for i, v in many]
    want = []
    for i, v in exact:
        if i % 100 == 0:
            score = [(min(max(sum(a * b for a, b in zip(v, w)), -1 << 63), (1 << 63) - 1), j) for j, w in exact if j != i]
            want += [(i, *x) for x in sorted((-s, j) for s, j in score)[:10]]
    df = spark.createDataFrame(many, "vec_id long, embedding array<double>")
    got = vectors.top_products(df, df.where("vec_id % 100 = 0"), per_shard=64)
    assert sorted((r.query_id, -r.score, r.vec_id) for r in got.collect()) == sorted(want)
