"""Clustering against plain arithmetic with Python's integers, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from musterboard.llm import bit_planes

SCHEMA = "vec_id long, embedding array<double>, cluster string, planes int"


def clusters(rows, k, rounds=5):
    kept = [(i, [math.floor(256 * x) if abs(x) < 1e300 else int(x) * 256 for x in v]) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = nearest()
        for n in range(len(centres)):
            if own := [v for (_, v), (_, m) in zip(kept, found) if m == n]:
                centres[n] = [sum(x) // len(own) for x in zip(*own)]
    found, fits = nearest(), lambda x: x if x < 1 << 63 else None
    inertia = [sum(d for d, m in found if m == n) for n in range(len(centres))]
    return sorted((i, n, fits(d), fits(inertia[n]), fits(sum(inertia)), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for (i, _), (d, n) in zip(kept, found))


@pytest.fixture
def rows():
    r = np.random.default_rng(8)
    centres = r.normal(size=(12, 64))
    near = [(i, (centres[i % 12] + r.normal(size=64) * 0.3).tolist()) for i in range(400)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64), (905, [math.inf] * 64), (906, [0.0] * 64), (907, near[0][1]), (5, near[5][1])]
    return near + odd


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def test_clusters_equal_plain_arithmetic(spark, rows):
    got = bit_planes.cluster_vectors(frame(spark, rows), k=15)
    assert sorted(map(tuple, got.collect())) == clusters(rows, 15)


def test_few_and_no_vectors(spark, rows):
    assert sorted(map(tuple, bit_planes.cluster_vectors(frame(spark, rows[:7])).collect())) == clusters(rows[:7], 40)
    assert bit_planes.cluster_vectors(frame(spark, rows).where("vec_id > 899 and vec_id < 906")).count() == 0


def test_components_of_any_size_take_part(spark, rows):
    large = rows[:40] + [(2000, [1e5] * 64), (2001, [-3e9] + [0.5] * 63), (2002, [1e12] * 64), (2003, [1e12] * 63 + [0.0])]
    got = sorted(bit_planes.cluster_vectors(frame(spark, large), k=6, rounds=2).collect(), key=lambda r: r.vec_id)
    assert [tuple(r) for r in got] == clusters(large, 6, 2)


def test_planes_give_back_values_and_products():
    r = np.random.default_rng(1)
    x, y = r.integers(-5000, 5000, (50, 64)), r.integers(-90, 90, (30, 64))
    a, b = (bit_planes.to_planes(v, bit_planes.planes_needed(v)) for v in (x, y))
    assert (bit_planes.from_planes(a) == x).all() and (bit_planes.products(a[:, None], b) == x @ y.T).all()
