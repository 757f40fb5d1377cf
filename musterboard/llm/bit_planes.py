"""Cluster vectors of 64 components around centroids, with integer arithmetic on bit planes.

Components count as integers. Bit k of all 64 components of a vector fits into
one 64-bit word, its k-th plane. The inner product of two vectors is then the
sum over all pairs of their planes: the number of bits that both have set,
times the weights of the two planes. So distances are exact, and a vector takes
a few words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.llm.vectors import scaled, usable
from musterboard.session import saved

SIZE = 64
NARROW = 28  # planes up to which every distance fits a 64-bit integer


def planes_needed(values: np.ndarray) -> int:
    """How many planes hold all of ``values``, the sign's included."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1).bit_length() + 1


def to_planes(values: np.ndarray, n: int) -> np.ndarray:
    """Rows of 64 integers as rows of ``n`` words; the last plane holds the signs."""
    bits = np.stack([(values >> k & 1).astype(np.uint8) for k in range(n)], 1)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(n: int) -> list[int]:
    return [*(1 << k for k in range(n - 1)), -(1 << n - 1)]


def _bits(planes: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little").reshape(*planes.shape, SIZE)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that ``to_planes`` packed, as Python's."""
    return sum(_bits(planes[:, k: k + 1])[:, 0].astype(object) * w for k, w in enumerate(weights(planes.shape[1])))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the vectors in ``left`` and ``right``, whose last axis holds the planes; other axes broadcast."""
    out = np.zeros(np.broadcast_shapes(left.shape[:-1], right.shape[:-1]), np.int64)
    for i, x in enumerate(weights(left.shape[-1])):
        for j, y in enumerate(weights(right.shape[-1])):
            out += np.bitwise_count(left[..., i] & right[..., j]) * np.int64(x * y)
    return out


class Centroids:
    """Centres of clusters, as rows of Python integers."""

    def __init__(self, rows: list[list[int]]):
        self.values = np.array(rows, object).reshape(len(rows), SIZE)
        n = planes_needed(self.values)
        self.planes = to_planes(self.values, n) if n <= NARROW else None
        self.squares = None if self.planes is None else products(self.planes, self.planes)

    def nearest(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centre, the smaller one of equals, and its squared distance, for each vector."""
        if self.planes is None or planes.shape[1] > NARROW:  # too far apart for 64 bits
            distance = np.stack([((from_planes(planes) - c) ** 2).sum(1) for c in self.values], 1)
        else:
            distance = self.squares - 2 * products(planes[:, None], self.planes) + products(planes, planes)[:, None]
        best = distance.argmin(1)
        return best, distance[np.arange(len(best)), best]


def _blocks(stream):
    """(vec_ids, planes) of the vectors of each batch with equally many planes."""
    for batch in stream:
        sizes = np.asarray(batch.column("n_planes"))
        for n in np.unique(sizes):
            part = batch.filter(pa.array(sizes == n))
            yield part.column("vec_id"), np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(-1, n)


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    names = ["vec_id", "n_planes", "planes"]

    def pack(stream):
        for batch in stream:
            v = scaled(np.asarray(batch.column("v").flatten(), np.float64).reshape(-1, SIZE), scale)
            wide = np.abs(v).max(1) >= 1 << NARROW - 1
            for part in (~wide, wide):
                if part.any():
                    planes = to_planes(v[part], n := planes_needed(v[part]))
                    yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(part)), pa.array([n] * len(planes), pa.int32()),
                                                      pa.array([p.tobytes() for p in planes], pa.binary())], names=names)

    v = F.col("embedding").cast("array<double>")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(usable(F.col("v")) & (F.size("v") == SIZE))
    return kept.mapInArrow(pack, "vec_id long, n_planes int, planes binary")


def _moved(packed: DataFrame, centres: Centroids) -> Centroids:
    """The centres of the vectors nearest to each of ``centres``; one without vectors stays.

    A task counts, for each centre, the vectors and how many of them have each
    bit of each component set; these counts give the sums of all components.
    """
    def count(stream):
        found = {}
        for _, planes in _blocks(stream):
            best, _ = centres.nearest(planes)
            for c in np.unique(best).tolist():
                bits, n = _bits(planes[best == c]).sum(0, dtype=np.int64), planes.shape[1]
                for k in range(n):
                    key = c, k, k == n - 1
                    found[key] = found.get(key, 0) + bits[k]
                found[c, -1, False] = found.get((c, -1, False), 0) + np.full(SIZE, (best == c).sum())
        rows = [[*key, n.tolist()] for key, n in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.int64())))],
                                         names=["cluster", "plane", "sign", "counts"])

    counted = packed.mapInArrow(count, "cluster int, plane int, sign boolean, counts array<long>")
    total = F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(SIZE)]).alias("counts")
    sums, members = [[0] * SIZE for _ in centres.values], [0] * len(centres.values)
    for cluster, plane, sign, counts in counted.groupBy("cluster", "plane", "sign").agg(total).collect():  # a row for each plane of each centre
        if plane < 0:
            members[cluster] = counts[0]
        else:
            weight = -(1 << plane) if sign else 1 << plane
            sums[cluster] = [s + weight * n for s, n in zip(sums[cluster], counts)]
    return Centroids([[s // n for s in row] if n else list(old) for row, n, old in zip(sums, members, centres.values)])


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """The cluster of each row of ``vectors`` (vec_id, embedding) after ``rounds`` rounds of moving ``k`` centres.

    Returns vec_id, cluster, distance (squared, to the centre), cluster_inertia
    and inertia (distances added up over the cluster and over all vectors) and
    centroid_sha256, the digest of the centre's components as text.

    Vectors take part if they have 64 components, all of them finite numbers;
    others have no row. A component x counts as floor(scale * x), whatever its
    size. The first centres are the vectors with the least digests of ``seed``
    and vec_id; with fewer vectors there are fewer centres. Repeated rows count
    as often as they occur. Distances and sums beyond a long are null. An empty
    table gives an empty result. Other columns are ignored.
    """
    packed = saved(_packed(vectors, scale), "vector-planes")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = packed.where("vec_id is not null").orderBy(digest, "vec_id", "planes").limit(k).collect()
    centres = Centroids([from_planes(np.frombuffer(r["planes"], "<u8")[None])[0].tolist() for r in first])
    for _ in range(rounds if first else 0):
        centres = _moved(packed, centres)

    def assign(stream):
        for ids, planes in _blocks(stream):
            best, distance = centres.nearest(planes)
            exact = [d if d < 1 << 63 else None for d in distance.tolist()]
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(exact, pa.int64())], names=["vec_id", "cluster", "distance"])

    assigned = saved(packed.where(F.lit(bool(first))).mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    total = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)"))).alias("sum")
    sums = dict(assigned.groupBy("cluster").agg(total).collect())  # one row for each centre
    everything = None if None in sums.values() else sum(sums.values())
    fits = lambda x: int(x) if x is not None and x < 1 << 63 else None
    about = [(c, fits(x), fits(everything), hashlib.sha256(",".join(map(str, centres.values[c])).encode()).hexdigest()) for c, x in sums.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
