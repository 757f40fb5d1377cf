"""Near-duplicate and top-k search over a table of embeddings.

Near duplicates: random hyperplanes give each vector a bit key in every one of
several tables; vectors that share a key in any table are compared exactly.
Top-k: vectors stand in blocks with the least and greatest value of every
dimension. A query visits the blocks by the best score that they could hold and
stops when that falls below its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterboard.llm.common import spread
from musterboard.operators.components import components
from musterboard.session import saved

ROWS_PER_KEY, ROWS_PER_BLOCK = 256, 2048
_LARGEST = 1 << 27  # scaled components beyond this could overflow a 64-bit score


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.ChunkedArray, rows: int, dtype=np.float64) -> np.ndarray:
    return np.concatenate([np.asarray(c.flatten(), dtype) for c in column.chunks]).reshape(rows, -1)


def _tables(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits of a key, and tables so that a pair at ``cosine`` shares none of the keys with probability ``miss``."""
    bits = max(1, math.ceil(math.log2(max(2, rows / ROWS_PER_KEY))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-same)))


def _linked(cosine: float):
    """Links within one key's block of vectors, or between two blocks of one key."""
    out = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, block, weight = (table.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
        n, number = len(ids), table.column("number")[0].as_py()
        units, keys = _matrix(table.column("unit"), n), _matrix(table.column("keys"), n, np.int64)
        two = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        near, links = np.zeros((n, n), bool), np.zeros(n, np.int64)
        for a in range(0, n, 512):
            hit = units[a: a + 512] @ units.T >= cosine
            hit[np.arange(len(hit)), np.arange(a, a + len(hit))] = False
            if two:
                hit &= block[a: a + 512, None] != block
            near[a: a + 512] = hit
            for t in range(number):  # pairs that an earlier table has counted
                hit &= keys[a: a + 512, t, None] != keys[:, t]
            links[a: a + 512] = hit @ weight
        root, left = np.arange(n), near.any(1)
        for i in np.flatnonzero(left):
            if left[i]:
                left[i] = False
                edge = np.array([i])
                while len(edge):
                    edge = np.flatnonzero(near[edge].any(0) & left)
                    left[edge], root[edge] = False, i
        keep = near.any(1)
        return pa.Table.from_arrays([pa.array(ids[keep]), pa.array(links[keep]), pa.array(ids[root[keep]])], schema=out)

    return link


def near_vectors(vectors: DataFrame, cosine: float = 0.95, miss: float = 0.001, seed: int = 11) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Two vectors are linked if their cosine, in double precision, is ``cosine``
    or more; of pairs just at that bound a share of ``miss`` is not found, of
    closer ones fewer. n_links counts the vectors linked directly, component_id
    is the least vec_id reached over links, and kept tells whether that is the
    vector itself. Vectors that are null, empty, zero or hold a null or a
    non-finite component have no links, nor have those of different lengths
    with each other. Equal vectors are compared once for all. An empty table
    gives an empty result. Other columns are ignored.

    Keys get longer and tables more as the table grows, so a key keeps about
    the same number of vectors. A key with very many is cut into blocks, and
    every pair of blocks is a task of its own.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    good = vectors.where(usable(F.col("v"))).withColumn("top", F.array_max(F.transform("v", F.abs))).where("top > 0")
    good = good.withColumn("v", F.transform("v", lambda x: x / F.col("top")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    each = saved(good.select("vec_id", F.transform("v", lambda x: x / length).alias("unit")), "vectors")
    classes = saved(each.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    bits, tables = _tables(classes.count(), cosine, miss)
    keys = pa.schema([("vec_id", pa.int64()), ("copies", pa.int64()), ("unit", pa.list_(pa.float64())), ("keys", pa.list_(pa.int64()))])

    def signed(stream):
        for batch in stream:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                side = (np.asarray(part.column("unit").flatten()).reshape(-1, size) @ planes > 0).reshape(-1, tables, bits)
                key = side @ (1 << np.arange(bits, dtype=np.int64)) * 65536 + size
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("copies"), part.column("unit"), pa.array(list(key), pa.list_(pa.int64()))], schema=keys)

    coded = saved(classes.select("vec_id", "copies", "unit", F.size("unit").alias("size")).mapInArrow(
        signed, "vec_id long, copies long, unit array<double>, keys array<long>"), "vector-keys")
    placed = coded.select("vec_id", F.posexplode("keys").alias("number", "key"))
    sizes = placed.groupBy("number", "key").agg(F.count("*").alias("n")).where("n > 1").select(
        "number", "key", F.ceil(F.col("n") / ROWS_PER_BLOCK).cast("int").alias("blocks"))
    work = coded.select("*", F.posexplode("keys").alias("number", "key")).join(sizes, ["number", "key"])
    work = work.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    work = work.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = work.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    found = saved(work.groupBy("number", "key", "first", "second").applyInArrow(_linked(cosine), "vec_id long, links long, root long"), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    group = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    heads = classes.join(links, "vec_id", "left").join(group, F.col("vec_id") == F.col("node"), "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    result = each.join(heads, "unit").select("vec_id", "n_links", "component_id")
    rest = vectors.join(each.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, as 64-bit integers if all fit, else as Python's."""
    with np.errstate(over="ignore"):
        product = np.floor(vectors * scale)
    if np.abs(product).max(initial=0) < 1 << 62:
        return product.astype(np.int64)
    exact = [int(p) if np.isfinite(p) else int(x) * scale for p, x in zip(product.ravel(), vectors.ravel())]
    return np.array(exact, object).reshape(vectors.shape)


def _wide_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of any size; those beyond a long count as the last long in their direction."""
    exact = rows.astype(object) @ query.astype(object)
    return np.array([min(max(s, -1 << 63), (1 << 63) - 1) for s in exact.tolist()], np.int64)


def _best(k: int, scale: int, block: int = 256):
    """The k best rows of the right table for each query of the left one."""
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return out.empty_table()
        q, x = (scaled(_matrix(t.column("v"), t.num_rows), scale) for t in (queries, rows))
        ids, own = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        wide_q, wide = (np.abs(v).max(1) > _LARGEST for v in (q, x))
        wide_x, wide_ids, x, ids = x[wide], ids[wide], x[~wide].astype(np.int64), ids[~wide]
        narrow = q[~wide_q]
        if int(np.abs(narrow).max(initial=0)) * int(np.abs(x).max(initial=0)) * x.shape[1] < 1 << 53:
            x = x.astype(np.float64)  # still exact, and much faster
        order = np.lexsort((ids, *(x[:, :12] > 0).T))  # vectors of like direction share a block
        x, ids = x[order], ids[order]
        cuts = range(0, len(x), block)
        low, high = (np.array([f(x[c: c + block], axis=0) for c in cuts], x.dtype).reshape(-1, x.shape[1]) for f in (np.min, np.max))
        bounds = np.zeros((len(q), len(cuts)), x.dtype)
        narrow = narrow.astype(x.dtype)
        bounds[~wide_q] = np.maximum(narrow, 0) @ high.T + np.minimum(narrow, 0) @ low.T
        found = []
        for one, me, bound, exact in zip(q, own, bounds, wide_q):
            best_id, best = np.zeros(0, np.int64), np.zeros(0, np.int64)

            def take(there, score):
                nonlocal best_id, best
                keep = there != me
                if len(best) == k:
                    keep &= score >= best[-1]
                best_id, best = np.concatenate([best_id, there[keep]]), np.concatenate([best, score[keep].astype(np.int64)])
                top = np.lexsort((best_id, ~best))[:k]  # ~ turns the order around without an overflow
                best_id, best = best_id[top], best[top]

            if len(wide_x):
                take(wide_ids, _wide_scores(wide_x, one))
            if exact:
                take(ids, _wide_scores(x.astype(np.int64), one))
                bound = bound[:0]
            one = None if exact else one.astype(x.dtype)
            for b in np.argsort(-bound):
                if len(best) == k and bound[b] < best[-1]:
                    break
                take(ids[b * block: (b + 1) * block], x[b * block: (b + 1) * block] @ one)
            found.append((np.full(len(best), me), best_id, best))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=out)

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, per_shard: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``: query_id, rank, vec_id, score.

    Both have vec_id and embedding. Each component x counts as floor(scale * x),
    so scores are exact integers; ties go to the smaller vec_id. A query's own
    id isn't among its results; a query with fewer candidates gets all. Rows
    take no part if they lack an id or a usable vector. Components may have any
    size; a score beyond a long counts as the greatest or least long. Only
    vectors of one length are compared. Empty tables give an empty result.
    Repeated rows count as often as they occur.
    """
    def taking_part(df):
        v = F.col("embedding").cast("array<double>")
        return df.where("vec_id is not null").where(usable(v)).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"), F.size(v).alias("size"))

    rows, asked = saved(taking_part(vectors), "vectors"), saved(taking_part(queries), "queries")
    shards, groups = spread(rows.count(), per_shard), spread(asked.count(), per_shard)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    part = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    left = asked.select("*", part(groups, "asked")).select("*", every(shards, "shard")).groupBy("size", "asked", "shard")
    right = rows.select("*", part(shards, "shard")).select("*", every(groups, "asked")).groupBy("size", "asked", "shard")
    found = left.cogroup(right).applyInArrow(_best(k, scale), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
