"""Find texts whose sets of word shingles overlap by a given Jaccard similarity or more.

The space of shingles is cut into fragments, and every text into the segments
that fall into them. Each fragment is worked on by itself: first to count in
how many texts its shingles occur, later to count how much two texts share in
it. Sums over the fragments give each text's and each pair's totals.

No pair with the similarity asked for is missed. A shingle found in one text
only can't be shared, which rules out most texts; two similar texts share one
of the rarest shingles of either, which gives the pairs to compare. In a large
group of similar texts, each is compared with one centre first, and further
pairs only where that has left two texts unconnected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.llm.common import small_batches, spread
from musterboard.llm.pieces import portions
from musterboard.llm.words import mixed, run_hashes, word_hashes
from musterboard.operators.components import components
from musterboard.session import saved

CHARS_PER_FRAGMENT = 4_000_000
MEETINGS = 16
_SEGMENTS = "fragment int, batch long, docs binary, sizes binary, counts binary, shingles binary"
_SEGMENT_ARROW = pa.schema([("fragment", pa.int32()), ("batch", pa.int64()), *[(n, pa.binary()) for n in ("docs", "sizes", "counts", "shingles")]])
_KEEP_BYTES = 6  # of a shingle's hash


def _narrow(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEEP_BYTES].tobytes()


def _wide(raw: bytes) -> np.ndarray:
    cells = np.frombuffer(raw, np.uint8).reshape(-1, _KEEP_BYTES)
    return np.pad(cells, ((0, 0), (0, 8 - _KEEP_BYTES))).view("<u8").reshape(-1)


def shingle_sets(texts: list[str], n: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's distinct n-word shingles as sorted 48-bit hashes, and a 64-bit hash of the whole set.

    A shorter text is one shingle, one without words none.
    """
    words, at = word_hashes(texts)
    runs = run_hashes(words, n)
    out, whole = [], np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        found = np.unique(runs[a: b - n + 1] if b - a >= n else run_hashes(words[a:b], b - a) if b > a else runs[:0])
        whole[i] = mixed(found).sum(dtype=np.uint64)
        found >>= np.uint64(64 - 8 * _KEEP_BYTES)  # still in order
        out.append(found[np.diff(found, prepend=~found[:1]) != 0])
    return out, whole


def _segments(docs: DataFrame, n: int, fragments: int) -> DataFrame:
    """Every batch of texts cut into fragments, one row for each that has shingles.

    Texts of a batch with the same set send it once, with the first one's id.
    A shingle that several texts of a batch hold goes to its fragment once, with
    their number; which texts they are stays with the batch's description. So a
    fragment's work on a very common shingle grows with the batches alone.
    """
    def cut(stream):
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(stream):
            ids = batch.column("doc_id").to_pylist()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in portions(texts):
                number += 1
                sets, whole = shingle_sets(texts[a:b], n)
                first: dict[tuple, int] = {}
                copy_of = [first.setdefault((len(s), w), i) if len(s) else i for i, (s, w) in enumerate(zip(sets, whole.tolist()))]
                sent = [s if copy_of[i] == i else s[:0] for i, s in enumerate(sets)]
                flat = np.concatenate(sent)
                owner = np.repeat(np.arange(len(sent)), [len(s) for s in sent])
                order = np.argsort(flat, kind="stable")
                flat, owner = flat[order], owner[order]
                starts = np.flatnonzero(np.diff(flat, prepend=~flat[:1]))
                times = np.diff(starts, append=len(flat))
                common = np.repeat(times > 1, times)
                about = (np.array(ids[a:b], "<i8").tobytes(),
                         np.array([[len(s), c, w] for s, c, w in zip(sets, copy_of, whole.view(np.int64).tolist())], "<i8").tobytes(),
                         np.concatenate([times[times > 1], owner[common]]).astype("<u4").tobytes(), _narrow(flat[starts[times > 1]]))
                rows = [(-1 - number % fragments, number, *about)]
                flat, owner = flat[starts], np.where(times > 1, len(sent), owner[starts])  # the last owner stands for several
                place = flat % np.uint64(fragments)
                order = np.lexsort((owner, place))
                flat, owner, place, times = flat[order], owner[order], place[order], times[order]
                cuts = np.flatnonzero(np.diff(place, prepend=np.uint64(fragments)))
                for c, d in zip(cuts, [*cuts[1:], len(flat)]):
                    several = times[c:d][owner[c:d] == len(sent)].astype("<u4")
                    rows.append((int(place[c]), number, b"", several.tobytes(), owner[c:d].astype("<u2").tobytes(), _narrow(flat[c:d])))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _SEGMENT_ARROW.types)], schema=_SEGMENT_ARROW)

    return docs.mapInArrow(cut, _SEGMENTS)


def _shared_in_fragment(table: pa.Table) -> pa.Table:
    """Of one fragment's segments, the shingles that occur in two texts or more, with the number of texts."""
    if table.column("fragment")[0].as_py() < 0:  # not a fragment: what describes the texts
        return table
    rows = table.select(["fragment", "batch", "sizes", "counts", "shingles"]).to_pylist()
    parts = [_wide(r["shingles"]) for r in rows]
    held = np.ones(sum(map(len, parts)), np.int64)
    for r, end in zip(rows, np.cumsum([len(p) for p in parts])):
        several = np.frombuffer(r["sizes"], "<u4")
        held[end - len(several): end] = several
    _, which = np.unique(np.concatenate(parts), return_inverse=True)
    often, at, out = np.bincount(which, held).astype(np.int64)[which], 0, []
    for r, part in zip(rows, parts):
        n = often[at: at + len(part)]
        at += len(part)
        if (keep := n > 1).any():
            owner = np.frombuffer(r["counts"], "<u2")[keep]
            out.append((r["fragment"], r["batch"], owner.tobytes(), np.minimum(n[keep], 0xFFFFFFFF).astype("<u4").tobytes(), b"", _narrow(part[keep])))
    return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), _SEGMENT_ARROW.types)] if out else
                                [pa.array([], t) for t in _SEGMENT_ARROW.types], schema=_SEGMENT_ARROW)


_SETS = "doc_id long, n_shingles long, copy_of long, digest long, shared long, first_n int, tokens array<long>"
_SET_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("copy_of", pa.int64()), ("digest", pa.int64()),
                        ("shared", pa.int64()), ("first_n", pa.int32()), ("tokens", pa.list_(pa.int64()))])


def _sets_of_batch(percent: int):
    """Put a batch's texts together again: what each shares, rarest first, if that can be enough for a partner."""
    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(r for r in rows if r["fragment"] < 0)
        ids = np.frombuffer(about["docs"], "<i8").tolist()
        sizes = np.frombuffer(about["sizes"], "<i8").reshape(-1, 3)
        rest = [r for r in rows if r["fragment"] >= 0]
        none = np.zeros(0, np.uint64)
        owner = np.concatenate([none, *[np.frombuffer(r["docs"], "<u2") for r in rest]]).astype(np.int64)
        often = np.concatenate([none, *[np.frombuffer(r["sizes"], "<u4") for r in rest]])
        token = np.concatenate([none, *[_wide(r["shingles"]) for r in rest]])
        # Hand each shingle that several texts of the batch hold back to them.
        common, one = _wide(about["shingles"]), owner < len(ids)
        times, holders = np.split(np.frombuffer(about["counts"], "<u4").astype(np.int64), [len(common)])
        owner = np.concatenate([owner[one], holders])
        often = np.concatenate([often[one], np.repeat(often[~one][np.argsort(token[~one])], times)])
        token = np.concatenate([token[one], np.repeat(common, times)])
        order = np.lexsort((token, often, owner))
        token, cuts = token[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(ids) + 1))
        out = []
        for i, (n, copy_of, whole) in enumerate(sizes.tolist()):
            own = token[cuts[i]: cuts[i + 1]]
            least = -(-percent * n // 100)  # shingles that any partner must share
            if copy_of != i or len(own) < max(1, least):
                out.append((ids[i], n, ids[copy_of], None, 0, 0, None))
            else:
                out.append((ids[i], n, ids[i], whole if len(own) == n else None, len(own), len(own) - least + 1, own))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), _SET_ARROW.types)], schema=_SET_ARROW)

    return gather


def _overlaps(pairs: DataFrame, sets: DataFrame, cuts: int = 2) -> DataFrame:
    """``pairs`` (a, b) with their sizes na and nb and the shingles in common, summed over ``cuts`` fragments."""
    parts = sets.select("doc_id", "n_shingles", F.explode(F.sequence(F.lit(0), F.lit(cuts - 1))).alias("part"), "tokens").select(
        "doc_id", "n_shingles", "part", F.filter("tokens", lambda t: F.pmod(t, F.lit(cuts)) == F.col("part")).alias("tokens"))
    left = parts.select(F.col("doc_id").alias("a"), "part", F.col("n_shingles").alias("na"), F.col("tokens").alias("ta"))
    right = parts.select(F.col("doc_id").alias("b"), "part", F.col("n_shingles").alias("nb"), F.col("tokens").alias("tb"))
    return pairs.join(left, "a").join(right, ["b", "part"]).groupBy("a", "b").agg(
        F.sum(F.size(F.array_intersect("ta", "tb"))).alias("common"), F.first("na").alias("na"), F.first("nb").alias("nb"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per text of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two texts are linked if they have ``percent`` % or more of their distinct
    shingles of ``words`` words in common; component_id is the least doc_id
    that a text reaches over links, itself included. A text with fewer words is
    one shingle; a null text or one without words has none and no link. Rows
    that repeat an id are linked; rows without an id are left out. An empty table
    gives an empty result. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    segments = _segments(docs, words, spread(chars, CHARS_PER_FRAGMENT, least=8))
    found = segments.groupBy("fragment").applyInArrow(_shared_in_fragment, _SEGMENTS)
    sets = saved(found.groupBy("batch").applyInArrow(_sets_of_batch(percent), _SETS), "shingle-sets")

    # Texts with one and the same set: the least id stands for all.
    heads = sets.where("digest is not null").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("head"))
    same = sets.join(heads, ["digest", "n_shingles"], "left").select("doc_id", F.coalesce("head", "copy_of").alias("b")).where("doc_id != b")
    work = sets.where("tokens is not null").join(heads.select("digest", "n_shingles", "head"), ["digest", "n_shingles"], "left").where("head is null or head = doc_id")
    work = saved(work.select("doc_id", "n_shingles", "shared", "first_n", "tokens"), "shingle-sets")

    # Different texts that seem to share all they have do so by chance: equal sets have been put together by their long hash.
    def linked(pairs):
        chance = (F.col("common") == F.col("na")) & (F.col("common") == F.col("nb"))
        return pairs.where(enough(F.col("common"), F.col("na") + F.col("nb")) & ~chance).select("a", "b")

    def enough(common, sizes):
        return F.lit(100 + percent) * common >= F.lit(percent) * sizes

    rare = work.select("doc_id", "n_shingles", "shared", F.explode(F.slice("tokens", F.lit(1), F.col("first_n"))).alias("token"))
    fullest = F.max(F.struct((F.col("shared") / F.col("n_shingles")).alias("share"), "n_shingles", "doc_id"))
    centres = rare.groupBy("token").agg(fullest.alias("c"), F.count("*").alias("n")).where("n > 1").select("token", F.col("c.doc_id").alias("centre"))
    rare = saved(rare.join(centres, "token"), "rare-shingles")
    first = rare.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    tried = saved(_overlaps(first, work), "overlaps")
    links = linked(tried)

    # Texts that share a rare shingle and are still apart; most groups have none left. What two of them
    # have in common lies inside their centre or outside it, and neither part exceeds the smaller text's.
    group = components(links)
    apart = rare.join(group, F.col("doc_id") == F.col("node"), "left").withColumn("g", F.coalesce("component", "doc_id"))
    mixed = apart.groupBy("token").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where("lo < hi").select("token")
    inside = tried.select(F.col("a").alias("doc_id"), F.col("b").alias("centre"), "common")
    apart = apart.join(mixed, "token").join(inside, ["doc_id", "centre"], "left").select(
        "token", "doc_id", "n_shingles", "g", F.coalesce("common", "shared").alias("within"), (F.col("shared") - F.coalesce("common", "shared")).alias("beyond"))
    # A few of each text's rare shingles, so that two texts with many in common meet at the least of these only.
    few = work.select("doc_id", F.slice(F.array_sort(F.slice("tokens", F.lit(1), F.col("first_n"))), 1, MEETINGS).alias("few"))
    apart = saved(apart.join(few, "doc_id"), "rare-shingles")
    x, y = apart.alias("x"), apart.alias("y")
    meeting = F.coalesce(F.array_min(F.array_intersect("x.few", "y.few")), F.col("x.token"))
    most = F.least("x.within", "y.within") + F.least("x.beyond", "y.beyond")
    second = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.g") != F.col("y.g"))
                    & enough(F.least(most, "x.n_shingles", "y.n_shingles"), F.col("x.n_shingles") + F.col("y.n_shingles"))
                    & (F.col("x.token") == meeting))
    second = second.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    more = linked(_overlaps(second, work))
    group = components(links.union(more).union(same.toDF("a", "b")))
    return sets.select("doc_id", "n_shingles").join(group, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
