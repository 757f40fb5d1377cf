"""Delete runs of lines that an earlier document, or the same one, already has.

Each document is a sequence of lines. How much a run holds is told by its words,
not by its lines, so one long line counts as much as several short ones. From
every line, and up to every line, the shortest run that holds enough is named;
a longer repeated run is the union of such runs, so joining them gives the
maximal repeated runs. All copies but the first go.

Prefix doubling names the runs: the name of 2h lines is made from the names of
the h lines here and the h lines further on, and two names that overlap give
any length between. Names are 64-bit fingerprints instead of ranks, so doubling
needs no shuffle of its own. The only global steps are the first place of each
name and the way back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from musterboard.llm.common import small_batches
from musterboard.llm.words import mixed
from musterboard.session import saved

_KEY, _CUTS = "__document", "__cuts"


def _paired(left: np.ndarray, right: np.ndarray, n) -> np.ndarray:
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) ^ mixed(right + np.asarray(n).astype(np.uint64)))


def _words(line: str) -> int:
    """Words of a line, none if it is blank; eight characters count as a word where a script has no spaces."""
    words = len(line.split())
    return words and max(words, len(line) // 8)


def least_runs(lines: list[str], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and name of the shortest runs with ``least`` words from each line on and up to each line; none begins or ends blank."""
    n = len(lines)
    words = np.fromiter(map(_words, lines), np.int64, n)
    before = np.concatenate([[0], np.cumsum(words)])
    end = np.searchsorted(before, before[:-1] + least)
    start = np.searchsorted(before, before[1:] - least, "right") - 1
    pairs = np.concatenate([np.arange(n) * (n + 1) + end, start * (n + 1) + np.arange(1, n + 1)])
    start, end = np.divmod(np.unique(pairs[np.concatenate([(end <= n) & (words > 0), (start >= 0) & (words > 0)])]), n + 1)
    length = end - start
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, n)
    out, h = np.zeros(len(start), np.uint64), 1
    while len(length) and h <= length.max():
        here = (length >= h) & (length < 2 * h)
        out[here] = _paired(names[start[here]], names[end[here] - h], length[here])
        names = _paired(names[: max(0, len(names) - h)], names[h:], h)
        h *= 2
    return start, end, out


def _blanks(lines: list[str], gone: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the blank lines between two lines of ``gone``."""
    out, last = [], None
    for i in np.flatnonzero(gone[:-1]).tolist():
        if last is not None and i > last + 1 and not any(map(str.strip, lines[last + 1: i])):
            out.append((last + 1, i))
        last = i
    return out


def _runs(docs: DataFrame, least: int) -> DataFrame:
    arrow = pa.schema([("doc_id", pa.int64()), (_KEY, pa.int64()), ("name", pa.int64()), ("line", pa.int32()), ("end", pa.int32())])

    def named(stream):
        for batch in small_batches(stream):
            for doc, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", _KEY, "text"))):
                start, end, names = least_runs(text.split("\n"), least)
                if n := len(names):
                    yield pa.RecordBatch.from_arrays([pa.array([doc] * n, pa.int64()), pa.array([key] * n, pa.int64()), pa.array(names.view(np.int64)),
                                                      pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], schema=arrow)

    return docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), _KEY, "text").mapInArrow(
        named, f"doc_id long, {_KEY} long, name long, line int, end int")


def drop_repeated_runs(docs: DataFrame, least: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that belong to a later copy of a run of ``least`` words or more.

    A run is one line or several. Only repeats shorter than that in all, such
    as a lone "Yes." or "Thank you", may stand by chance and stay. Blank lines
    count as no words: they go only where they stand between lines that go.

    All rows and columns stay; ``text`` loses the lines, and ``removed`` lists
    the runs taken out as (start, end) line numbers, end exclusive; a column
    already named ``removed`` is replaced. The copy in the least doc_id, and
    there the first one, stays whole; a null id comes first. Rows equal in
    doc_id and text count as one document and are treated alike. Null texts
    and texts of fewer words stay as they are; an empty table stays empty.
    """
    docs = docs.drop("removed").withColumn(_KEY, F.xxhash64("doc_id", "text"))
    runs = _runs(docs, least)
    place = F.struct("doc_id", _KEY, "line")
    firsts = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("name", "first")
    # Read back from a file, a very common line's copies can be split between tasks of the join.
    later = runs.join(saved(firsts, "first-lines"), "name").where(place != F.col("first"))
    own = F.when(F.col(f"first.{_KEY}") == F.col(_KEY), F.col("first.line") + F.col("end") - F.col("line")).otherwise(0)
    cuts = later.select(_KEY, F.struct(F.greatest("line", own).cast("int").alias("start"), "end").alias("cut"))
    cuts = cuts.distinct().groupBy(_KEY).agg(F.collect_list("cut").alias(_CUTS))

    kept = [f for f in docs.schema.fields if f.name != _KEY]
    removed_type = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    arrow_runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def without(stream):
        for batch in small_batches(stream):
            texts, removed = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column(_CUTS).to_pylist()):
                spans = []
                if found:
                    lines = text.split("\n")
                    gone = np.zeros(len(lines) + 2, np.int8)
                    for cut in found:
                        gone[cut["start"] + 1: cut["end"] + 1] = 1
                    for a, b in _blanks(lines, gone[1:]):
                        gone[a + 1: b + 1] = 1
                    edges = np.flatnonzero(np.diff(gone)).tolist()
                    spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                    text = "\n".join(x for x, g in zip(lines, gone[1:]) if not g)
                texts.append(text)
                removed.append(spans)
            made = [pa.array(texts, pa.string()) if f.name == "text" else batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*made, pa.array(removed, arrow_runs)], names=[*[f.name for f in kept], "removed"])

    return docs.join(cuts, _KEY, "left").drop(_KEY).mapInArrow(without, T.StructType([*kept, T.StructField("removed", removed_type)]))
