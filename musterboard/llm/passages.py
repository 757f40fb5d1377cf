"""Find passages that occur in several documents or several times in one, with a sparse suffix array.

Of all suffixes of a text, taken word by word, only those are kept whose prefix
has the least hash among ``window`` neighbours. The choice depends on the words
alone, so two copies of a passage of ``least`` words or more keep the same
suffix inside it. Suffixes with one prefix stand next to each other; where they
come from different places, a passage may lie around them. There the match is
extended word by word to the left and right: every run of ``least`` words around
the prefix is compared in full, with all documents and not just with one that
has the prefix, as others may share more. Runs found elsewhere join up to the
passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterboard.llm.common import small_batches
from musterboard.llm.pieces import portions
from musterboard.llm.words import run_hashes, word_hashes
from musterboard.session import saved


def kept_suffixes(prefixes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the least, and the first of equals, in some run of ``window`` positions."""
    if len(prefixes) < window:
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(prefixes, window)
    return np.unique(rows.argmin(1) + np.arange(len(rows)))


def starts_around(kept: np.ndarray, window: int, count: int) -> np.ndarray:
    """Those of the first ``count`` positions with a kept one among the ``window`` positions from there on."""
    change = np.zeros(max(0, count) + 1, np.int64)
    np.add.at(change, np.clip(kept - window + 1, 0, len(change) - 1), 1)
    np.add.at(change, np.clip(kept + 1, 0, len(change) - 1), -1)
    return np.flatnonzero(np.cumsum(change)[:-1])


def _repeated(places: DataFrame, key: str, condition: str) -> DataFrame:
    """Values of ``key`` whose places satisfy ``condition``, read back from a file so that a join can split very common ones."""
    ends = places.groupBy(key).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.min("start").alias("least"), F.max("start").alias("most"))
    return saved(ends.where(condition).select(key, "first_doc_id"), "repeated")


def repeated_passages(docs: DataFrame, least: int = 50, window: int = 10) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that also occur in another document, or again in their own.

    Returns doc_id, start and end (word numbers, end exclusive), first_doc_id,
    the least id of a document with words of the passage, and within; one row for
    each passage of each document that has it, the first one included. Passages
    that other documents have are rows with within = false; those that occur
    several times in the document itself are rows with within = true and its own
    id as first_doc_id. A passage that does both is in both. Every repeated
    passage of ``least`` words or more is found from its first word to its last,
    and nothing shorter; passages that overlap or touch are one. Case and white space don't matter. Null and short texts
    and documents without an id have no passages; rows that repeat an id count
    as one document. An empty table gives no rows. Other columns are ignored.
    """
    size = least - window + 1
    arrow = pa.schema([("doc_id", pa.int64()), ("prefix", pa.int64()), ("start", pa.int32())])

    def suffixes(stream):
        for batch in small_batches(stream):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in portions(texts):
                words, at = word_hashes(texts[a:b])
                runs = run_hashes(words, size)
                found = [(doc, i, i + kept_suffixes(runs[i: max(i, j - size + 1)], window)) for doc, i, j in zip(ids[a:b], at[:-1], at[1:])]
                places = np.concatenate([x for _, _, x in found])
                counts = [len(x) for _, _, x in found]
                owner, begin = np.repeat(np.array(ids[a:b], np.int64), counts), np.repeat(at[:-1], counts)
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(runs[places].view(np.int64)),
                                                  pa.array((places - begin).astype(np.int32))], schema=arrow)

    def runs_around(stream):
        for batch in small_batches(stream):
            ids, texts, near = (batch.column(c).to_pylist() for c in ("doc_id", "text", "near"))
            for a, b in portions(texts):
                words, at = word_hashes(texts[a:b])
                runs = run_hashes(words, least)
                for doc, i, j, kept_here in zip(ids[a:b], at[:-1], at[1:], near[a:b]):
                    starts = starts_around(np.array(kept_here), window, j - i - least + 1)
                    here = runs[i + starts]
                    _, number, copies = np.unique(here, return_inverse=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), doc, np.int64)), pa.array(here.view(np.int64)),
                                                      pa.array(starts.astype(np.int32)), pa.array(copies[number] > 1)], names=["doc_id", "run", "start", "within"])

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kept = saved(texts.mapInArrow(suffixes, "doc_id long, prefix long, start int"), "suffixes")
    near = kept.join(_repeated(kept, "prefix", "first_doc_id < last_doc_id or least < most").select("prefix"), "prefix").groupBy("doc_id").agg(F.collect_list("start").alias("near"))
    around = saved(texts.join(near, "doc_id").mapInArrow(runs_around, "doc_id long, run long, start int, within boolean"), "runs")
    others = around.join(_repeated(around, "run", "first_doc_id < last_doc_id"), "run").select("doc_id", "start", "first_doc_id", F.lit(False).alias("within"))
    matches = others.union(around.where("within").select("doc_id", "start", "doc_id", "within")).withColumn("end", F.col("start") + least)
    order = Window.partitionBy("doc_id", "within").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = matches.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("passage", F.sum("new").over(order))
    return joined.groupBy("doc_id", "within", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id")).select(
        "doc_id", "start", "end", "first_doc_id", "within")
