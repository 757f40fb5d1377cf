"""Align the tokens that two tokenizers make of the same texts.

Both token sequences of a text spell the same bytes. Two pointers run along
them: each step links the tokens that they stand on, moves on the one whose
token ends first, and cuts where both end together. All texts of a batch take
their steps at once, as one numpy vector of pointers, from which finished texts
are taken out. Long texts enter that vector at several places where tokens of
both end, so that it stays long and takes few steps.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.llm.common import small_batches
from musterboard.llm.pieces import TextEncoder, portions
from musterboard.llm.token_files import tokenizer_text
from musterboard.session import saved

LANE = 256  # tokens between two places where a long text enters the vector
BATCH_CHARS = 250_000


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, lane: int = LANE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of the tokens of many texts, as (place in a, place in b, whether both end there), in order.

    ``ends_a`` and ``ends_b`` hold where the tokens end in the bytes of all
    texts together; ``first_a`` and ``first_b`` hold each text's first token.
    """
    seam = np.arange(lane - 1, len(ends_a), lane)
    there = np.minimum(np.searchsorted(ends_b, ends_a[seam]), len(ends_b) - 1)
    common = ends_b[there] == ends_a[seam]
    a = np.unique(np.concatenate([first_a, seam[common] + 1]))
    b = np.unique(np.concatenate([first_b, there[common] + 1]))
    a, b = a[a < len(ends_a)], b[b < len(ends_b)]
    stop = np.append(a[1:], len(ends_a))
    linked_a, linked_b, both = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        linked_a.append(a)
        linked_b.append(b)
        both.append(end_a == end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        if not (going := a < stop).all():
            a, b, stop = a[going], b[going], stop[going]
    a, b, both = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (linked_a, linked_b, both))
    order = np.argsort(a + b)  # grows with every step of a text, and from text to text
    return a[order], b[order], both[order].astype(bool)


class TwoTokenizers:
    """A byte-level tokenizer, a, of the tokenizers library, and a sentencepiece model, b, over the same bytes."""

    def __init__(self, vocabulary: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = TextEncoder(vocabulary, known_words=120_000), SentencePieceProcessor(model_proto=model)
        names = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.width_a = np.array([len(n) for n in names], np.int64)  # one character of a name stands for one byte
        self.width_b = np.array([len(b) for b in self.bytes_b], np.int64)
        # An id with the sign after it: another id of its side, the other side, the next group, nothing.
        self.written = [f"{i}{after}" for after in (",", "|", ";", "") for i in range(max(len(names), len(pieces)))]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a and of b for each text with a space before it; none where one of them doesn't spell it exactly."""
        out_a, out_b = [], []
        for text, a, b in zip(texts, self.a.encode([" " + t for t in texts]), self.b.encode(texts, num_threads=1)):
            spelled = b" " + text.encode()
            # Byte-level tokens can only leave bytes out, so their length tells; pieces may stand for others.
            exact = text and self.width_a[a].sum() == len(spelled) and b"".join(map(self.bytes_b.__getitem__, b)) == spelled
            out_a.append(a.astype(np.int64) if exact else np.zeros(0, np.int64))
            out_b.append(np.array(b if exact else [], np.int64))
        return out_a, out_b


class Alignment:
    """The links and groups of a batch of texts."""

    def __init__(self, tokenizers: TwoTokenizers, ids_a: list[np.ndarray], ids_b: list[np.ndarray]):
        self.tokenizers = tokenizers
        self.a, self.b = np.concatenate(ids_a), np.concatenate(ids_b)
        self.at_a, self.at_b = (np.concatenate([[0], np.cumsum([len(x) for x in ids])]) for ids in (ids_a, ids_b))
        ends = np.cumsum(tokenizers.width_a[self.a]), np.cumsum(tokenizers.width_b[self.b])
        some = np.flatnonzero(np.diff(self.at_a))
        self.link_a, self.link_b, cut = lockstep(*ends, self.at_a[some], self.at_b[some])
        self.cut_a, self.cut_b = self.link_a[cut], self.link_b[cut]
        self.at_link = np.searchsorted(self.link_a, self.at_a)
        self.at_cut = np.searchsorted(self.cut_a, self.at_a)

    def groups(self) -> list[str]:
        """Each text's groups, as the ids of both sides: a,a|b;a|b,b."""
        n_a, size = len(self.a), len(self.tokenizers.written) // 4
        after = np.zeros(n_a + len(self.b), np.int64)
        after[self.cut_a], after[n_a + self.cut_b] = 1, 2
        after[n_a + self.at_b[1:][np.diff(self.at_b) > 0] - 1] = 3
        group = np.concatenate([2 * np.searchsorted(self.cut_a, np.arange(n_a)), 2 * np.searchsorted(self.cut_b, np.arange(len(self.b))) + 1])
        code = (np.concatenate([self.a, self.b]) + after * size)[np.argsort(group, kind="stable")].tolist()
        at = (self.at_a + self.at_b).tolist()
        return ["".join(map(self.tokenizers.written.__getitem__, code[i:j])) for i, j in zip(at[:-1], at[1:])]


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, model: bytes) -> TwoTokenizers:
    """The tokenizers of this Python worker, kept from task to task."""
    return TwoTokenizers(vocabulary, model)


def piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model file's content; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _encoded(stream, tokenizers: TwoTokenizers, chars: int):
    """(doc_ids, ids of a, ids of b) of consecutive texts with about ``chars`` characters together."""
    keys, ids_a, ids_b, size = [], [], [], 0
    for batch in small_batches(stream):
        texts, ids = [t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id").to_pylist()
        for i, j in portions(texts, 250_000):
            a, b = tokenizers.encode(texts[i:j])
            keys, ids_a, ids_b, size = keys + ids[i:j], ids_a + a, ids_b + b, size + sum(map(len, texts[i:j]))
            if size >= chars:
                yield keys, ids_a, ids_b
                keys, ids_a, ids_b, size = [], [], [], 0
    if keys:
        yield keys, ids_a, ids_b


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def align_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """The tokens of both tokenizers for each row of ``docs`` (doc_id, text), and how they lie to each other.

    Returns doc_id, a_ids, b_ids, links (the places, from 0, of an a and a b
    token that share bytes) and groups (the ids between two places where both
    have a token's end, as a,a|b;a|b,b). Null and empty texts, and those that
    one tokenizer can't spell exactly, have no tokens. Repeated rows and null
    ids are kept; an empty table stays empty. Other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_text(vocabulary), piece_model(model)))
    shape = pa.schema([("doc_id", pa.int64()), ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32())),
                       ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))), ("groups", pa.string())])

    def aligned(stream):
        tokenizers = _tokenizers(*files.value)
        for keys, ids_a, ids_b in _encoded(stream, tokenizers, BATCH_CHARS):
            found = Alignment(tokenizers, ids_a, ids_b)
            text_of_link = np.repeat(np.arange(len(keys)), np.diff(found.at_link))
            links = pa.StructArray.from_arrays([pa.array((link - at[text_of_link]).astype(np.int32)) for link, at in ((found.link_a, found.at_a), (found.link_b, found.at_b))], ["a", "b"])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), *[pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())) for ids in (ids_a, ids_b)],
                pa.ListArray.from_arrays(pa.array(found.at_link.astype(np.int32)), links), pa.array(found.groups(), pa.string())], schema=shape)

    return _texts(docs).mapInArrow(aligned, "doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a:int,b:int>>, groups string")


_BATCHES = "batch long, doc_ids array<long>, numbers array<long>, digests array<string>, pairs array<long>, counts array<long>, links binary"
_REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def alignment_support(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How each text of ``docs`` (doc_id, text) aligns, and how common its links are in all texts together.

    Returns doc_id, the numbers of tokens n_a and n_b, of groups and of links,
    and groups_sha256, the digest of ``align_tokens``' groups ('' without
    tokens). A pair of ids counts as often as a link of any text holds it;
    count_sum adds up these counts over a text's links, and n_best tells how
    many of them hold a pair that no other pair with the same b id exceeds.
    Rows are treated as ``align_tokens`` treats them.

    The texts are encoded once, in batches. A batch sends each of its pairs
    once, with their number, and gets the pair's total back.
    """
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_text(vocabulary), piece_model(model)))

    def batches(stream):
        tokenizers, number = _tokenizers(*files.value), TaskContext.get().partitionId() << 32
        for keys, ids_a, ids_b in _encoded(stream, tokenizers, BATCH_CHARS):
            found = Alignment(tokenizers, ids_a, ids_b)
            pairs, which, counts = np.unique(found.a[found.link_a] << 32 | found.b[found.link_b], return_inverse=True, return_counts=True)
            sizes = np.stack([np.diff(at) for at in (found.at_a, found.at_b, found.at_cut, found.at_link)])
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
            links = which.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()  # bytes of one rank together: most are 0
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
                (number, pa.int64()), (keys, pa.list_(pa.int64())), (sizes.ravel(), pa.list_(pa.int64())), (digests, pa.list_(pa.string())),
                (pairs, pa.list_(pa.int64())), (counts, pa.list_(pa.int64())), (links, pa.binary()))],
                names=["batch", "doc_ids", "numbers", "digests", "pairs", "counts", "links"])

    held = saved(_texts(docs).mapInArrow(batches, _BATCHES), "aligned-texts")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    totals = held.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("total"))
    totals = saved(totals.withColumn("b", b_id), "link-counts")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    back = held.select("batch", F.explode("pairs").alias("pair")).join(totals, "pair").groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("pair", "total", "best"))).alias("totals"))
    arrow = pa.schema([(f.split(" ")[0], pa.string() if f.endswith("string") else pa.int64()) for f in _REPORT.split(", ")])

    def per_text(stream):
        for batch in stream:
            for row in range(batch.num_rows):
                doc_ids, numbers, digests, totals = (batch.column(c)[row].values for c in ("doc_ids", "numbers", "digests", "totals"))
                n_a, n_b, n_groups, n_links = np.asarray(numbers).reshape(4, -1)
                which = np.frombuffer(batch.column("links")[row].as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                at = np.concatenate([[0], np.cumsum(n_links)])
                best, total = (np.zeros(0, np.int64),) * 2 if totals is None else (np.asarray(totals.field(c)).astype(np.int64) for c in ("best", "total"))
                n_best, count_sum = (np.diff(np.concatenate([[0], np.cumsum(x[which])])[at]) for x in (best, total))
                yield pa.RecordBatch.from_arrays([doc_ids, *[pa.array(x) for x in (n_a, n_b, n_groups, n_links, n_best, count_sum)], digests], schema=arrow)

    return held.drop("pairs", "counts").join(back, "batch", "left").mapInArrow(per_text, _REPORT)
