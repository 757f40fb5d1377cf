"""Identify the language of texts with a model learned from labelled ones.

Features are the TF-IDF weights of hashed runs of one to three characters. The
model is a multinomial logistic regression, learned one text at a time by
following the regularised leader; its elastic net leaves most weights at zero.
A temperature fitted on texts kept out of learning softens scores that are too
sure of themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from musterboard.llm.common import small_batches
from musterboard.llm.pieces import portions

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # idf times weight, for each bucket and language
    bias: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all character runs by length and place, the bounds of each text in them, and which texts have a letter.

    Case is dropped, and whatever isn't a letter counts as a blank.
    """
    low = [t.lower() for t in texts]
    codes = np.frombuffer(" ".join(["", *[t + " " for t in low], ""]).encode("utf-32-le"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    sizes = np.array([len(t) for t in low])
    starts = np.cumsum(np.concatenate([[0], sizes[:-1] + 2]))
    count = np.concatenate([[0], np.cumsum(letter)])
    bounds = np.stack([starts, starts + sizes + 1], axis=1)
    out, value = [], np.zeros(len(codes) - 2, np.uint64)
    for i in range(max(LENGTHS)):
        value = (value + codes[i: i + len(value)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        if i + 1 in LENGTHS:
            out.append((value >> np.uint64(20)).astype(np.int64) % BUCKETS)
    return np.stack(out, axis=1), bounds, count[bounds[:, 1]] > count[bounds[:, 0]]


def _document_counts(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry is the number of texts."""
    def count(stream):
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in small_batches(stream):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in portions(texts, 300_000):
                grams, bounds, _ = _grams(texts[a:b])
                for start, end in bounds:
                    total[:-1] += np.bincount(grams[start:end].ravel(), minlength=BUCKETS) > 0
                total[-1] += b - a
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS + 1)
    for bucket, n in rows:
        out[bucket] = n
    return out


def _sampled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language, chosen by their hash; copies count once."""
    different = docs.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return docs.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003).select("text", "lang").distinct()


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _follow_leader(rows, n_languages: int, alpha=0.5, beta=1.0, l1=0.01, l2=0.01, passes=3):
    """Weights learned from (buckets, values, language) rows, the last bucket being the bias."""
    z = np.zeros((BUCKETS + 1, n_languages))
    n = np.zeros_like(z)

    def at(i):
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) > l1, w, 0.0)

    for _ in range(passes):
        for i, x, y in rows:
            w = at(i)
            g = _softmax(x @ w)
            g[y] -= 1
            g = x[:, None] * g
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return at(np.arange(BUCKETS + 1))


def fit_languages(docs: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without text or language are left out.

    Document frequencies come from all rows. The weights are learned on about
    ``per_language`` different texts of each language, whose features are what reaches
    the driver. Without any labelled text, no language is known.
    """
    docs = docs.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    often = _document_counts(docs)
    idf = np.log((1 + often[-1]) / (1 + often[:-1])) + 1

    def features(stream):
        for batch in small_batches(stream):
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for text, lang in zip(texts, langs):
                grams, ((start, end),), known = _grams([text])
                if known[0]:
                    bucket, n = np.unique(grams[start:end], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([bucket.astype("<i4").tobytes()]),
                                                      pa.array([(n * 100 / n.sum()).astype("<f4").tobytes()])], names=["lang", "bucket", "tf"])

    sample = sorted(map(tuple, _sampled(docs, per_language).mapInArrow(features, "lang string, bucket binary, tf binary").collect()), key=lambda r: bytes(r[2]))
    languages = sorted({r[0] for r in sample})
    rows = []
    for lang, bucket, tf in sample:
        i = np.frombuffer(bucket, "<i4")
        rows.append((np.append(i, BUCKETS), np.append(np.frombuffer(tf, "<f4") * idf[i], 1.0), languages.index(lang)))
    np.random.default_rng(5).shuffle(order := np.arange(len(rows)))
    rows = [rows[i] for i in order]
    kept_out = rows[::5] if len(rows) >= 50 else rows
    w = _follow_leader([r for i, r in enumerate(rows) if i % 5 or len(rows) < 50], len(languages))
    temperature = 1.0
    if rows:
        logits, truth = np.array([x @ w[i] for i, x, _ in kept_out]), np.array([y for _, _, y in kept_out])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(1, 20, 80), key=loss))
    return LanguageModel(languages, (w[:-1] * idf[:, None] * 100).astype(np.float32), w[-1], temperature)


def identify(docs: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) of the text in ``column``; columns of those names are replaced.

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if the model knows no language. All rows stay. Only the text
    decides, and all of it.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(stream):
        m = shared.value
        for batch in small_batches(stream):
            texts = [t or "" for t in batch.column(column).to_pylist()]
            names, scores = [], []
            for a, b in portions(texts, 300_000):
                grams, bounds, known = _grams(texts[a:b])
                if not m.languages:
                    known[:] = False
                else:
                    each = m.weights[grams[:, 0]]
                    for k in range(1, grams.shape[1]):
                        each += m.weights[grams[:, k]]
                    total = np.add.reduceat(each, np.minimum(bounds.ravel(), len(each) - 1), axis=0, dtype=np.float64)[::2]
                    p = _softmax((total / ((bounds[:, 1] - bounds[:, 0]) * grams.shape[1])[:, None] + m.bias) / m.temperature)
                    best = p.argmax(1)
                names += [m.languages[best[i]] if ok else UNKNOWN for i, ok in enumerate(known)]
                scores += [float(p[i, best[i]]) if ok else 0.0 for i, ok in enumerate(known)]
            made = [batch.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(made, names=[*[f.name for f in kept], "lang_pred", "score"])

    return docs.mapInArrow(predict, T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def held_out(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """Whether a document is kept out of learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 1, F.lit(False))
