"""Write a corpus as bit-packed token ids, and read it back.

A token file is a Parquet table with one row per block of whole documents in
ascending doc_id order. ``packed`` holds the ids of the block back to back,
each in the fewest bits that fit the vocabulary, first bit first; ``doc_ids``
and ``ends`` say whose they are. So a reader can unpack a block in one numpy
step, or only the bytes of one document.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterboard.llm.common import small_batches
from musterboard.llm.pieces import portions, text_encoder

BLOCK_IDS = 1 << 17
BLOCK_SCHEMA = "shard int, block int, bits int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits as a bit string, highest bit of each first."""
    raw = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, 4 - bits // 8:].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 32 - bits:]).tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a bit string made by ``pack``, reading only their bytes."""
    first = start * bits // 8
    raw = np.frombuffer(packed, np.uint8)[first: (end * bits + 7) // 8]
    n = end - start
    wide = np.zeros((n, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, 4 - bits // 8:] = raw.reshape(n, bits // 8)
    else:
        skip = start * bits - first * 8
        cells = np.zeros((n, 32), np.uint8)
        cells[:, 32 - bits:] = np.unpackbits(raw)[skip: skip + n * bits].reshape(n, bits)
        wide = np.packbits(cells, axis=1)
    return wide.view(">u4").reshape(n).astype(np.uint32)


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's content; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them under ``path`` as token files.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are written as often as they occur, rows with one id in the
    order of their texts, a null id first. An empty table gives files without
    blocks. Other columns are ignored.

    Texts are range-partitioned by id before they are encoded, so each is
    encoded once, in the task that writes it.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer_text(tokenizer))

    def blocks(batches):
        encoder = text_encoder(model.value)
        bits = max(1, (encoder.tokenizer.get_vocab_size() - 1).bit_length())
        shard, number = TaskContext.get().partitionId(), 0
        held, size = [], 0

        def block():
            ids = np.concatenate([x for _, x in held])
            ends = np.cumsum([len(x) for _, x in held]).tolist()
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": number, "bits": bits, "n_ids": len(ids),
                "doc_ids": [d for d, _ in held], "ends": ends, "packed": pack(ids, bits)}], schema=arrow)

        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            keys = batch.column("doc_id").to_pylist()
            for a, b in portions(texts):
                for key, ids in zip(keys[a:b], encoder.encode(texts[a:b])):
                    held.append((key, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        held, size, number = [], 0, number + 1
        if held:
            yield block()

    arrow = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in token files: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before this one. ``ids_crc32`` is
    the checksum of the ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shape = "shard int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    arrow = [("shard", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()), ("inside", pa.int64()),
             ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int64()))] * with_ids

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                x = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(x["packed"], x["bits"], 0, x["n_ids"]).astype("<u4")
                ends = x["ends"]
                starts = [0, *ends[:-1]]
                columns = [[x["shard"]] * len(ends), [x["block"]] * len(ends), x["doc_ids"], starts, np.subtract(ends, starts).tolist(),
                           [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]]
                if with_ids:
                    columns.append([ids[a:b].tolist() for a, b in zip(starts, ends)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, arrow)], names=[n for n, _ in arrow])

    # Running totals: over a shard's blocks, and over the shards, whose number is that of the writing tasks.
    blocks = files.select("shard", "block", "n_ids")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    starts = (blocks.withColumn("block_start", F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids"))
              .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("before")))
    return (files.mapInArrow(documents, shape).join(starts, ["shard", "block"])
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))
