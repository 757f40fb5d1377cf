"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a run of characters other than space and the ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread(rows: int, per_group: int, least: int = 1) -> int:
    """How many groups keep each near ``per_group`` rows, as a power of two."""
    groups = least
    while groups * per_group < rows:
        groups *= 2
    return groups


def small_batches(stream, rows: int = 512):
    """Arrow batches of at most ``rows`` rows, so that a task holds few texts as Python objects at a time."""
    for batch in stream:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # the worker may wait for its next task for long


def with_binary_columns(docs: DataFrame, source: str, names: list[str], change) -> DataFrame:
    """``docs`` with binary columns ``names`` made by ``change`` from ``source`` in Arrow batches; columns of those names are replaced."""
    kept = [f for f in docs.schema.fields if f.name not in names]
    schema = T.StructType([*kept, *[T.StructField(n, T.BinaryType()) for n in names]])

    def batches(stream):
        for batch in small_batches(stream):
            made = [pa.array(x, pa.binary()) for x in change(batch.column(source).to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *made], names=schema.fieldNames())

    return docs.mapInArrow(batches, schema)


class Remembered(dict):
    """Remembers what ``make`` gives for each key asked for.

    ``trim`` keeps memory bounded: beyond ``known`` keys it sets them aside, and
    of those set aside before, the ones not asked for since go.
    """

    def __init__(self, make, known: int):
        super().__init__()
        self.make, self.known, self._aside = make, known, {}

    def __missing__(self, key):
        found = self._aside.get(key)
        self[key] = found = self.make(key) if found is None else found
        return found

    def trim(self) -> None:
        if len(self) > self.known:
            self._aside = dict(self)
            self.clear()
