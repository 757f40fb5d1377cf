"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last one returns token ids. ``run`` saves the result
of each stage in the shared work folder, so that a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard.llm import byte_pairs, jaccard, language, lines, mixing
from musterboard.llm.common import read_corpus, word_count
from musterboard.session import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, least_score: float = 0.5) -> DataFrame:
    """Documents in a language learned from the labelled ones; a missing label is filled in.

    Null texts and those without a letter go, and so do those whose best
    language is less likely than ``least_score``. Repeated rows are treated
    alike. An empty table stays empty.
    """
    found = language.identify(docs.withColumnRenamed("lang", "__lang"), language.fit_languages(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least_score))
    return kept.withColumn("lang", F.coalesce("__lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has; those with nothing else go.

    Texts without a repeated run stay as they are, empty and null ones too.
    """
    left = lines.drop_repeated_runs(docs)
    left = left.where((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of each group that shares three quarters of its word shingles.

    Rows that repeat both id and text are one document. Those without an id
    stay, as do texts without words.
    """
    groups = jaccard.similar_texts(docs)
    heads = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")
    return heads.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mix_in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them, sorted by training position.

    Texts without words come as often as their neighbours. A null source counts
    as one more source.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "source", "text"))
    sizes = keyed.select(F.col("__key").alias("doc_id"), "source", word_count(F.col("text")).alias("size")).dropDuplicates(["doc_id"])
    plan = mixing.mix_sources(saved(sizes, "document-sizes")).select(F.col("doc_id").alias("__key"), F.explode("positions").alias("__position"))
    return keyed.join(plan, "__key").orderBy("__position", "__key").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-pair ids of every document, and whether they decode to its text exactly; null and empty texts have none."""
    coded = byte_pairs.encode_text(docs.select("doc_id", "source", "lang", "text"), decoded="decoded")
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", byte_pairs.n_ids("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("source mixing", mix_in_training_order),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
