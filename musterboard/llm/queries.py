"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard.llm import alignment, bit_planes, byte_pairs, jaccard, language, lines, mixing, passages, secrets, token_files, vectors, word_automaton
from musterboard.llm.common import read_corpus, word_count
from musterboard.session import new_work_dir, saved


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes, and when in training."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    plan = mixing.in_training_order(mixing.mix_sources(sizes))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files written for all documents."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's byte-pair ids, and the digest of the text decoded from them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.encode_text(docs, decoded="decoded")
    return coded.select("doc_id", byte_pairs.n_ids("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.similar_texts(read_corpus(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines, of three words or more, that an earlier one has, and where they were."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_runs(docs).select("doc_id", "removed", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~language.held_out()))
    return language.identify(docs.select("doc_id", language.held_out().alias("held_out"), "text"), model).drop("text")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(read_corpus(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, searched among all."""
    rows = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vectors.top_products(rows, rows.where("vec_id % 100 = 0"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that occur in several documents, wherever they occur."""
    return passages.repeated_passages(read_corpus(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of those found by form, and all spans."""
    found = secrets.find_secrets(read_corpus(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k) for k in secrets.KINDS], F.sha2(secrets.joined(by_form).cast("binary"), 256).alias("base_sha256"),
                        secrets.joined(F.col("spans")).alias("spans"))


def word_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's ids in a vocabulary with word ends, and the digest of the text decoded from them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    coded = word_automaton.encode_words(docs, decoded="decoded")
    return coded.select("doc_id", byte_pairs.n_ids("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document, and how common their links are in all."""
    return alignment.alignment_support(read_corpus(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among 40, found in five rounds."""
    return bit_planes.cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
