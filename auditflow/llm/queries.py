"""The operators applied to whole stored tables.

Every function takes ``(spark, tables_dir)``, reads ``<table>.parquet`` files
from that folder and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.llm import (
    bpe, byte_ids, clustering, decontamination, exact_dedup, html_text, neighbours, sentence_spans,
    simhash, token_counts, toxicity, training_order, whitening)
from auditflow.llm.vectors import fixed_point
from auditflow.session import new_output_dir
from auditflow.sources.files import table_path

TOKEN_LIMIT = 2048
END_OF_TEXT = 50256  # free in the byte-level vocabularies


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    Two tokenizers agree on a corpus exactly when these digests agree.
    """
    documents = _table(spark, tables_dir, "documents")
    return bpe.decode(bpe.encode(documents)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents of equal text stays."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, decision and evidence of every document."""
    labels = _table(spark, tables_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                         "evidence")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = _table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, carried=["url"]).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or rearranged."""
    return decontamination.benchmark_matches(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return sentence_spans.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, write them in training order and list every sequence."""
    encoded = byte_ids.encode(_table(spark, tables_dir, "documents"))
    return training_order.write_training_order(
        training_order.packed_sequences(encoded, END_OF_TEXT),
        new_output_dir(spark, "training-order"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every 50th one, to judge an embedding model by eye."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, in 1/64 steps.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("embedding"))
    return whitening.whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, in 1/64 steps, with a digest of its centroid."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", fixed_point(F.col("embedding"), 64).alias("embedding"))
    return clustering.cluster_vectors(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
