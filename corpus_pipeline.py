"""From stored documents to token ids ready for training.

Toxic documents go, then all but one of equal texts, all but one of each
group of near-duplicates and documents that hold benchmark items; what stays
is encoded.  Every stage is stored before the next one reads it, so a stage
can be run again by itself and a lost executor costs only its own tasks.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from auditflow.llm.staging import staged
from auditflow.sources.files import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~toxicity.held_out())
    toxic = toxicity.toxicity_scores(docs, labels).where(F.col("score") >= toxicity.THRESHOLD)
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    copies = exact_dedup.exact_duplicates(docs).where("doc_id <> keep_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate texts, the document with the smallest id."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = decontamination.benchmark_matches(docs, benchmark)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the last one's rows."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    import sys

    tables_dir, output_dir = sys.argv[1:]
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        tables_dir).write.parquet(output_dir)
