"""Turn raw documents into a mix of token sequences for training, stage by stage.

Toxic documents go first, then lines that many documents share, then
near-duplicates. What is left is mixed to the sources' target weights and
encoded. Every stage's result is stored as Parquet in the shared folder and read
by the next, so a lost executor costs no more than a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import byte_pairs, jobs, lines, mixing, simhash, toxicity
from clickpath.runtime import new_run_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a machine that learns from the labels table."""
    machine = jobs.train_toxicity(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, machine)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many of them share; n_chars follows the text."""
    kept = lines.dedup_lines(docs)
    shorter = F.col("doc").withField("text", F.col("kept")).withField("n_chars", F.length("kept").cast("long"))
    return kept.select(F.when(F.col("n_dropped") > 0, shorter).otherwise(F.col("doc")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens, ids, and whether the ids decode to the text again (NULL text: to nothing)."""
    vocabulary = jobs.rank_file()
    ids = docs.select("doc_id", "source", "text", byte_pairs.encode_column("text", vocabulary).alias("ids"))
    intact = byte_pairs.decode_column("ids", vocabulary) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte pairs", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the stored result of the last."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
