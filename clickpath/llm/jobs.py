"""Runnable corpus jobs over a folder of tables (<name>.parquet).

Each function takes a SparkSession and the folder and returns one row per
document, page or answer over the whole table, with digests in place of long
texts so that results can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import (
    byte_pairs,
    collocations,
    exact_search,
    lines,
    mixing,
    permutation_index,
    quality,
    secrets,
    simhash,
    substrings,
    toxicity,
    url_filter,
)
from clickpath.runtime import new_run_dir, tune_session

URL_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    tune_session(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary, from TOKENIZER_DIR unless a folder is given."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def held_out(doc_id: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """Whether a document is kept from learning: one part of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    return toxicity.train(docs, labels.where(~held_out()))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    mix = mixing.mix_report(read(spark, root, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    groups = simhash.near_duplicates(read(spark, root, "documents"))
    hexadecimal = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    kept = substrings.dedup_substrings(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    return exact_search.exact_top_k(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's address."""
    judged = url_filter.filter_urls(read(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "block_score")


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return permutation_index.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that many share."""
    kept = lines.dedup_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a ledger of its own for this run."""
    found = secrets.scan_secrets(read(spark, root, "documents"), new_run_dir(spark, "secret_ledger"))
    kinds = ("assign", "access", "hex")
    base = F.filter("findings", lambda f: f["kind"].isin(*kinds))
    counts = [secrets.count_kind(kind).alias(f"n_{kind}") for kind in kinds]
    return found.withColumn("base", base).select(
        "doc_id", *counts, F.sha2(secrets.spans("base"), 256).alias("base_sha256"), secrets.spans().alias("spans")
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return encoded(read(spark, root, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    vocabulary = rank_file()
    ids = docs.select("doc_id", byte_pairs.encode_column("text", vocabulary).alias("ids"))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_column("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read(spark, root, "documents")
    machine = train_toxicity(docs, read(spark, root, "labels"))
    scores = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_column("text", machine).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def phrase_table(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two or three words in each language."""
    return collocations.mine_collocations(read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is kept from learning."""
    docs, kept_out = read(spark, root, "documents"), held_out(parts=5, part=0)
    model = quality.train(docs, read(spark, root, "labels").where(~kept_out))
    scores = docs.select("doc_id", kept_out.alias("held_out"), quality.quality_column("text", model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))
