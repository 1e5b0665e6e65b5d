"""Drop lines that many documents share.

The index holds every line found in more than one document. It is dealt into
shards; each is a minimal perfect hash over the line hashes with three compact
arrays beside it: the hashes themselves (so an unknown line never passes), the
number of documents and the largest doc_id. Documents send the hashes of their
lines to the shards and look them up in the arrays. A shard that gets more
lookups than most (a line in a third of all documents) is copied, so that
several tasks answer for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.arrow import map_batches
from clickpath.llm.minimal_hash import MinimalHash
from clickpath.runtime import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Lines in a shard's arrays, at about 25 bytes each; small tables still get LEAST_SHARDS.
SHARD_LINES = 200_000
LEAST_SHARDS = 128

SPACES = b" \t\n\r\x0b\x0c"


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> int | None:
    """Signed 64-bit hash of a line's key (stripped, A-Z in lower case); None if it is too short."""
    key = line.strip(SPACES).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    return xxhash.xxh64_intdigest(key) - (1 << 63)


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line): the distinct hashes of each row's long enough lines."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, lines = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            found = {line_hash(line, min_chars) for line in text.encode("utf-8", "surrogatepass").split(b"\n")} - {None}
            ids += [doc_id] * len(found)
            lines += found
        yield {"doc_id": ids, "line": lines}

    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return map_batches(known.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, line long")


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard over (line, documents, last_doc): shard, levels of the hash, and the three arrays."""

    def build(table: pa.Table) -> pa.Table:
        column = {name: table[name].to_numpy() for name in ("line", "documents", "last_doc")}
        hashed = MinimalHash.build(column["line"].view(np.uint64))
        order = np.argsort(hashed.slots(column["line"].view(np.uint64)))
        arrays = {name: [np.ascontiguousarray(values[order]).tobytes()] for name, values in column.items()}
        return pa.table({"shard": table["shard"][:1].cast(pa.int64()), "levels": [hashed.to_bytes()], **arrays})

    schema = "shard long, levels array<binary>, line binary, documents binary, last_doc binary"
    return lines.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, schema)


def look_up(lines: DataFrame, index: DataFrame, shards: int, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The (doc_id, line) that min_documents documents hold, one of them with a larger doc_id."""

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard) or not len(asked):
            return asked.select(["doc_id", "line"])[:0]
        held = {name: np.frombuffer(shard[name][0].as_py(), np.int64) for name in ("line", "documents", "last_doc")}
        keys, docs = asked["line"].to_numpy(), asked["doc_id"].to_numpy()
        slots = MinimalHash.from_bytes(shard["levels"][0].as_py()).slots(keys.view(np.uint64))
        known = (slots >= 0) & (held["line"][slots] == keys)
        drop = known & (held["documents"][slots] >= min_documents) & (docs < held["last_doc"][slots])
        return asked.select(["doc_id", "line"]).filter(pa.array(drop))

    asked = lines.withColumn("shard", _shard(shards))
    load = asked.groupBy("shard").agg(F.count(F.lit(1)).alias("lookups"))
    mean = load.agg(F.avg("lookups")).first()[0] or 1.0
    copies = materialize(load.select("shard", F.ceil(F.col("lookups") / F.lit(mean)).cast("int").alias("copies")))
    asked = asked.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies").cast("int"))
    copied = index.join(copies, "shard").select(
        *index.columns, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    keys = ("shard", "copy")
    return asked.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInArrow(probe, "doc_id long, line long")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, lines): the hashes of the lines that each document loses, for documents that lose any."""
    lines = materialize(document_lines(docs, min_chars))
    counted = lines.groupBy("line", "doc_id").agg(F.lit(1).alias("one")).groupBy("line")
    counts = materialize(
        counted.agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc")).where("documents > 1")
    )
    shards = max(LEAST_SHARDS, counts.count() // SHARD_LINES)
    lost = look_up(lines, build_index(counts, shards), shards, min_documents)
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines of at least min_chars characters found in min_documents documents or more.

    Lines are compared without surrounding white space and with A-Z in lower
    case. The document with the largest doc_id of those that hold a line keeps
    it, as often as it has it. Returns rows (doc, kept, n_lines, n_dropped): the
    whole row of docs as a struct, its text without the dropped lines, its
    number of lines before, and how many were dropped.

    NULL and empty texts have one empty line, and their kept text is empty. Rows
    that share a doc_id count as one document. Rows without doc_id neither count
    nor lose lines. An empty table gives an empty result.
    """
    lost = repeated_lines(docs, min_chars, min_documents).withColumnRenamed("doc_id", "_doc_id")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("_id"))
    joined = rows.join(lost, F.col("_id") == F.col("_doc_id"), "left")
    kept = _keep_lines(min_chars)(F.coalesce("doc.text", F.lit("")), F.coalesce("lines", F.array().cast("array<long>")))
    return joined.select("doc", kept.alias("k")).select("doc", "k.kept", "k.n_lines", "k.n_dropped")


def _keep_lines(min_chars: int):
    @F.arrow_udf("kept string, n_lines long, n_dropped long")
    def keep(texts: pa.Array, lost: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts.to_pylist(), lost.to_pylist()):
            n_lines.append(text.count("\n") + 1)
            if drop:
                drop = set(drop)
                lines = text.encode("utf-8", "surrogatepass").split(b"\n")
                left = [line for line in lines if line_hash(line, min_chars) not in drop]
                text = b"\n".join(left).decode("utf-8", "surrogatepass")
                n_dropped.append(len(lines) - len(left))
            else:
                n_dropped.append(0)
            kept.append(text)
        columns = [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept", "n_lines", "n_dropped"])

    return keep


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards))
