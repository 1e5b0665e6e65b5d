"""Search a stated set of query vectors against all vectors, block by block.

Vectors and queries are packed into blocks of a fixed number of rows. Every
query block meets every vector block in a row of its own, so the work spreads
over as many tasks as there are pairs of blocks, and each task holds two blocks.
A search function answers each pair; the best answers per query are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4096

#: (query ids, queries, vector ids, vectors) -> (position in queries, vector id, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id long, vector array<double>) without NULL ids, NULL vectors and NULL or non-finite components.

    An id that repeats counts once, with the smallest of its vectors.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    return usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def pack_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """(dims, block, ids, vectors): vectors of one length, dealt into `blocks` blocks by the hash of their id."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return vectors.groupBy(F.size("vector").alias("dims"), block.alias("block")).agg(
        F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("vector")).alias("vectors")
    )


def search_blocks(
    vectors: DataFrame, is_query: Column, k: int, search: Search, score: str, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """The k best answers of `search` per query: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    Queries are the rows of vectors (vec_id, vector) for which is_query holds.
    Only vectors as long as the query are compared.
    """
    queries = vectors.where(is_query)
    n_rows, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    row_blocks, query_blocks = (max(1, -(-n // rows_per_block)) for n in (n_rows, n_queries))
    against = pack_blocks(vectors, row_blocks).withColumn("asked", _numbers(query_blocks))
    asked = (
        pack_blocks(queries, query_blocks)
        .select("dims", F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
        .withColumn("block", _numbers(row_blocks))
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                query_ids, ids = (batch[c][i].values.to_numpy() for c in ("query_ids", "ids"))
                dims = batch["dims"][i].as_py()
                q, v = (batch[c][i].values.to_numpy().reshape(len(n), dims)
                        for c, n in (("queries", query_ids), ("vectors", ids)))
                at, found, scores = search(query_ids, q, ids, v)
                columns = [pa.array(query_ids[at]), pa.array(found), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    # few queries look small enough to broadcast, but their copies for all blocks are not
    pairs = against.join(asked.hint("merge"), ["dims", "asked", "block"]).select("dims", "ids", "vectors", "query_ids", "queries")
    answers = pairs.mapInArrow(answer, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
