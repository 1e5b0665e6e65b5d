"""Exact top-k search by inner product with a vector-approximation file.

Every component is quantised to one of 256 cells. Scanning the cells gives each
vector an upper and a lower bound of its score. Exact vectors are then read in
order of their upper bound, a few at a time, until the k-th best exact score is
above every bound that is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.vectors import best_of, search_blocks, usable_vectors

CELLS = 256
SCALE = 1024
READ_AT_ONCE = 64


def to_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cells uint8, low edge and cell width by dimension)."""
    low = vectors.min(axis=0).astype(np.float64)
    width = (vectors.max(axis=0) - low) / CELLS
    width[width == 0] = 1.0
    return np.minimum((vectors - low) / width, CELLS - 1).astype(np.uint8), low, width


def search_cells(k: int):
    """Search for integer vectors: the k highest inner products per query, the query's own id left out."""

    def search(query_ids, queries, ids, vectors):
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
        cells, low, width = to_cells(vectors)
        q = queries.astype(np.float64)
        middle = q @ (low + width / 2) + 0.0
        slack = np.abs(q) @ (width / 2) * (1 + 1e-9) + 1e-3
        places = cells.astype(np.float64)
        found = [[], [], []]
        for at in range(len(queries)):
            upper = places @ (q[at] * width) + middle[at] + slack[at]
            upper[ids == query_ids[at]] = -np.inf
            # the k-th best lower bound rules out most vectors before any is read
            certain = min(k, int(np.count_nonzero(ids != query_ids[at])))
            if certain > 0:
                least = np.partition(upper, len(upper) - certain)[len(upper) - certain] - 2 * slack[at]
                order = np.flatnonzero((upper >= least) & (upper > -np.inf))
            else:
                order = np.flatnonzero(upper > -np.inf)
            order = order[np.argsort(-upper[order], kind="stable")]
            read, scores = order[:0], np.zeros(0, np.int64)
            for start in range(0, len(order), READ_AT_ONCE):
                if len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > upper[order[start]]:
                    break
                more = order[start : start + READ_AT_ONCE]
                read, scores = np.append(read, more), np.append(scores, vectors[more] @ queries[at])
            best = best_of(scores, ids[read], k)
            for column, values in zip(found, (np.full(len(best), at), ids[read][best], scores[best])):
                column.append(values)
        return tuple(np.concatenate([*c, np.zeros(0, np.int64)]) for c in found)

    return search


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k highest integer inner products of each query: query_id, rank, vec_id, score (long).

    A component x counts as floor(scale * x). is_query picks the queries by
    vec_id; a query is compared with every other id. Fewer candidates than k
    are all returned. Rows with a NULL id, a NULL vector or a NULL or non-finite
    component take no part, nor do vectors of another length than the query's.
    An id that repeats counts once. Exact while the products of a pair add up to
    less than 2**53.
    """
    usable = usable_vectors(vectors, vec_id, vector)
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_blocks(whole, is_query, k, search_cells(k), "long")
