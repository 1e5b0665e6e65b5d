"""Approximate nearest neighbours with a permutation index.

A vector is described by its nearest pivots in order. Close vectors see the
pivots in a similar order. Each pivot has an inverted file of the vectors that
list it, with its place in their lists. A query walks the files of its own
nearest pivots, which adds up the footrule distance between the two lists for
every vector met there. The vectors with the smallest footrule are reranked by
their exact inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.vectors import best_of, search_blocks, usable_vectors

#: Pivots come from a sample of this many rows at most; every row is indexed.
PIVOTS = 384
LISTED = 96
#: Part of a block that is reranked, and the least number of vectors.
RERANKED = 0.35
LEAST_RERANKED = 256


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Up to `pivots` distinct vectors of the most common length, the first by the hash of their components."""
    usual = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if usual is None:
        return np.zeros((0, 0))
    rows = vectors.where(F.size("vector") == usual.dims).select(F.xxhash64("vector").alias("h"), "vector").distinct()
    return np.array([r.vector for r in rows.orderBy("h", "vector").limit(pivots).collect()], np.float64)


def pivot_lists(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """The numbers of each vector's `listed` nearest pivots, nearest first."""
    nearness = vectors @ pivots.T
    listed = min(listed, len(pivots))
    top = np.argpartition(-nearness, listed - 1, axis=1)[:, :listed]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(nearness, top, 1), axis=1, kind="stable"), 1)


class PivotFiles:
    """Inverted files of a block: for each pivot the vectors that list it and its place there."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, listed: int):
        lists = pivot_lists(vectors, pivots, listed)
        self.size, self.listed = lists.shape
        order = np.argsort(lists, axis=None, kind="stable")
        self.members, self.places = np.divmod(order, self.listed)
        self.starts = np.searchsorted(lists.ravel()[order], np.arange(len(pivots) + 1))

    def footrule(self, query_list: np.ndarray) -> np.ndarray:
        """Footrule distance of each vector's list to the query's; a pivot that isn't listed has the place after the last."""
        files = [slice(self.starts[p], self.starts[p + 1]) for p in query_list]
        members = np.concatenate([self.members[f] for f in files])
        # what a listed pivot saves against one that isn't
        saved = [self.listed - at - np.abs(self.places[f] - at) for at, f in enumerate(files)]
        unlisted = self.listed * (self.listed + 1) // 2
        return unlisted - np.bincount(members, np.concatenate(saved), self.size)


def search_pivots(pivots: np.ndarray, k: int, listed: int, reranked: float):
    """Search for double vectors: the k highest inner products among those with the smallest footrule."""

    def search(query_ids, queries, ids, vectors):
        if pivots.shape[1:] != vectors.shape[1:] or len(ids) <= LEAST_RERANKED:
            near_rows = [np.arange(len(ids))] * len(queries)
        else:
            files = PivotFiles(vectors, pivots, listed)
            depth = min(len(ids), max(LEAST_RERANKED, int(reranked * len(ids))))
            lists = pivot_lists(queries, pivots, listed)
            near_rows = (np.argpartition(files.footrule(q), depth - 1)[:depth] for q in lists)
        found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        for at, near in enumerate(near_rows):
            near = near[ids[near] != query_ids[at]]
            # one fixed order of additions, so that equal vectors tie
            scores = np.einsum("ij,j->i", vectors[near], queries[at], optimize=False)
            best = best_of(scores, ids[near], k)
            for column, values in zip(found, (np.full(len(best), at), ids[near][best], scores[best])):
                column.append(values)
        return tuple(np.concatenate(c) for c in found)

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    pivots: int = PIVOTS,
    listed: int = LISTED,
    reranked: float = RERANKED,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The k nearest found for each query by inner product: query_id, rank, vec_id, score (double).

    is_query picks the queries by vec_id; a query is compared with every other
    id, ties go to the smaller one. Scores are inner products of the original
    vectors in double precision. Vectors that are NULL, zero or hold NULL or
    non-finite components take no part; an id that repeats counts once. Blocks
    of up to LEAST_RERANKED vectors, and vectors of another length than the
    pivots, are compared in full.
    """
    usable = usable_vectors(vectors, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    chosen = choose_pivots(usable, pivots)
    return search_blocks(usable, is_query, k, search_pivots(chosen, k, listed, reranked), "double")
