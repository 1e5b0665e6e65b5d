"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

1. Fingerprint: every shingle of a few words votes with its 64-bit hash; a bit
   is set if more than half of the shingles set it.
2. Distinct fingerprints stand for their documents, so exact copies cost one
   entry. Two fingerprints that differ in at most `max_bits` bits agree in some
   choice of whole bit blocks. For each choice the fingerprints form a binary
   trie whose first levels are the chosen blocks; Spark deals out its subtrees.
3. Inside a subtree node pairs are walked together, from the subtree's root
   with itself down to the leaves, adding up differing bits and dropping a pair
   once they exceed the budget. Linked fingerprints are merged as they are
   found, so a task returns one link per fingerprint, not all pairs.
4. Large subtrees (groups of near copies) are cut into parts, and every two
   parts meet in a task of their own.
5. Connected components over the links name each group by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.components import connected_components
from clickpath.runtime import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 5
BITS = 64
SEED = 42
#: Fingerprints of a subtree that one task takes, as a multiple of the root of the subtree's size.
PART_SCALE = 16
#: Node pairs walked at once and shingles counted at once: bounds a task's memory.
FRONTIER = 200_000
VOTES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; 0 without words, the hash of all words if there are fewer than a shingle's."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(last), VOTES_AT_ONCE):
        ranges = zip(starts[at : at + VOTES_AT_ONCE].tolist(), last[at : at + VOTES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in ranges], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


def block_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """Masks of all choices of blocks - max_bits blocks; close fingerprints agree under one of them."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(whole, blocks - max_bits)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within max_bits of each other, directly or by steps."""
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    masks = block_masks(max_bits, blocks)
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("tree"), F.lit(m).alias("mask")) for i, m in enumerate(signed)])
    leaves = prints.select("fingerprint", F.explode(choices).alias("c")).select(
        "fingerprint", "c.tree", F.col("fingerprint").bitwiseAND(F.col("c.mask")).alias("node")
    )
    sizes = leaves.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("leaves")).where("leaves > 1")
    parts = F.ceil(F.sqrt("leaves") / PART_SCALE).cast("int")
    grouped = leaves.join(sizes.select("tree", "node", parts.alias("parts")), ["tree", "node"])
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # two parts together also compare each part with itself
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: (o != F.col("part")) | (F.col("parts") == 1))
    meetings = F.transform(
        others, lambda o: F.struct(F.least("part", o).alias("low"), F.greatest("part", o).alias("high"))
    )
    units = (
        grouped.withColumn("part", part)
        .select("fingerprint", "tree", "node", F.explode(meetings).alias("m"))
        .select("fingerprint", F.xxhash64("tree", "node", "m.low", "m.high").alias("unit"))
    )
    dealt = units.repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(_trie_walker(max_bits), "a long, b long").distinct()


def _trie_walker(max_bits: int):
    """Walk the subtrees (units) of a sorted partition, many small ones at a time."""

    def links(units: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(units)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(units)]))
        order = np.lexsort((prints, units))
        prints = prints[order]
        root = join_tries(prints, starts, ends, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        a, b = prints[linked].view(np.int64), prints[root[linked]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            held.append((batch["unit"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)))
            if sum(len(h[0]) for h in held) >= FRONTIER:
                columns = [np.concatenate(c) for c in zip(*held)]
                whole = int(np.searchsorted(columns[0], columns[0][-1]))  # the last unit may go on
                if whole:
                    yield links(*(c[:whole] for c in columns))
                held = [tuple(c[whole:] for c in columns)]
        if held and len(held[0][0]):
            yield links(*(np.concatenate(c) for c in zip(*held)))

    return walk


def join_tries(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """Self-join of several tries: for each fingerprint the position of the first one it is connected to.

    A trie is a sorted run prints[start:end]; a node is a run of equal first
    bits. Pairs of nodes are split bit by bit from the top, in blocks of
    FRONTIER pairs, the deepest first, so memory stays bounded.
    """
    parent = np.arange(len(prints))
    ones: dict[int, np.ndarray] = {}  # by depth: how many of the first fingerprints have a one there
    stack = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        same_leaf = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1)
        pairs = pairs[:, ~same_leaf]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        _merge(parent, a[near], b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            bit = (prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int32))).astype(np.int32)
        split = [pairs[k + 1] - (ones[depth][pairs[k + 1]] - ones[depth][pairs[k]]) for k in (0, 2)]
        sides = [((pairs[k], split[i]), (split[i], pairs[k + 1])) for i, k in enumerate((0, 2))]
        twins = pairs[0] == pairs[2]  # a node with itself: one of the two mixed pairs is enough
        below = []
        for x in (0, 1):
            for y in (0, 1):
                child = np.stack([*sides[0][x], *sides[1][y], pairs[4] + (x != y)])
                keep = (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= max_bits)
                below.append(child[:, keep & ~twins if (x, y) == (1, 0) else keep])
        stack.append((depth + 1, np.concatenate(below, axis=1)))
    return parent


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the ends of all links; parent always holds roots."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, above := parent[parent]):
            parent[:] = above


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS
) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, text_hash, fingerprint (long) and component_id.

    component_id is the smallest doc_id that links of at most max_bits
    differing bits reach. NULL, empty and blank texts have fingerprint zero and
    link like any other. Repeated rows share a component. A row without doc_id
    gets its component but names none, unless no row of it has an id. Further
    columns of docs are ignored.
    """
    prints = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            fingerprint_column("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(distinct, max_bits, blocks), "a", "b")
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep one row of docs of every group of near_duplicates: that of the smallest doc_id, all columns kept.

    Rows without an id go first if their group has any other row.
    """
    groups = near_duplicates(docs, **settings)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    group = F.coalesce("component_id", "fingerprint")  # a group without any id
    kept = (
        groups.groupBy(group, F.col("component_id").isNull())
        .agg(F.min(order).alias("kept"))
        .select(F.xxhash64("kept.no_id", "kept.doc_id", "kept.text_hash").alias("row_key"))
    )
    keyed = docs.select(
        F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")).alias("row_key")
    )
    repeats = Window.partitionBy("row_key").orderBy(F.lit(0))
    numbered = keyed.join(kept, "row_key").withColumn("repeat", F.row_number().over(repeats))
    return numbered.where(F.col("repeat") == 1).select("doc.*")
