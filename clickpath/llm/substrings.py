"""Remove passages that an earlier document already has.

A passage is a window of `window` consecutive words. Hashing every window of
every document would shuffle the whole corpus many times over, so windows are
found in two steps:

1. Anchors. Shorter runs of words are hashed only at positions whose remainder
   modulo PERIOD is in COVER. Every difference modulo PERIOD occurs between two
   members of COVER, so two documents that share a whole window, wherever it
   starts in each, also share an anchor inside it.
2. Extension. Only windows around an anchor that two documents share are
   hashed in full, and the smallest doc_id of each decides.

Rows for one hash first meet in the task that reads them: documents that lose
there, or that find a partner there, are settled on the spot, and one row per
task goes on. A passage in a third of all documents therefore never piles up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.arrow import map_batches

WINDOW = 50
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

#: Words hashed at once: bounds the memory that a very long text takes.
BLOCK_WORDS = 1 << 16
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to size - 1, modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, INVERSE)):
            table = np.full(2 * size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:size], _powers[1][:size]


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hash of each run of `length` words, by its first word; equal runs have equal hashes anywhere."""
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(words) - length + 1, BLOCK_WORDS):
        data = np.frombuffer(b" ".join(words[at : at + BLOCK_WORDS + length - 1]), np.uint8)
        powers, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers[:-1], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))
        first, last = starts[: len(starts) - length + 1], ends[length - 1 :]
        found.append((sums[last] - sums[first]) * inverse[first])
    return np.concatenate(found)


def anchor_positions(n_words: int, window: int = WINDOW) -> np.ndarray:
    """Starts of the anchors of a text: those in COVER modulo PERIOD, as far as an anchor fits."""
    at = np.arange(max(0, n_words - (window - PERIOD + 1) + 1))
    return at[np.isin(at % PERIOD, COVER)]


def near_anchor(n_windows: int, anchors: np.ndarray) -> np.ndarray:
    """Whether each window has one of the anchors inside it."""
    marks = np.zeros(n_windows + 1, np.int64)
    np.add.at(marks, np.clip(anchors - PERIOD + 1, 0, n_windows), 1)
    np.add.at(marks, np.clip(anchors + 1, 0, n_windows), -1)
    return np.cumsum(marks)[:-1] > 0


def _settle(hashes: list[np.ndarray], docs: list[int], first_stays: bool) -> dict:
    """Rows (slot, hash, doc_id) of one batch; rows whose slot isn't their hash are settled.

    With first_stays, a hash is settled for all its documents in the batch but
    the one with the smallest id; otherwise for all, if there are several. One
    row per hash has the hash as slot and meets the other batches' rows there.
    """
    doc = np.repeat(np.array(docs, np.int64), [len(h) for h in hashes])
    hashed = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    order = np.lexsort((doc, hashed))
    doc, hashed = doc[order], hashed[order]
    new_hash = np.append(True, hashed[1:] != hashed[:-1])[: len(hashed)]
    new_pair = new_hash | np.append(True, doc[1:] != doc[:-1])[: len(hashed)]
    doc, hashed, new_hash = doc[new_pair], hashed[new_pair], new_hash[new_pair]
    settled = ~new_hash
    if not first_stays:
        settled |= np.append(~new_hash[1:], False)[: len(hashed)]
    mixed = (hashed[settled] ^ (doc[settled].view(np.uint64) * np.uint64(BASE))) * np.uint64(INVERSE) + np.uint64(1)
    return {
        "slot": np.concatenate((hashed[new_hash], mixed)).view(np.int64),
        "hash": np.concatenate((hashed[new_hash], hashed[settled])).view(np.int64),
        "doc_id": np.concatenate((doc[new_hash], doc[settled])),
    }


ROWS = "slot long, hash long, doc_id long"


def shared_anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, anchors): the hashes of each document's anchors that another document has too."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        hashes = []
        for text in batch["text"]:
            words = split_words(text.as_py())
            hashes.append(run_hashes(words, window - PERIOD + 1)[anchor_positions(len(words), window)])
        yield _settle(hashes, batch["doc_id"].to_pylist(), first_stays=False)

    slot = Window.partitionBy("slot")
    found = map_batches(docs, rows, ROWS).select(
        "hash", "doc_id", (F.col("slot") != F.col("hash")).alias("settled"),
        (F.min("doc_id").over(slot) != F.max("doc_id").over(slot)).alias("shared"),
    )
    return found.where("settled or shared").groupBy("doc_id").agg(F.collect_list("hash").alias("anchors"))


def earlier_windows(docs: DataFrame, anchors: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, windows): the hashes of each document's windows that start in one with a smaller doc_id.

    Documents without shared anchors are left out in Python, not by the join:
    as a left join it can share its shuffle of the texts with dedup_substrings.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        hashes, ids = [], []
        for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["anchors"]):
            if not shared.is_valid or not text.is_valid:
                continue
            ids.append(doc_id.as_py())
            words = split_words(text.as_py())
            at = anchor_positions(len(words), window)
            own = run_hashes(words, window - PERIOD + 1)[at].view(np.int64)
            windows = run_hashes(words, window)
            hashes.append(windows[near_anchor(len(windows), at[np.isin(own, shared.values.to_numpy())])])
        yield _settle(hashes, ids, first_stays=True)

    joined = docs.join(anchors, "doc_id", "left").select("doc_id", "text", "anchors")
    found = map_batches(joined, rows, ROWS).select(
        "hash", "doc_id", (F.col("slot") != F.col("hash")).alias("settled"),
        F.min("doc_id").over(Window.partitionBy("slot")).alias("first_id"),
    )
    return (
        found.where("settled or first_id < doc_id").groupBy("doc_id").agg(F.collect_list("hash").alias("windows"))
    )


def _keep_words(window: int):
    @F.arrow_udf("kept string, n_words long, n_removed long")
    def keep(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, gone in zip(texts, removed):
            words = split_words(text.as_py() or "")
            n_words.append(len(words))
            if gone.is_valid:
                starts = np.flatnonzero(np.isin(run_hashes(words, window).view(np.int64), gone.values.to_numpy()))
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + window, -1)
                stays = np.cumsum(marks)[:-1] == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        columns = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept", "n_words", "n_removed"])

    return keep


def dedup_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word inside a window of `window` words that also starts in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared as they
    are; windows are judged on the input, not on what is left. docs needs
    doc_id and text; returns doc_id, kept (the words left, joined by a space),
    n_words and n_removed for every row. NULL, empty and short texts lose
    nothing. Rows that share a doc_id don't affect each other, but each loses
    what a smaller doc_id has. Rows without doc_id neither lose nor claim words.
    Windows are compared by 64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"window must be {PERIOD} or more")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = rows.where("doc_id is not null and text is not null")
    gone = earlier_windows(rows, shared_anchors(known, window), window)
    return (
        rows.join(gone, "doc_id", "left")
        .select("doc_id", _keep_words(window)("text", "windows").alias("k"))
        .select("doc_id", "k.kept", "k.n_words", "k.n_removed")
    )
