"""Rank documents by quality, learned from pairs of a better and a worse one.

The model of Bradley and Terry: one document is preferred to another with a chance
that depends on the difference of their scores. The score is a weighted sum of a few
measures of style, none of which depends on the language. Labels 1 and 0 give the
pairs. Scores alone have no natural zero, so the line between good and bad is drawn
at a quantile: as many of the labelled documents fall below it as are labelled 0.

All labelled documents are learned from. Spark measures their texts and deals the
measures into blocks, each with documents of both labels. Every step of the fit adds up
what the blocks' pairs say, so only sums reach the driver. All documents are then scored
where they lie.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.runtime import materialize

#: Labelled documents in a block, about.
ROWS_PER_BLOCK = 8192
#: Documents of each label in a block, about, at least; a rare label is copied to several blocks for that.
LEAST_PER_LABEL = 64
#: Documents of the other label that each of them is compared with.
OPPONENTS = 8
#: Parts that the range of scores is cut into to find a quantile.
BINS = 1024
#: Pull of the weights towards zero, for each pair.
RIDGE = 1e-3
#: The score at the line between good and bad.
THRESHOLD = 0.3

#: Bytes of one kind count together; the last kind is everything else, such as letters beyond a-z.
KINDS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\n\r", ".,;:?'\"()-")
SYMBOLS = "".join(c for c in string.punctuation if c not in KINDS[-1])

_kind = np.full(256, len(KINDS) + 1)
for _number, _bytes in enumerate((*KINDS, SYMBOLS)):
    _kind[list(_bytes.encode())] = _number
MEASURES = len(KINDS) + 2 + 4


def measures(text: str | None) -> np.ndarray:
    """Roots of a text's shares of each kind of byte, of words like the one before and of distinct
    words, then word length and text length; all 0 for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(MEASURES)
    kinds = np.bincount(_kind[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 2) / len(data)
    repeated = sum(map(eq, words, words[1:])) / len(words)
    shares = np.sqrt([*kinds, repeated, len(set(words)) / len(words)])
    return np.append(shares, np.log1p([len(data) / len(words), len(words)]))


@dataclass
class PreferenceModel:
    """score = 1 / (1 + exp(-(weights · measures - line))), moved so that the line scores THRESHOLD."""

    weights: np.ndarray
    line: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([measures(t) for t in texts]).reshape(-1, MEASURES) @ self.weights - self.line
        return 1 / (1 + np.exp(-np.clip(found + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def deal_blocks(measured: DataFrame, n_good: int, n_bad: int, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """(block, good, bad): the measures of all documents, one after another, by label; each block has both labels.

    Documents of a label are dealt into as many groups as leave enough in each, and every
    block takes one group of each label in turn.
    """
    blocks = -(-(n_good + n_bad) // rows_per_block)
    groups = [F.lit(max(1, min(blocks, n // LEAST_PER_LABEL))).cast("long") for n in (n_good, n_bad)]
    step = F.when(F.col("quality") == 1, groups[0]).otherwise(groups[1])
    block = F.explode(F.sequence(F.pmod(F.xxhash64("doc_id"), step), F.lit(blocks - 1).cast("long"), step))
    rows = F.sort_array(F.collect_list(F.struct("doc_id", "quality", "measures"))).alias("rows")
    packed = measured.select("*", block.alias("block")).groupBy("block").agg(rows)
    of = lambda label: F.flatten(F.filter("rows", lambda r: r["quality"] == label)["measures"])
    return packed.select("block", of(1).alias("good"), of(0).alias("bad"))


def pairs_of(good: np.ndarray, bad: np.ndarray, seed: int) -> np.ndarray:
    """Better minus worse, for each document and its opponents."""
    rng = np.random.default_rng(seed)
    better = np.concatenate((np.repeat(good, OPPONENTS, axis=0), good[rng.integers(0, len(good), OPPONENTS * len(bad))]))
    worse = np.concatenate((bad[rng.integers(0, len(bad), OPPONENTS * len(good))], np.repeat(bad, OPPONENTS, axis=0)))
    return better - worse


def fit_preferences(blocks: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights that make good documents score above bad ones, by Newton's method on the logistic loss of all pairs."""
    n = len(scale)
    weights = np.zeros(n)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n + 2, n))
        for batch in batches:
            for i in range(len(batch)):
                good, bad = (batch[c][i].values.to_numpy().reshape(-1, n) for c in ("good", "bad"))
                pairs = pairs_of(good, bad, batch["block"][i].as_py() + 1) / scale
                lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
                total[:n] += (pairs * (lost * (1 - lost))[:, None]).T @ pairs
                total[n] += pairs.T @ lost
                total[n + 1] += len(pairs)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    for _ in range(25):
        tasks = blocks.mapInArrow(summed, "total array<double>").toArrow()["total"].to_pylist()
        total = np.sum(tasks, axis=0).reshape(n + 2, n)
        curve, slope = total[:n] / total[n + 1] + RIDGE * np.eye(n), total[n] / total[n + 1] - RIDGE * weights
        change = np.linalg.solve(curve, slope)
        weights = weights + change
        if np.abs(change).max() < 1e-9:
            break
    return weights / scale


def quantile_line(values: DataFrame, below: int) -> float:
    """The middle between the `below` lowest numbers of the column `value` and the others, of which there is at least one.

    Each pass counts the numbers in parts of the range and goes on with the part where the line is.
    """
    value = F.col("value")
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        part = F.least(F.floor((value - low) / (high - low) * BINS), F.lit(BINS - 1))
        counted = values.where(value.between(low, high)).groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        parts = sorted(counted.collect())
        at = 0
        while below > parts[at].n:
            below -= parts[at].n
            at += 1
        if below == parts[at].n:
            return (parts[at].high + parts[at + 1].low) / 2
        low, high = parts[at].low, parts[at].high
    return low


def train(docs: DataFrame, labels: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> PreferenceModel:
    """Learn from all docs (doc_id, text) that labels (doc_id, quality 0 or 1) mark.

    NULL ids and labels are skipped. An id with both labels counts as bad. With one
    label only every text scores its share, 0 or 1; without labels, 1.
    """
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    # texts are measured before the join, so that it never moves them
    short = docs.select("doc_id", measured("text").alias("measures"))
    rows = materialize(short.join(marked.where("quality in (0, 1)"), "doc_id"))
    each = [F.col("measures")[i] for i in range(MEASURES)]
    counts = [F.count_if(F.col("quality") == label) for label in (1, 0)]
    n_good, n_bad, *deviation = rows.agg(*counts, *map(F.stddev_pop, each)).first()
    if not n_good or not n_bad:
        return PreferenceModel(np.zeros(MEASURES), 60.0 if n_bad else -60.0)
    scale = np.array([d if d > 0 else 1.0 for d in deviation])
    weights = fit_preferences(materialize(deal_blocks(rows, n_good, n_bad, rows_per_block)), scale)
    scores = reduce(add, (m * float(w) for m, w in zip(each, weights)))
    return PreferenceModel(weights, quantile_line(rows.select(scores.alias("value")), n_bad))


def quality_column(text: str, model: PreferenceModel) -> Column:
    """Score from 0 to 1 of a text column; NULL and empty texts are scored as a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return score(text)
