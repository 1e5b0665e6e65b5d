"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its distinct words and the beginnings of its words, hashed.
Besides a weight per term the machine has a short vector per term, whose inner
products weigh pairs of terms: an insult beside a group's name can count for
more than the two apart.

The machine learns from a bounded sample of labelled texts, on the driver. Spark
counts the terms and chooses those that tell the labels apart; only these reach
the driver. All texts are then scored where they lie.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.runtime import materialize

#: Labelled texts of each label that the machine learns from, at most.
SAMPLE_PER_LABEL = 6000
TERM_BITS = 24
#: Word beginnings of these lengths are terms, so inflected and compound forms count together.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Every term of at least this strength has a weight; chance gives it to about one term in 16,000.
CLEAR = 16.0
#: The least number of sampled texts that have a term with a weight.
LEAST_TEXTS = 2
FACTORS = 8
EPOCHS = 6
BATCH = 128
#: Steps of the fit at least; a few texts are gone through more often for that.
LEAST_STEPS = 18
STEP = 0.02
DECAY = 1e-3
THRESHOLD = 0.7

WORDS = re.compile(r"[^\W_]+")


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's words and word beginnings, A-Z and all other letters in lower case."""
    words = set(WORDS.findall((text or "").lower()))
    terms = words | {word[:n] + "^" for word in words for n in BEGINNINGS}
    hashes = np.fromiter((xxhash.xxh32_intdigest(t) for t in terms), np.uint32, len(terms))
    return np.unique(hashes >> np.uint32(32 - TERM_BITS)).astype(np.int32)


@dataclass
class FactorizationMachine:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of texts given the positions of their terms; also the texts' sums of factors."""
        text = np.repeat(np.arange(len(starts)), sizes)
        factors = self.factors[features]
        sums = np.zeros((len(starts), self.factors.shape[1]))
        np.add.at(sums, text, factors)
        own = np.bincount(text, (factors**2).sum(1) / 2, len(starts))
        linear = np.bincount(text, self.weights[features], len(starts))
        return self.bias + linear + (sums**2).sum(1) / 2 - own, sums

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        terms = hashed_terms(text)
        at = np.searchsorted(self.terms, terms)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms] if len(self.terms) else at[:0]
        factors = self.factors[at]
        pairs = (factors.sum(0) ** 2 - (factors**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def choose_terms(rows: DataFrame, clear: float = CLEAR) -> np.ndarray:
    """The terms whose share of rows (toxic, terms) clearly differs between the labels, by the chi-square statistic.

    Their number has no limit of its own: it grows with the insults that the labels show.
    """
    share = F.lit(rows.agg(F.avg("toxic")).first()[0])
    found = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = found.agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= LEAST_TEXTS)
    strength = F.pow(F.col("toxic") - F.col("texts") * share, 2) / (F.col("texts") * share * (1 - share))
    return np.array(sorted(r.term for r in counts.where(strength >= clear).select("term").collect()), np.int32)


def fit(terms: np.ndarray, positions: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Fit the machine by AdaGrad on the logistic loss, from each text's positions in terms and its label.

    A text of the rarer label counts for as much as the square root of the
    labels' ratio.
    """
    ratio = np.sqrt((1 - labels.mean()) / labels.mean())
    importance = np.where(labels == 1, max(ratio, 1), max(1 / ratio, 1))
    rng = np.random.default_rng(seed)
    machine = FactorizationMachine(terms, 0.0, np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS)))
    seen = [1e-8, np.full(len(terms), 1e-8), np.full((len(terms), FACTORS), 1e-8)]
    batches = -(-len(positions) // BATCH)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // batches))):
        order = rng.permutation(len(positions))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            sizes = np.array([len(positions[r]) for r in rows])
            features = np.concatenate([positions[r] for r in rows])
            logits, sums = machine.logits(features, np.cumsum(sizes) - sizes, sizes)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) * importance[rows]
            each = np.repeat(error, sizes)
            slopes = [error.sum(), DECAY * len(rows) * machine.weights, DECAY * len(rows) * machine.factors]
            slopes[1] = slopes[1] + np.bincount(features, each, len(terms))
            pair = each[:, None] * (np.repeat(sums, sizes, axis=0) - machine.factors[features])
            np.add.at(slopes[2], features, pair)
            seen = [total + slope**2 for total, slope in zip(seen, slopes)]
            steps = [STEP * slope / np.sqrt(total) for slope, total in zip(slopes, seen)]
            machine.bias -= float(steps[0])
            machine.weights -= steps[1]
            machine.factors -= steps[2]
    return machine


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> FactorizationMachine:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Of each label the first `sample` ids by hash are used. NULL ids and labels
    are skipped. An id with both labels counts as toxic. With one label only
    every text scores its share, 0 or 1; without labels, 0.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    parts = [marked.where(F.col("toxic") == label).orderBy(*order).limit(sample) for label in (0, 1)]

    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_terms(t.as_py()) for t in texts], pa.list_(pa.int32()))

    # the ids and labels of 2 * sample texts: a bounded table
    chosen = docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id")
    rows = materialize(chosen.select("doc_id", "toxic", terms("text").alias("terms")))
    seen = [r.toxic for r in rows.select("toxic").distinct().collect()]
    if len(seen) < 2:
        bias = 30.0 if seen == [1] else -30.0
        return FactorizationMachine(np.zeros(0, np.int32), bias, np.zeros(0), np.zeros((0, FACTORS)))
    weighed = choose_terms(rows)

    @F.arrow_udf("array<int>")
    def positions(found: pa.Array) -> pa.Array:
        places = [np.flatnonzero(np.isin(weighed, t.values.to_numpy())).astype(np.int32) for t in found]
        return pa.array(places, pa.list_(pa.int32()))

    table = rows.select("doc_id", "toxic", positions("terms").alias("at")).toArrow().sort_by("doc_id")
    return fit(weighed, [t.values.to_numpy() for t in table["at"]], table["toxic"].to_numpy().astype(np.float64))


def toxicity_column(text: str, machine: FactorizationMachine) -> Column:
    """Score from 0 to 1 of a text column; NULL and empty texts get the machine's score without terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([machine.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of docs, all columns kept, whose text scores below threshold."""
    rows = docs.select(F.struct("*").alias("doc"), toxicity_column("text", machine).alias("score"))
    return rows.where(F.col("score") < threshold).select("doc.*")
