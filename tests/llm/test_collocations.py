"""Phrase mining against a plain version."""

import random

import brute
import numpy as np
import pytest

from clickpath.llm import collocations

DOCUMENTS = "lang string, text string, phrase string, n string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "of", "The", "it", "Ñu", "ñu", "new", "york", "city", "a|b", " ", "x\x1cy", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]

    def some_text():
        found = rng.choices(words, weights, k=rng.randrange(0, 90))
        if rng.random() < 0.4:
            found.insert(rng.randrange(len(found) + 1), "New\tYork  city")
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for w in found)

    rows = [(rng.choice(["en", "en", "de", "", None]), some_text()) for _ in range(400)]
    return rows + [("en", None), ("en", ""), ("xx", "one two"), ("en", "so so so " * 40), rows[0], rows[0]]


@pytest.mark.parametrize("block, full", [(1 << 23, 1), (300, 1 << 17)])
def test_phrases(spark, texts, monkeypatch, block, full):
    monkeypatch.setattr(collocations, "FULL_TILE", full)
    monkeypatch.setattr(collocations, "BLOCK", block)
    table = spark.createDataFrame([(*row, "p", "n") for row in texts], DOCUMENTS).repartition(3)
    for options in ({}, {"max_words": 4, "min_count": 5, "covered": 80, "top": 7}):
        found = collocations.mine_collocations(table, **options).collect()
        assert sorted(map(tuple, found)) == sorted(brute.collocations(texts, **options))


def test_full_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(2)
    first, second = (rng.zipf(1.2, 50_000) % 5000 for _ in range(2))
    pairs, counts = np.unique(np.stack((first, second)), axis=1, return_counts=True)
    for full in (1, 500, 10**9):
        monkeypatch.setattr(collocations, "FULL_TILE", full)
        found = sorted(zip(*(column.tolist() for column in collocations.count_pairs(first, second))))
        assert found == sorted(zip(*pairs.tolist(), counts.tolist()))


def test_long_texts_are_cut_between_pieces():
    text = b"one two, three four. " * 50 + b"no end " * 50
    blocks = list(collocations.text_blocks(text, 64))
    assert b"".join(blocks) == text and len(blocks) > 10
    assert all(block.endswith((b",", b".")) for block in blocks[:-1])


def test_no_texts(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
