"""Removal effects against a dense solution of the chain with each channel taken out."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import flat_event, flat_frame

from clickpath.config import range_preset
from clickpath.operators import markov
from clickpath.plans import journeys

SCHEMA = "path array<string>, outcome string"


def chance(moves, removed=None):
    """Chance of a conversion from the start; moves into `removed` count as losses."""
    states = sorted({s for s, _ in moves})
    at, total = {s: i for i, s in enumerate(states)}, Counter()
    for (state, _), n in moves.items():
        total[state] += n
    inner, ends = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (state, after), n in moves.items():
        if after == "conversion":
            ends[at[state]] += n / total[state]
        elif after in at and after != removed:
            inner[at[state], at[after]] += n / total[state]
    return np.linalg.solve(np.eye(len(states)) - inner, ends)[at["start"]]


@pytest.mark.parametrize("seed, loops", [(1, 2), (2, 400)])
def test_removal_effects(spark, seed, loops):
    rng = random.Random(seed)
    channels = [f"c{i} / m" for i in range(12)]
    rows = [([rng.choice(channels[: rng.randrange(1, 12)]) for _ in range(rng.randrange(1, 7))], rng.choice(["conversion", "loss", "loss"]))
            for _ in range(300)]
    rows += [(["loop / m"] * loops, "conversion"), (["never / m"], "loss")]
    counts = markov.transition_counts(spark.createDataFrame(rows, SCHEMA), F.col("path"), F.col("outcome"))
    found = {r.channel: r.removal_effect for r in markov.removal_effects(counts).collect()}
    moves = Counter(move for path, outcome in rows for move in zip(["start", *path], [*path, outcome]))
    expected = {c: 1 - chance(moves, c) / chance(moves) for c in {c for path, _ in rows for c in path}}
    assert set(found) == set(expected)
    assert max(abs(found[c] - expected[c]) for c in found) < 1e-9
    assert found["never / m"] == 0


def test_nothing_converts(spark):
    counts = markov.transition_counts(spark.createDataFrame([(["a / b"], "loss")], SCHEMA), F.col("path"), F.col("outcome"))
    assert markov.removal_effects(counts).count() == 0


def test_credit_adds_up_to_the_conversions(spark):
    def visit(device, day, source, event="page_view", **fields):
        moment = f"2025-12-{day:02d}T10:00:00"
        return flat_event(event_time=moment, user_pseudo_id=device, ep_ga_session_id=day, event_name=event,
                          treated_manual_source=source, treated_manual_medium=source and "m", **fields)

    rows = [visit("a", 3, "x"), visit("a", 5, "y", "purchase", ec_purchase_revenue=30.0), visit("b", 4, "x"), visit("b", 6, None),
            visit("c", 7, "y", "purchase", ec_purchase_revenue=12.0), visit("d", 8, None)]
    found = {r.channel: r for r in journeys.data_driven_credit(flat_frame(spark, rows), range_preset("2025-12-01", "2025-12-31")).collect()}
    # journeys: a: x > y bought; b: x lost; c: y bought; d: direct lost. Half convert, all by way of y, half of them by x.
    assert {c: round(r.removal_effect, 12) for c, r in found.items()} == {"x / m": 0.5, "y / m": 1.0, "(direct) / (none)": 0.0}
    assert sum(r.conversions for r in found.values()) == pytest.approx(2)
    assert found["y / m"].total_revenue == pytest.approx(28)
