"""Frequent sequences against a search over all subsequences of small journeys."""

import itertools
import random
from collections import defaultdict

import pytest
from rows import flat_event, flat_frame

from clickpath.config import range_preset
from clickpath.plans import sequences


@pytest.mark.parametrize("support", [0.05, 0.4])
def test_all_frequent_sequences(spark, support):
    rng = random.Random(6)
    journeys = {f"d{i}": [rng.choice("aaabbcdefg") for _ in range(rng.randrange(1, 9))] for i in range(60)}
    rows = [(device, channel, (i // 2, channel, i)) for device, own in journeys.items() for i, channel in enumerate(own)]
    table = spark.createDataFrame(rows, "device string, channel string, touch struct<second: long, channel: string, number: long>")
    ordered = {d: [c for *_, c in sorted((i // 2, c, i, c) for i, c in enumerate(own))] for d, own in journeys.items()}
    expected = defaultdict(set)
    for device, own in ordered.items():
        for size in range(1, len(own) + 1):
            for chosen in itertools.combinations(range(len(own)), size):
                expected[tuple(own[i] for i in chosen)].add(device)
    expected = {s: d for s, d in expected.items() if len(d) >= max(2, support * len(journeys))}
    found = defaultdict(set)
    for r in sequences.mine_sequences(table, support).collect():
        assert r.device not in found[tuple(r.sequence)]
        found[tuple(r.sequence)].add(r.device)
    assert dict(found) == expected


def test_buyers_buy_after_the_sequence(spark):
    def visit(device, day, source, event="page_view"):
        return flat_event(event_time=f"2025-12-{day:02d}T10:00:00", user_pseudo_id=device, ep_ga_session_id=day, event_name=event,
                          treated_manual_source=source, treated_manual_medium="m")

    rows = [visit("a", 3, "x"), visit("a", 5, "y", "purchase"), visit("b", 3, "x", "purchase"), visit("b", 5, "y"), visit("c", 4, "z")]
    found = sequences.frequent_touch_sequences(flat_frame(spark, rows), range_preset("2025-12-01", "2025-12-31")).collect()
    assert {(r.sequence, r.steps, r.devices, r.buyers) for r in found} == {
        ("x / m", 1, 2, 2), ("y / m", 1, 2, 1), ("x / m > y / m", 2, 2, 1),
    }
