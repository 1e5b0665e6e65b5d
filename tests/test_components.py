"""Connected components against a brute-force search."""

import random

from clickpath.operators import components


def brute(pairs):
    near = {}
    for a, b in pairs:
        for x, y in ((a, b), (b, a)):
            if x is not None:
                near.setdefault(x, set()).update({y} - {None})
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def labels(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in components.connected_components(edges, "a", "b").collect()}


def test_chain_star_loops_repeats_and_nulls(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(50, 80)]
    pairs = chain + star + star + [(3, 3), (5, None), (None, None), (200, 140)]
    assert labels(spark, pairs) == brute(pairs)


def test_random_graph(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    assert labels(spark, pairs) == brute(pairs)


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda links: rounds.append(1) or step(links))
    pairs = [(i, i + 1) for i in range(200)]
    assert set(labels(spark, pairs).values()) == {0}
    assert len(rounds) <= 12


def test_no_edges(spark):
    assert labels(spark, []) == {}
