"""Conversation repair against a plain version; all messages are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import brute
import pytest

from clickpath.llm import conversations

MESSAGES = "conv_id long, turn long, role string, text string, place string, edit int"


def in_order(messages):
    return sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))


@pytest.fixture(scope="module")
def messages(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n\t", None, "Hi. ", "a" * 40 + ".", "b" * 40 + "?"]
    rows = []
    for conv_id in range(150):
        for turn in range(rng.randrange(0, 9) if conv_id else 400):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            row = (conv_id, rng.choice([turn, turn, turn, turn + 3, None]), role, rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rows += [(None, 0, "user", "Nobody's.")]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], MESSAGES), rows


@pytest.mark.parametrize("segment", [1, 3, 4096])
def test_cheapest_repair(messages, segment):
    table, rows = messages
    said = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said[conv_id].append((turn, role or "", text or ""))
    edits = conversations.repair_conversations(table.repartition(5), segment)
    found = {r.conv_id: r for r in conversations.repair_report(edits).collect()}
    assert set(found) == set(said)
    for conv_id, own in said.items():
        own = in_order(own)
        faults, cost, letters, repaired = brute.repaired_conversation(own)
        row = found[conv_id]
        assert ([row.blank, row.duplicate, row.truncated], row.cost, row.audit) == (faults, cost, letters)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        turns = {turn for turn, *_ in own if turn is not None}
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_edit_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], MESSAGES)
    edits = conversations.repair_conversations(table).orderBy("place", "step")
    assert [(r.edit, r.cost, r.turn, r.fault, r.role, r.text) for r in edits.collect()] == [
        ("K", 0, 0, "none", "system", "Be kind."), ("I", 2, None, None, "user", ""),
        ("K", 1, 1, "truncated", "assistant", "Hello"), ("D", 3, 1, "duplicate", None, None),
    ]


def test_no_conversations(spark):
    edits = conversations.repair_conversations(spark.createDataFrame([], MESSAGES))
    assert conversations.repair_report(edits).count() == 0


def test_long_conversation_is_dealt_in_ranges(spark):
    # small tasks would be joined again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    one = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "concat(id, '.') as text")
    placed = conversations.placed_messages(one)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = placed.selectExpr("place >> 33 as task").groupBy("task").count().collect()
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 10_000
