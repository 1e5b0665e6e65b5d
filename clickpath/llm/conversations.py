"""Repair the turn order of conversations with the cheapest edits.

A repaired conversation is empty, or it is user and assistant in turn, ending
with the assistant, after at most one system message. Each message is kept, given
another role or deleted, and empty messages are inserted where one is missing.

What a conversation still needs depends on four states only: nothing said yet, or
the last speaker. So a run of messages is summed up by its cheapest cost from each
state to each other. Hirschberg's method finds the edits from such sums: cost
vectors from the start and from the end meet in the middle, the best state there
splits the work in two, and each half is treated alike, down to single messages.

Long conversations are cut into segments of messages. The method first settles
the states between segments, then every segment is repaired on its own. What one
task holds is a segment, or 150 bytes for each segment of a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.arrow import arrow_type, row_function
from clickpath.runtime import materialize

SEGMENT = 4096

START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next, and so whose message an insertion adds.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Faults in the order in which the first one counts, by code.
FAULTS = ("none", "truncated", "blank", "duplicate")
KEEP, DELETE, INSERT, REROLE, TRUNCATED = 0, 3, 2, 2, 1

SPACES = " \t\n\x0b\x0c\r"

#: (from state, to state) → cost and what it ranks by among equal costs
Step = dict[tuple[int, int], tuple[float, object]]


@lru_cache(maxsize=None)
def message_step(initial: str, fault: int) -> Step:
    """Cheapest edits of one message from state to state, as (cost, letters); insertions come before the message."""
    step: Step = {}
    for first in range(4):
        state, cost, letters = first, 0, ""
        while len(letters) < 3:
            moves = [(state, DELETE, "D")]
            if fault < FAULTS.index("blank"):
                spoken = INITIALS.get(initial)
                if spoken == NEXT[state] or (spoken == SYSTEM and state == START):
                    moves.append((spoken, KEEP + fault * TRUNCATED, "K"))
                moves.append((NEXT[state], REROLE + fault * TRUNCATED, "R"))
            for last, price, letter in moves:
                found = (cost + price, letters + letter)
                step[first, last] = min(step.get((first, last), found), found)
            state, cost, letters = NEXT[state], cost + INSERT, letters + "I"
    return step


def ahead(steps: list[Step], vector: dict[int, tuple[float, int]]) -> dict[int, tuple[float, int]]:
    """(cost, rank) of each state after the steps; ranks order the states' cheapest edits so far by their letters.

    Edits that end in different states differ before either ends, so ranks alone
    compare them, however long they are.
    """
    for step in steps:
        best: dict = {}
        for (first, last), (price, letters) in step.items():
            if first in vector:
                cost, rank = vector[first]
                found = (cost + price, rank, letters)
                best[last] = min(best.get(last, found), found)
        order = sorted(best, key=lambda state: best[state][1:])
        vector = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return vector


def back(steps: list[Step], last: int) -> list[float]:
    """Cost from each state through the steps to the last state."""
    costs = [0.0 if state == last else math.inf for state in range(4)]
    for step in reversed(steps):
        before = [math.inf] * 4
        for (first, then), (price, _) in step.items():
            before[first] = min(before[first], price + costs[then])
        costs = before
    return costs


def crossings(steps: list[Step], first: int, last: int) -> list[int]:
    """The state after each step on the cheapest way from first to last, ties to the least letters."""
    if len(steps) == 1:
        return [last]
    middle = len(steps) // 2
    reached, left = ahead(steps[:middle], {first: (0, 0)}), back(steps[middle:], last)
    state = min(reached, key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return crossings(steps[:middle], first, state) + crossings(steps[middle:], state, last)


@lru_cache(maxsize=1 << 14)
def segment_step(messages: tuple[tuple[str, int], ...]) -> list[tuple[int, int, int, int]]:
    """A segment's sum: (from, to, cost, rank) for each way through it."""
    steps = [message_step(*m) for m in messages]
    ways = ((first, ahead(steps, {first: (0, 0)})) for first in range(4))
    return [(first, last, cost, rank) for first, found in ways for last, (cost, rank) in found.items()]


def closing(state: int) -> int:
    """How many insertions end a conversation that stops in this state."""
    return {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[state]


def segment_states(sums: list[list[tuple[int, int, int, int]]]) -> list[int]:
    """The state after each segment of a whole conversation."""
    steps = [{(first, last): (cost, rank) for first, last, cost, rank in s} for s in sums]
    reached = ahead(steps, {START: (0, 0)})
    last = min(reached, key=lambda s: (reached[s][0] + INSERT * closing(s), reached[s][1]))
    return crossings(steps, START, last)


@lru_cache(maxsize=1 << 14)
def segment_edits(messages: tuple[tuple[str, int], ...], first: int, last: int, ends: bool) -> list[list[dict]]:
    """Per message the edits, in order, that lead through a segment; the last of a conversation gets its closing."""
    steps = [message_step(*m) for m in messages]
    edits, state = [], first
    for (_, fault), step, then in zip(messages, steps, crossings(steps, first, last)):
        own = []
        for letter in step[state, then][1]:
            state = state if letter == "D" else NEXT[state] if letter in "IR" else then
            own.append(_edit(letter, state, fault))
        edits.append(own)
    if ends:
        for _ in range(closing(state)):
            state = NEXT[state]
            edits[-1].append(_edit("I", state, 0))
    return edits


def _edit(letter: str, state: int, fault: int) -> dict:
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
    cost = price + (TRUNCATED if letter in "KR" and fault else 0)
    return {"edit": letter, "cost": cost, "new_role": ROLES[state] if letter in "IR" else None}


SUM = "array<struct<first: int, last: int, cost: long, rank: int>>"
EDITS = "array<array<struct<edit: string, cost: long, new_role: string>>>"


def _sum_up(messages: list[dict]) -> list[dict]:
    return [dict(zip(("first", "last", "cost", "rank"), way)) for way in segment_step(_codes(messages))]


def _settle(sums: list[list[dict]]) -> list[int]:
    return segment_states([[tuple(way.values()) for way in ways] for ways in sums])


def _repair(messages: list[dict], first: int, last: int, ends: bool) -> list[list[dict]]:
    return segment_edits(_codes(messages), first, last, ends)


def _codes(messages: list[dict]) -> tuple[tuple[str, int], ...]:
    return tuple((m["initial"], m["fault"]) for m in messages)


def _said() -> Column:
    return F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("said")


def placed_messages(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, place, initial, fault code, said): narrow rows; place gives each conversation's order.

    Ranges of the order, not conversations, are dealt to tasks, so one that holds
    most messages is spread over many.
    """
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("none")
    order = ("conv_id", "turn", "role", "head")
    rows = messages.select(
        "conv_id", "turn", "role", F.left("text", F.lit(32)).alias("head"), fault.alias("fault"), _said()
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "said")
    placed = materialize(rows.withColumn("place", F.monotonically_increasing_id()))
    # a place is unique, so this join has no hot key however often a text is repeated
    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    seen = F.when((F.col("fault") != "blank") & F.col("new").isNull(), "duplicate").otherwise(F.col("fault"))
    code = F.array_position(F.array(*map(F.lit, FAULTS)), seen) - 1
    return placed.join(first, "place", "left").select(
        "conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), code.cast("int").alias("fault"), "said"
    )


def repair_conversations(messages: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The cheapest edits of each conversation, one row per edit, in the order of (conv_id, place, step).

    messages needs conv_id, turn, role and text; further columns are ignored.
    Messages go by turn (NULL first), role and the start of their text. edit is K (keep, free),
    R (another role, 2), D (delete, 3) or I (insert an empty message, 2); a truncated
    message that stays costs 1 more. Blank messages and those whose role and text
    came before in the conversation must go. Among equally cheap repairs the one
    whose letters come first wins. Roles count by their first letter.

    Rows: conv_id, place, step, edit, cost, turn, initial and fault (none, truncated,
    blank, duplicate) of the message, and role and text as repaired, both NULL for
    deleted ones. Insertions have neither turn, initial nor fault. A NULL role or
    text is an empty one. Rows without conv_id take no part. An empty table gives an
    empty result.
    """
    named = messages.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    row = F.struct("place", "initial", "fault", "turn", "said")
    segments = materialize(
        placed_messages(named)
        .groupBy("conv_id", F.floor(F.col("place") / segment).alias("segment"))
        .agg(F.array_sort(F.collect_list(row)).alias("messages"))
    )
    sums = F.array_sort(F.collect_list(F.struct("segment", "ways")))
    whole = segments.select("conv_id", "segment", row_function(_sum_up, SUM)("messages").alias("ways")).groupBy("conv_id").agg(sums.alias("sums"))
    settled = whole.select("conv_id", "sums.segment", row_function(_settle, "array<int>")("sums.ways").alias("after"))
    before = F.concat(F.array(F.lit(START)), "after")
    states = settled.select("conv_id", F.size("after").alias("n"), before.alias("before"), F.posexplode("segment").alias("i", "segment"))
    states = states.select(
        "conv_id", "segment", F.get("before", F.col("i")).alias("first"), F.get("before", F.col("i") + 1).alias("last"),
        (F.col("i") == F.col("n") - 1).alias("ends"),
    )
    edits = row_function(_repair, EDITS)("messages", "first", "last", "ends")
    rows = segments.join(states, ["conv_id", "segment"]).select("conv_id", F.explode(F.arrays_zip("messages", edits.alias("edits"))).alias("m"))
    rows = rows.select("conv_id", "m.messages.*", F.posexplode("m.edits").alias("step", "e")).select("*", "e.*").drop("e")
    return _with_texts(rows, named)


def _with_texts(edits: DataFrame, messages: DataFrame) -> DataFrame:
    """Adds role and text; a message that stays is the only one left in its conversation with its role and text."""
    texts = messages.select("conv_id", _said(), "role", "text").dropDuplicates(["conv_id", "said"])
    inserted, stays = F.col("edit") == "I", F.col("edit").isin("K", "R")
    wanted = edits.withColumn("said", F.when(stays, F.col("said")).otherwise(F.col("place").cast("string")))
    own = {name: F.when(~inserted, F.col(name)) for name in ("turn", "initial")}
    fault = F.get(F.array(*map(F.lit, FAULTS)), F.col("fault"))
    return wanted.join(texts, ["conv_id", "said"], "left").select(
        "conv_id", "place", "step", "edit", "cost", *(column.alias(name) for name, column in own.items()),
        F.when(~inserted, fault).alias("fault"), F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, F.lit("")).otherwise(F.col("text")).alias("text"),
    )


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class _Report:
    """Sums up one conversation from its edits in order, without holding its texts."""

    def __init__(self, conv_id: int):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.conv_id, self.letters, self.digest = conv_id, [], hashlib.sha256()
        self.said = self.turn = self.initial = None

    def add(self, edit, cost, turn, initial, fault, role, text) -> None:
        self.letters.append(edit)
        self.counts["cost"] += cost
        if edit != "I":
            if fault != "none":
                self.counts[fault] += 1
            if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            if turn is not None:
                self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
            self.initial = initial
        if edit != "D":
            self.digest.update(f"{self.said or ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.said = "\n"

    def row(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of repair_conversations: its faults, the cost and letters of its edits, and a digest.

    gaps counts the turn numbers missing between the first and the last, illegal
    the neighbours whose roles may not follow each other, before the repair.
    repaired_sha256 is that of the repaired messages as role:text lines. Edits are
    read in order and not gathered, as the digest needs them in one task.
    """
    columns = ("edit", "cost", "turn", "initial", "fault", "role", "text")
    schema = arrow_type(REPORT)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(batch["conv_id"].to_pylist(), *(batch[c].to_pylist() for c in columns)):
                if report is None or conv_id != report.conv_id:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
                report.add(*edit)
            yield pa.RecordBatch.from_struct_array(pa.array(done, schema))
        if report:
            yield pa.RecordBatch.from_struct_array(pa.array([report.row()], schema))

    rows = edits.select(F.col("conv_id").cast("long").alias("conv_id"), "place", "step", *columns)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.drop("place", "step").mapInArrow(sum_up, REPORT)
