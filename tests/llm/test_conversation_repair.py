"""Conversation repair against trying every edit; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

import pytest

from shopflow.llm.conversation_repair import Spans, cheapest, conversation_repairs, repaired_conversations, turn_cell

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest int"


def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least (cost, edits) by uniform-cost search over edits from left to right."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last, audit) in seen or len(audit) > 2 * len(turns) + 2:
            continue
        seen.add((at, last, audit))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in follows.replace("s", ""):
            heapq.heappush(heap, (cost + 3, audit + "I", at, role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            more = 3 if fault == "t" else 0
            if fault not in "bd":
                if initial in follows:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, initial))
                for role in follows.replace("s", ""):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, role))
    raise AssertionError("no repair")


def test_spans_give_the_cheapest_repair():
    pick = random.Random(3)
    for _ in range(400):
        turns = [(pick.choice("sua-"), pick.choice("...tbd")) for _ in range(pick.randint(0, 7))]
        spans = Spans()
        for turn in turns:
            spans.add(turn_cell(*turn))
        assert cheapest(spans.cell()) == brute_repair(turns), turns


def brute_row(turns):
    """Counts and repaired turns of one conversation given in order, with each turn's first fault."""
    seen, faults = set(), []
    for _, role, text in turns:
        stripped = text.rstrip(" \t\n\v\f\r")
        faults.append("b" if not stripped else "d" if (role, text) in seen else "." if stripped[-1] in ".!?" else "t")
        seen.add((role, text))
    marks = [(role[:1] if role[:1] in "sua" and role else "-", fault) for (_, role, _), fault in zip(turns, faults)]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
    cost, audit = brute_repair(marks)
    out, rest = [], iter(turns)
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, None, "")
        if edit != "D":
            out.append((role if edit == "K" else "assistant" if out and out[-1][0][0] == "u" else "user", text))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit), out


@pytest.mark.parametrize("partitions", ["2", "7"])
def test_repairs_equal_trying_every_edit(spark, partitions):
    pick = random.Random(5)
    conversations = {None: [(1, "user", "No id?"), (2, "assistant", "None.")], 1: [(None, "user", "A."), (None, "user", "A.")]}
    for conv_id in range(2, 60):
        conversations[conv_id] = [
            (turn, pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["Hi.", "Yes!\n", "cut of", " \t", "", "Ça va ?"]))
            for turn in sorted(pick.sample(range(12), pick.randint(1, 7)))]
    # One long conversation that several tasks share.
    conversations[99] = [(turn, "ua"[turn % 2].replace("u", "user").replace("a", "assistant"), f"Turn {turn}.") for turn in range(4000)]
    rows = [(conv_id, *turn, "x", 1) for conv_id, turns in conversations.items() for turn in turns]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        repairs = conversation_repairs(turns)
        got = {r.conv_id: r for r in repairs.collect()}
        texts: dict = {}
        for r in sorted(repaired_conversations(turns, repairs).collect(), key=lambda r: r.position):
            texts.setdefault(r.conv_id, []).append((r.role, r.text))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got.keys() == conversations.keys()
    assert got[99].cost == 0 and got[99].audit == "K" * 4000 and len(texts.pop(99)) == 4000
    for conv_id, given in conversations.items():
        if conv_id != 99:
            counts, repaired = brute_row(given)
            row = got[conv_id]
            assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == counts
            assert texts.get(conv_id, []) == repaired


def test_no_turns_and_null_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(empty).isEmpty()
    assert repaired_conversations(empty, conversation_repairs(empty)).isEmpty()
    nulls = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    row = conversation_repairs(nulls).first()
    assert (row.gaps, row.blank, row.cost, row.audit) == (0, 1, 4, "D")
