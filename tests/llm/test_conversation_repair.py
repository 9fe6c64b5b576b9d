"""Conversation repair against a plain search for the cheapest edits; all turns are made up for the test."""

import heapq
import random
from collections import Counter, defaultdict

import pytest

from alertlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, fault int, cost string"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, repaired turns) by searching from the first turn to the last, cheapest first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, list(out)
        for c, name in NAMES.items():
            if (state, c) in STEPS:
                heapq.heappush(heap, (cost + 5, audit + "I", i, c, (*out, (name, ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            if (state, role[:1]) in STEPS:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*out, (role, text))))
            for c, name in NAMES.items():
                if (state, c) in STEPS:
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, c, (*out, (name, text))))


def judged(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        left = text.strip(repair.WHITE)
        fault = "blank" if not left else "duplicate" if (role, text) in seen else None if left[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    return rows, turns


@pytest.mark.parametrize("block", [512, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why?", "cut off", "Ünd. \n", " \t", "", None]
    rows = [
        (rng.choice([c, c, c, None]), rng.choice([None, *range(8)]), rng.choice(roles[: rng.choice([2, 3, 6])]), rng.choice(texts) or None, 1, "own")
        for c in range(60) for _ in range(rng.randint(1, 12))
    ]
    rows += [(99, t, ("user", "assistant")[t % 2], f"Turn {t}.", 1, "own") for t in range(700)]
    inspected = repair.inspect_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    edits = repair.find_edits(inspected)
    found = {r.conversation: r for r in repair.summarize(inspected, edits).collect()}
    kept = defaultdict(list)
    for r in repair.repaired_turns(inspected, edits).orderBy("step").collect():
        kept[r.conversation].append((r.role, r.text))
    conversations = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        conversations[None if c is None else str(c)].append((turn, " " if role is None else role, " " if text is None else text))
    assert found.keys() == conversations.keys()
    for c, own in conversations.items():
        own, turns = judged(own)
        cost, audit, out = cheapest(turns)
        count, got = Counter(t[2] for t in turns), found[c]
        numbers = {t for t, *_ in own if t is not None}
        assert (got.cost, got.audit, kept[c]) == (cost, audit, out)
        assert (got.turns, got.blank, got.duplicate, got.truncated) == (len(own), count["blank"], count["duplicate"], count["truncated"])
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_no_conversations(spark):
    inspected = repair.inspect_turns(spark.createDataFrame([], SCHEMA))
    edits = repair.find_edits(inspected)
    assert repair.summarize(inspected, edits).count() == repair.repaired_turns(inspected, edits).count() == 0
