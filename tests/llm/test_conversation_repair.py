"""Conversation repair against a search over all sequences of edits."""

from __future__ import annotations

import heapq
import random

import pytest

from shopdeck.llm import conversation_repair as repair


def searched(codes: str) -> tuple[int, str]:
    """Cheapest edits, then the first in the alphabet, by trying paths in order of weight."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, audit
        follows = "a" if last == "u" else "u"
        if len(audit) < len(codes) + 3:
            heapq.heappush(heap, (cost + 3, audit + "I", at, follows))
        if at < len(codes):
            role, fault = codes[at:at + 2]
            extra = 3 if fault == "t" else 0
            heapq.heappush(heap, (cost + 4, audit + "D", at + 2, last))
            if fault != "x":
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 2, follows))
                if role == follows or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 2, role))


@pytest.mark.parametrize("seed", range(60))
def test_least_edits_however_the_turns_are_cut(seed):
    chance = random.Random(seed)
    codes = "".join(chance.choice("suaa-u") + chance.choice("...tx") for _ in range(chance.randint(1, 6)))
    cuts = sorted({0, len(codes), *(2 * chance.randrange(len(codes) // 2) for _ in range(3))})
    runs = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
    assert repair.cheapest([(repair.run_weights(run), repair.room(run)) for run in runs]) == searched(codes)


def test_repaired_turns_and_faults(spark):
    # made-up chat turns, damaged on purpose
    rows = [
        (1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hello?", 7), (1, 1, "user", "Hello?", 7), (1, 3, "assistant", "Hi", 7),
        (2, None, None, None, 7), (2, 5, "tool", "Result.", 7),
        (None, 0, "assistant", "Yes.", 7),
        (3, 0, "user", " \n", 7),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    reports, fixed = repair.repaired(turns)
    found = {r["conv_id"]: r for r in reports.collect()}
    names = ("turns", "blank", "duplicate", "truncated", "illegal", "gaps", "cost", "audit")
    assert {k: tuple(r[n] for n in names) for k, r in found.items()} == {
        1: (4, 0, 1, 1, 1, 1, 7, "KKDK"), 2: (2, 1, 0, 0, 1, 0, 8, "DD"), None: (1, 0, 0, 0, 0, 0, 3, "IK"), 3: (1, 1, 0, 0, 0, 0, 4, "D")}
    lines = [(r["conv_id"], r["role"], r["text"]) for r in fixed.orderBy("conv_id", "position").collect()]
    assert lines == [(None, "user", ""), (None, "assistant", "Yes."), (1, "system", "Be kind."), (1, "user", "Hello?"), (1, "assistant", "Hi")]


def test_empty_table(spark):
    reports, fixed = repair.repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert (reports.count(), fixed.count()) == (0, 0)


def test_long_conversation_in_many_runs(spark, monkeypatch):
    monkeypatch.setattr(repair, "RUN", 7)
    rows = spark.range(200).selectExpr("1L as conv_id", "id as turn", "if(id % 5 = 0, 'assistant', 'user') as role", "concat('Turn ', id, '.') as text")
    found = repair.repaired(rows)[0].first()
    codes = "".join(("a." if k % 5 == 0 else "u.") for k in range(200))
    assert (found["cost"], found["audit"]) == repair.cheapest([(repair.run_weights(codes), repair.room(codes))])
