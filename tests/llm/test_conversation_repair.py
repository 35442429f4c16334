"""Conversation repair against an exhaustive search. All conversations are made up for the test."""

import heapq
import itertools
import random
import re

import pytest

from tripmart.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def best_by_search(turns):
    """Cheapest, then first audit, by trying edits in order of cost and audit."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if len(roles) < len(turns) + 3:
            for r in "ua":
                heapq.heappush(queue, (cost + 5, audit + "I", at, roles + r))
        if at < len(turns):
            initial, gone, extra = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if not gone:
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (initial or "?")))
                for r in "ua":
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, roles + r))


@pytest.mark.parametrize("part", [2, 3, 200])
def test_equals_exhaustive_search(monkeypatch, part):
    monkeypatch.setattr(cr, "PART", part)
    kinds = [(i, g, e) for i in "sua " for g, e in ((False, 0), (True, 0), (False, 5))]
    for turns in itertools.chain([()], itertools.product(kinds, repeat=1), itertools.product(kinds, repeat=2)):
        assert cr.cheapest_repair(list(turns)) == best_by_search(turns), turns
    rng = random.Random(5)
    for _ in range(300):
        turns = rng.choices(kinds, weights=[6, 1, 1, 9, 1, 1, 9, 1, 1, 2, 1, 1], k=rng.randint(3, 7))
        assert cr.cheapest_repair(turns) == best_by_search(turns), turns


def test_long_conversation_equals_one_aligned_whole(monkeypatch):
    rng = random.Random(6)
    turns = [(rng.choice("uuaa s") if rng.random() < 0.2 else "ua"[i % 2], rng.random() < 0.1, 5 * (rng.random() < 0.1)) for i in range(450)]
    parts = cr.cheapest_repair(turns)
    monkeypatch.setattr(cr, "PART", 1000)
    assert parts == cr.cheapest_repair(turns)


def test_faults_and_odd_rows(spark):
    rows = [(1, 1, "system", "Be kind.", "x"), (1, 2, "user", "Hello?", "x"), (1, 3, "assistant", "Hi.", "x"),
            (2, None, "user", "What", "x"), (2, 4, "user", "What is it?", "x"), (2, 4, "user", "What is it?", "x"), (2, 7, "user", "A cat.", "x"),
            (3, None, None, None, None), (None, 1, "user", "Yes! \n", "x"), (None, 2, "assistant", "No.", "x"), (4, 1, "user", "word " * 50_000 + ".", "x")]
    found = {r["conv_id"]: r for r in cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["audit"] == "KKK" and found[1]["repaired"] == "system:Be kind.\nuser:Hello?\nassistant:Hi."
    two = found[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (2, 0, 1, 1, 3)
    assert (two["cost"], two["audit"]) == (5, "DKDR") and two["repaired"] == "user:What is it?\nassistant:A cat."
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 2, "D", "")
    assert found[None]["repaired"] == "user:Yes! \n\nassistant:No." and found[4]["audit"] == "D"
    assert cr.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
