import heapq
import random

import pytest
from pyspark.sql import functions as F

from almanac.llm.conversation_repair import EditLists, cheapest_edits, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_search(initials, faults):
    """Cost and letters of the first complete list of edits, trying all by cost and then by letters."""
    tries, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(tries)
        if (audit, at, state) in seen:
            continue
        seen.add((audit, at, state))
        if at == len(initials) and state in ("", "a"):
            return cost, audit
        heapq.heappush(tries, (cost + 2, audit + "I", at, NEXT[state]))
        if at == len(initials):
            continue
        heapq.heappush(tries, (cost + 3, audit + "D", at + 1, state))
        if faults[at] in ("", "truncated"):
            stays = cost + (faults[at] == "truncated")
            heapq.heappush(tries, (stays + 2, audit + "R", at + 1, NEXT[state]))
            if initials[at] == NEXT[state] or (initials[at], state) == ("s", ""):
                heapq.heappush(tries, (stays, audit + "K", at + 1, initials[at]))


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(1500):
        n = draw.randrange(6)
        initials = [draw.choice("suax") for _ in range(n)]
        faults = [draw.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert cheapest_edits(initials, faults) == by_search(initials, faults), (initials, faults)


@pytest.mark.parametrize("prime", [EditLists.PRIME, 499])
def test_edit_lists_compare_like_strings(monkeypatch, prime):
    # With a small prime, most hashes are soon taken by another string.
    monkeypatch.setattr(EditLists, "PRIME", prime)
    lists, draw, nodes = EditLists(), random.Random(2), {"": 0}
    for _ in range(400):
        text = draw.choice(list(nodes))
        letter = draw.choice("DIKR")
        node = lists.extended(nodes[text], letter)
        assert nodes.setdefault(text + letter, node) == node and lists.text(node) == text + letter
    some = draw.sample(sorted(nodes), 60)
    for a in some:
        for b in some:
            assert lists.comes_before(nodes[a], nodes[b]) == (a < b)


# Made-up chat turns with one fault each.
TURNS = [
    (1, 0, "user", "How far is it?"), (1, 1, "assistant", "Two miles."), (1, 1, "assistant", "Two miles."),
    (2, 0, "system", "Be brief."), (2, 1, "assistant", "Yes."),
    (3, 2, "user", "Tell me about"), (3, 5, "assistant", " \n"),
    (4, None, "tool", None), (None, None, None, None), (5, 0, "user", "word. " * 50_000), (5, 1, "assistant", "é😀!"),
]


def test_repaired_conversations(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("rows", F.lit(1))
    found = {r.conv_id: r for r in repair_conversations(rows).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    assert found[1][1:8] == (0, 0, 1, 0, 1, 3, "KKD")
    assert found[2][1:8] == (0, 0, 0, 0, 1, 2, "KIK")
    assert [t.role for t in found[2].repaired] == ["system", "user", "assistant"]
    # One truncated row is cheaper to keep and answer than to delete only if it stays below 3 + 3.
    assert found[3][1:8] == (2, 1, 0, 1, 0, 6, "DD") and found[3].repaired == []
    assert found[4].audit == found[None].audit == "D"
    assert found[5].audit == "KK" and found[5].repaired[0].text == "word. " * 50_000


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(rows).count() == 0
