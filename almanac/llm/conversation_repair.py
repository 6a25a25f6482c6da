"""Repair of the turn structure of conversations with the cheapest list of edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Each row of a damaged one is kept (free), given another role (2) or deleted (3), and
turns without text may be inserted anywhere (2).  Blank and repeated rows must go, and a
truncated row that stays costs 1 more.  Of the cheapest lists of edits, the one whose letters
(Delete, Insert, Keep, Rerole) come first in ASCII order is taken.

The search goes over the rows once and holds the best list for every role that the conversation
may have reached.  Lists share their common beginnings as nodes of a tree, so a step costs one
node however long the conversation is.  Two lists of equal cost are compared at the first letter
in which they differ, found in logarithmic time over the ancestors at distances of powers of two.

A conversation is the unit of work: its rows meet in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

#: What a conversation has reached: nothing yet, or a turn of that role.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT_SPEAKER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (NOTHING, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
GOOD_NEIGHBOURS = {"su", "ua", "au"}

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
ASCII_SPACE = " \t\n\v\f\r"

REPAIR_TYPE = (
    "struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, "
    "cost: bigint, audit: string, repaired: array<struct<role: string, text: string>>>"
)


class EditLists:
    """Strings of edits that share their beginnings; equal strings are the same node.

    A node is found again by the rolling hash of its string.  A hash is trusted only after
    the node's last letter and parent are compared, and another string with the same hash takes the
    next free one.
    """

    PRIME, BASE = (1 << 61) - 1, 1_000_003

    def __init__(self) -> None:
        self.letter, self.ancestors, self.depth, self.hash = [""], [[]], [0], [0]
        self.by_hash = {0: 0}

    def extended(self, node: int, letter: str) -> int:
        value = (self.hash[node] * self.BASE + ord(letter)) % self.PRIME
        while (known := self.by_hash.get(value)) is not None:
            if known and self.ancestors[known][0] == node and self.letter[known] == letter:
                return known
            value = (value + 1) % self.PRIME
        above = [node]
        while len(further := self.ancestors[above[-1]]) >= len(above):
            above.append(further[len(above) - 1])
        self.by_hash[value] = len(self.letter)
        self.letter.append(letter)
        self.ancestors.append(above)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(value)
        return len(self.letter) - 1

    def ancestor(self, node: int, steps: int) -> int:
        while steps:
            power = steps.bit_length() - 1
            node, steps = self.ancestors[node][power], steps - (1 << power)
        return node

    def comes_before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` sorts before that of ``b``."""
        shorter = self.depth[a] < self.depth[b]
        least = min(self.depth[a], self.depth[b])
        a, b = self.ancestor(a, self.depth[a] - least), self.ancestor(b, self.depth[b] - least)
        if a == b:
            return shorter
        for power in reversed(range(len(self.ancestors[a]))):
            # After a jump, fewer ancestors are left than there were powers.
            if power < len(self.ancestors[a]) and self.ancestors[a][power] != self.ancestors[b][power]:
                a, b = self.ancestors[a][power], self.ancestors[b][power]
        return self.letter[a] < self.letter[b]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


def faults_of(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) row: blank, duplicate, truncated or none ("")."""
    seen, faults = set(), []
    for row in rows:
        text = row[1].rstrip(ASCII_SPACE)
        if not text:
            fault = "blank"
        elif row in seen:
            fault = "duplicate"
        else:
            fault = "" if text[-1] in ".!?" else "truncated"
        seen.add(row)
        faults.append(fault)
    return faults


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the first in ASCII order among equals."""
    lists = EditLists()
    best: dict[str, tuple[int, int]] = {NOTHING: (0, 0)}

    def offer(reached: dict, state: str, cost: int, node: int, letter: str) -> None:
        held = reached.get(state)
        if held is None or cost <= held[0]:
            edits = lists.extended(node, letter)
            if held is None or cost < held[0] or lists.comes_before(edits, held[1]):
                reached[state] = (cost, edits)

    def insert(reached: dict) -> None:
        # Three turns inserted in a row would end where one does.
        for _ in range(2):
            for state, (cost, node) in list(reached.items()):
                offer(reached, NEXT_SPEAKER[state], cost + COSTS[INSERT], node, INSERT)

    insert(best)
    for initial, fault in zip(initials, faults):
        reached: dict[str, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(reached, state, cost + COSTS[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED_COST if fault else 0)
            speaker = NEXT_SPEAKER[state]
            if initial == speaker or initial == SYSTEM and state == NOTHING:
                offer(reached, initial, stays + COSTS[KEEP], node, KEEP)
            offer(reached, speaker, stays + COSTS[REROLE], node, REROLE)
        insert(reached)
        best = reached
    ends = [best[state] for state in COMPLETE if state in best]
    least = ends[0]
    for end in ends[1:]:
        if end[0] < least[0] or end[0] == least[0] and lists.comes_before(end[1], least[1]):
            least = end
    return least[0], lists.text(least[1])


def edited(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that the edits leave."""
    turns, state, left = [], NOTHING, iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        state = role[:1] if letter == KEEP else NEXT_SPEAKER[state]
        turns.append({"role": role if letter == KEEP else ROLE_NAMES[state], "text": text})
    return turns


def repaired(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation's rows, given in order."""
    turns = {r["turn"] for r in rows} - {None}
    said = [(r["role"] or "", r["text"] or "") for r in rows]
    initials, faults = [role[:1] for role, _ in said], faults_of(said)
    cost, audit = cheapest_edits(initials, faults)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in GOOD_NEIGHBOURS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": edited(said, audit),
    }


def _repair(rows: Column) -> Column:
    result = pa.struct(
        [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    )

    @F.arrow_udf(REPAIR_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            yield pa.array([repaired(c.as_py()) for c in conversations], result)

    return run(rows)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation`` and the fields of its repair: one row per conversation.

    ``turns`` has the columns ``turn``, ``role`` and ``text``; others are ignored.  ``gaps`` counts the turn
    numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count rows by their first fault, and ``illegal`` the neighbours that may not follow each other.
    ``repaired`` is the mended list of turns.

    Rows are taken by turn (NULL first), then role and text.  A NULL role or text counts as empty and rows
    with a NULL conversation as one conversation.  A repeated row is a duplicate, which the repair deletes.  An
    empty table gives no rows.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy(conversation).agg(rows.alias("rows")).select(
        conversation, _repair(F.col("rows")).alias("found")
    ).select(conversation, "found.*")
