"""The trie against one built in plain Python, over turns made up for the test."""

import hashlib
import random

import pytest

from biomonitor.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, part int"


def made_up_turns():
    chance = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(chance.choice([1, 2, 5, 9])):
            text = chance.choice(["yes", "no"]) if turn else "hello"
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text))
    for conv in (70, 71, 72):  # long, and alike up to the last turn
        rows += [(conv, turn, "user", f"line {turn}") for turn in range(40)] + [(conv, 40, "user", f"bye {conv % 2}")]
    rows += [(80, None, None, "hello"), (80, 0, "user", None), (80, 3, "user", None), (81, 5, "", "hello")]
    rows += [(82, 1, "user", "again")] * 3 + [(None, 0, "user", "hello")]
    return [(*row, "x", 1, 2) for row in rows]


def expected(rows, turnless=()):
    turns = {conv: [] for conv in turnless}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = {}
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(str(c) for c in convs if paths[c] == node)
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("height", [2, 3, 16])
def test_nodes_equal_those_of_a_plain_trie(spark, height):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    turnless = spark.createDataFrame([(90,), (3,), (None,)], "conv_id long")
    found = [tuple(row) for row in prefix_trie(turns, turnless, height).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, [90])


def test_empty_tables_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
