"""The trie of branched conversations against prefixes built in full; turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from quire.llm import conversation_trie
from quire.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth long, print string"
BRANCHES = "conv_id long, base_id long, n_inherited int"


def digest(role: str, text: str) -> bytes:
    return hashlib.sha256(f"{len(role.encode())} {role}{text}".encode()).digest()


def expected(turns: list[tuple], branches: list[tuple]) -> set[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append(((turn is not None, turn or 0), digest(role or "", text or ""), (role or "", text or "")))
    own = {conv: [turn for *_, turn in sorted(rows)] for conv, rows in own.items() if conv is not None}
    built = {conv: own.get(base, [])[:number] + own.get(conv, [])[number:] for conv, base, number in branches}
    members = defaultdict(list)
    for conv, rows in built.items():
        for depth in range(len(rows) + 1):
            members[tuple(rows[:depth])].append(conv)
    found = set()
    for node, convs in members.items():
        children = [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        below = [other for other in members if other[: len(node)] == node]
        leaves = [one for one in below if not any(other[:-1] == one for other in below if other)]
        saved = sum((len(members[one]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", one[-1][1])) for one in below if one)
        ends = ",".join(map(str, sorted(conv for conv in convs if len(built[conv]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        counts = len(convs), len(children), len(leaves), saved
        found.add((min(convs), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def draw_conversations() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(8)
    turns = []
    for conv in range(-3, 60):
        for turn in range(draw.choice([1, 2, 3, 9])):
            turns.append((conv, draw.choice([turn, turn, None]), draw.choice(["user", None]), draw.choice(["a b", "c", None, ""])))
    turns += draw.sample(turns, 20) + [(None, 0, "user", "no conversation")]
    turns += [(70, number, "user", "long " * (number % 50)) for number in range(120)]
    branches = [(conv, draw.choice([conv, conv - conv % 20, 999, None]), draw.randint(0, 3)) for conv in range(-3, 75)]
    return turns, branches + [(99_999, 0, 2), (100, 70, 100), (101, 70, 100)]


def test_trie_equals_brute_force(spark):
    turns, branches = draw_conversations()
    table = spark.createDataFrame([(*turn, 1, "x") for turn in turns], TURNS)
    got = prefix_trie(table, spark.createDataFrame(branches, BRANCHES)).collect()
    assert len(got) == len({tuple(row) for row in got})
    assert {tuple(row) for row in got} == expected(turns, branches)


def test_mixed_fingerprints_are_drawn_anew(spark, monkeypatch):
    turns = [(conv, turn, "user", f"{conv} {turn}") for conv in range(6) for turn in range(2)]
    branches = [(conv, conv, 0) for conv in range(6)]
    points, references = [], conversation_trie.turn_references

    def mixing_at_first(turns, point):
        points.append(point)
        found = references(turns, point)
        return found if len(points) > 1 else found.withColumn("print", F.lit(bytes(16)))

    monkeypatch.setattr(conversation_trie, "turn_references", mixing_at_first)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = prefix_trie(table, spark.createDataFrame(branches, BRANCHES))
    assert {tuple(row) for row in got.collect()} == expected(turns, branches)
    assert len(set(points)) == 2


def test_empty_tables(spark):
    turns, branches = spark.createDataFrame([], TURNS), spark.createDataFrame([(5, 1, 2), (3, 3, 0)], BRANCHES)
    nothing = hashlib.sha256(b"3,5").hexdigest()
    assert [tuple(row) for row in prefix_trie(turns, branches).collect()] == [(3, 0, None, 2, 0, 1, 0, nothing)]
    assert prefix_trie(turns, branches.limit(0)).collect() == []
