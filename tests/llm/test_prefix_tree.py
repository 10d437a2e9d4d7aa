"""The tree of common beginnings against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from merchspark.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node int, _tree string"


def made_up_turns() -> list[tuple]:
    """Made-up talks of few different turns, so that many begin alike; some have odd rows."""
    dice = random.Random(8)
    rows = []
    for conv in dice.sample(range(1000), 90):
        for turn in range(dice.choice([1, 2, 3, 5])):
            rows.append((conv, turn, dice.choice(["user", None]), dice.choice(["yes", "no no", " ", None])))
    rows += [(2000 + i, t, "user", "the same  words") for i in range(30) for t in range(3)]
    rows += [(3000, t, "user", "long") for t in range(300)]
    rows += [(4000, None, "", "yes"), (4000, 0, "user", "no no"), (None, 0, "user", "lost")]
    return rows


def all_beginnings(rows: list[tuple], ids: set[int]) -> set[tuple]:
    talks = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: tuple((r, t) for _, r, t in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if talks[c] == node)
        found.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(all(m == n or m[: len(n)] != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("block", [7, 40, 4096])
def test_tree_matches_all_beginnings(spark, block):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(4)
    ids = {5000, 1, rows[0][0]}
    got = prefix_tree(turns, spark.createDataFrame([(i,) for i in ids], "conv_id int"), block).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == all_beginnings(rows, ids)


def test_no_conversation_makes_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_conversation_without_turns_is_the_empty_beginning(spark):
    got = prefix_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,)], "conv_id bigint")).first()
    assert tuple(got)[:7] == (7, 0, None, 1, 0, 1, 0) and got["ends_sha256"] == hashlib.sha256(b"7").hexdigest()
