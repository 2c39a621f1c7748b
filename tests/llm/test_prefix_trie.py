"""The prefix trie against a dictionary of all beginnings, on made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopflow.llm import prefix_trie as pt

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"  # ``depth`` clashes with a result's column


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    children = {p: [q for q in below[p] if len(q) == len(p) + 1] for p in members}
    rows = set()
    for p, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q)
        rows.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]),
                  sum(not children[q] for q in below[p]), saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_rows, ids_in_part", [(1000, 8192), (7, 3)])
def test_equals_all_beginnings(spark, monkeypatch, shard_rows, ids_in_part):
    monkeypatch.setattr(pt, "ENDS", ids_in_part)
    rng = random.Random(1)
    kinds = [("user", "a"), ("user", "b"), ("usera", ""), ("", "é日"), ("assistant", "long " * 50)]
    same = [rng.choice(kinds) for _ in range(4)]
    # A third of the conversations are the same; ids are negative too.
    convs = {i * 7 - 90: same if i % 3 == 0 else [rng.choice(kinds) for _ in range(rng.randrange(7))] for i in range(150)}
    rows = [(c, t or None, r or None, x or None, "x") for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", "x"))
    rng.shuffle(rows)
    paths = pt.turn_paths(spark.createDataFrame(rows, SCHEMA))
    empty = spark.createDataFrame([(c,) for c, turns in convs.items() if not turns], "conv_id bigint")
    result = pt.prefix_trie(paths.unionByName(empty.withColumn("turns", F.lit(None)), allowMissingColumns=True), shard_rows)
    got = [tuple(r) for r in result.collect()]
    assert set(got) == trie(convs) and len(got) == len(set(got))


def test_no_conversations_give_no_nodes(spark):
    assert pt.prefix_trie(pt.turn_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_repeated_rows_and_equal_turn_numbers(spark):
    rows = [(1, 2, "user", "b", ""), (1, 2, "user", "a", ""), (1, None, "user", "z", ""), (1, 2, "user", "b", "")]
    same = [(2, i, "user", t, "") for i, t in enumerate("zabb")]
    got = pt.prefix_trie(pt.turn_paths(spark.createDataFrame(rows + same, SCHEMA))).collect()
    assert sorted((r.depth, r.n_convs) for r in got) == [(d, 2) for d in range(5)]
