"""The tree of shared beginnings against a plain version.  All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ticketlens.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain(rows, ids):
    """Values of each node by its least conversation and depth, and the conversations that end there."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(ids):
        path = tuple(t[2:] for t in sorted(turns[c]))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = {n: sum(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in members}
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    return {(m[0], len(n)): (members[n[:-1]][0] if n else None, len(m), children[n], sum(not children[x] for x in below[n]),
                             sum((len(members[x]) - 1) * len(x[-1][1].encode().split()) for x in below[n] if x), ends.get(n, []))
            for n, m in members.items()}


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(6)
    say = ["hello there", "what is this ?", "", None, "yes  no\n"]
    rows = [(c, t, rnd.choice(["user", None]), rnd.choice(say), "x") for c in range(60) for t in range(rnd.choice([1, 2, 3, 5]))]
    rows += [(c, t, "user", f"same {t}", "x") for c in range(100, 130) for t in range(4)]
    rows += [(200, t, "user", "again and again", "x") for t in range(90)] + [(201, t, "user", "again and again", "x") for t in range(70)]
    rows += [(300, None, "user", "no number", "x"), (300, 1, "user", "same 1", "x"), (300, 1, "user", "same 0", "x"),
             (300, 1, "user", "same 0", "x"), (None, 1, "user", "nobody", "x")]
    rnd.shuffle(rows)
    return rows


def test_tree_equals_a_plain_version(spark, rows):
    ids = {r[0] for r in rows if r[0] is not None} | {400, 401}
    all_ids = spark.createDataFrame([(c,) for c in [*ids, 400, None]], "conv_id long")
    nodes, ends = conversation_tree.shared_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(5), all_ids)
    at = defaultdict(list)
    for r in ends.collect():
        at[bytes(r.node)].append(r.id)
    found = {(r.conv_id, r.depth): (*r[3:8], sorted(at[bytes(r.node)])) for r in nodes.collect()}
    assert found == plain(rows, ids)


def test_digests_join_all_identifiers(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "IDS_AT_ONCE", 7)
    ids = [-20, -3, 5, 6, 7, 8, 30, 1000]
    df = spark.createDataFrame([(b"a", k) for k in ids] + [(b"b", 1)], "node binary, id long").repartition(4)
    assert {bytes(r.node): r.sha256 for r in conversation_tree.id_digests(df).collect()} == {
        b"a": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), b"b": hashlib.sha256(b"1").hexdigest()}


def test_no_conversations(spark):
    nodes, ends = conversation_tree.shared_beginnings(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []
