"""Shared beginnings of conversations against brute force, on short made-up turns."""

import hashlib
from collections import defaultdict

import pytest

from panelcast.llm.prefix_tree import shared_beginnings, with_turn_ids

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(talks):
    """The same figures from every beginning of every conversation."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    parents = {s[:-1] for s in members if s}
    below = lambda top: [s for s in members if s[:len(top)] == top]
    return {(min(m), len(s), min(members[s[:-1]]) if s else None, len(m), sum(len(b) == len(s) + 1 for b in below(s)),
             sum(b not in parents for b in below(s)), sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below(s) if b),
             hashlib.sha256(",".join(str(c) for c in sorted(m) if talks[c] == s).encode()).hexdigest()) for s, m in members.items()}


@pytest.mark.parametrize("batch", [10_000, 3])
def test_beginnings_equal_brute_force(spark, batch):
    """A common conversation, one inside another, many different first turns, NULLs, repeated rows and ties."""
    talks = {i: (("user", "hi"), ("assistant", "there ü"), ("user", "")) for i in range(40)}
    talks |= {100 + i: (("user", "hi"), ("assistant", "there ü"))[:i % 3] + (("user", f"question {i % 7}"),) * (i % 4) for i in range(60)}
    talks |= {200 + i: (("user", f"start {i}"), ("assistant", "ok")) for i in range(70)}
    rows = [(c, t, role, text, None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(300, None, None, None, "x"), (300, 1, "user", "a", "x"), (300, 1, "user", "a", "x")]
    talks = {c: t for c, t in talks.items() if t} | {300: (("", ""), ("user", "a"), ("user", "a"))}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = shared_beginnings(with_turn_ids(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({tuple(r[c] for c in COLUMNS) for r in found})
    assert {tuple(r[c] for c in COLUMNS) for r in found} == brute_force(talks)


def test_conversations_without_turns_end_at_the_root(spark):
    bare = spark.createDataFrame([(7, []), (5, [])], "conv_id long, turns array<struct<turn_id: string, n_bytes: int>>")
    assert [tuple(r[c] for c in COLUMNS) for r in shared_beginnings(bare).collect()] == [
        (5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]
    assert shared_beginnings(bare.limit(0)).count() == 0
