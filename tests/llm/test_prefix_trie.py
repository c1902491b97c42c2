"""The prefix trie against one built in memory, on made-up conversations; and its slot table."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from mercato.llm import prefix_trie as pt
from mercato.llm.slot_table import SlotTable

TURNS = "conv_id long, turn long, role string, text string"


def in_memory(rows, listed=()):
    """The same trie from dictionaries of whole prefixes."""
    said = defaultdict(list, {c: [] for c in listed})
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members, below = defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
            if depth:
                below[talk[: depth - 1]].add(talk[:depth])
    out, sums = set(), {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves = sum(sums[p][0] for p in below[prefix]) if below[prefix] else 1
        sums[prefix] = leaves, own + sum(sums[p][1] for p in below[prefix])
        ends = ",".join(str(c) for c in sorted(members[prefix]) if talks[c] == prefix)
        parent = min(members[prefix[:-1]]) if prefix else None
        out.add((min(members[prefix]), len(prefix), parent, len(members[prefix]), len(below[prefix]), *sums[prefix],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def built(spark, rows, listed=None):
    df = spark.createDataFrame(rows, TURNS).repartition(3)
    known = spark.createDataFrame([(c,) for c in listed], "conv_id long") if listed is not None else None
    got = [tuple(r) for r in pt.prefix_trie(df, known).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_random_conversations_with_shared_openings(spark):
    rng = random.Random(5)
    rows = [
        (conv - 20, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["ja", "né", "", "🙂🙂"]))
        for conv in range(150)
        for turn in range(rng.randrange(6))
    ]
    ids = range(-20, 130)
    assert built(spark, rows, ids) == in_memory(rows, ids)


def test_nulls_repeated_rows_and_ties(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, "user", "second"), (1, 0, "user", "second"),
        (2, 3, "user", "first"), (2, 9, None, None), (3, 1, "", ""), (None, 0, "user", "nobody's"),
    ]
    assert built(spark, rows) == in_memory(rows)


def test_role_and_text_are_kept_apart(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "a:b", "c"), (4, 0, "a", "b:c")]
    assert len(built(spark, rows)) == 5


def test_one_conversation_copied_many_times_and_one_very_long(spark, monkeypatch):
    monkeypatch.setattr(pt, "SHARD_ROWS", 500)
    monkeypatch.setattr(pt, "ID_BLOCK_BITS", 4)
    rows = [(c, t, "user", f"turn {t}") for c in range(400) for t in range(3)]
    rows += [(1000, t, "user", f"turn {t}") for t in range(1500)]
    assert built(spark, rows) == in_memory(rows)


def test_extra_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, 0, "user", "hi", "x", "y")], f"{TURNS}, node string, size string")
    assert pt.prefix_trie(df).count() == 2
    none = spark.createDataFrame([], TURNS)
    assert pt.prefix_trie(none).collect() == []
    assert [r.n_convs for r in pt.prefix_trie(none, spark.createDataFrame([(7,), (7,), (8,)], "conv_id long")).collect()] == [2]


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_slots_are_minimal_and_verified(count):
    keys = np.random.default_rng(3).integers(0, 2**63, (count, 2), dtype=np.uint64)
    table = SlotTable(np.concatenate([keys, keys[: count // 2]]))
    assert table.count == count
    assert sorted(table.find(keys)) == list(range(count))
    with pytest.raises(KeyError):
        table.find(np.array([[1, 2]], dtype=np.uint64))
