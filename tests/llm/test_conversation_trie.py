"""The trie of conversation prefixes against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from claimstar.llm import conversation_trie
from claimstar.llm.conversation_trie import ordered_turns, prefix_trie

FORM = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def by_hand(rows) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in rows:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(node):
        found = [below(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found)
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n),
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()), key=str)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_nodes_equal_those_built_by_hand(spark, monkeypatch, shards):
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 7)
    # Made-up chat turns. A third of the conversations are one and the same, and many start alike.
    a, b, c = ("user", "Hi \U0001F600"), ("assistant", "Hello"), ("user", "Bye")
    rows = [(i, [a, b, c, a]) for i in range(100, 180)]
    rows += [(i, [a, b] * (i % 4) + [("user", f"n{i % 7}")] * (i % 3)) for i in range(100)]
    rows += [(200, None), (201, []), (202, [(None, None)]), (203, [("", "")]), (204, [("user", "Hell"), ("o", "")]),
             (205, [("userH", "ell"), ("o", "")]), (206, [a] * 300), (206, [a] * 300), (-7, [a, b])]
    found = prefix_trie(spark.createDataFrame([(*r, 1) for r in rows], FORM), shards)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_turns_in_order_and_no_conversations(spark):
    # Made-up chat turns, one without a number and two with the same.
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, "b"), (1, 2, "assistant", "d"), (None, 1, "user", "x")]
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r["conv_id"], [tuple(t) for t in r["turns"]]) for r in turns.collect()] == [
        (1, [("user", "a"), ("", "b"), ("assistant", "d"), ("user", "c")])]
    assert prefix_trie(turns.limit(0)).collect() == []
