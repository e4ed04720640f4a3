"""The conversation trie against one built in plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gaffer.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """Node by (smallest conversation, depth), straight from the definition."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in below)
    out = {}
    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[convs[0], len(path)] = (parent, len(convs), len(children[path]), leaves[path], saved[path], digest)
    return out


@pytest.mark.parametrize("section,joined", [(4096, 1 << 14), (3, 2)])
def test_trie_equals_plain_one(spark, monkeypatch, section, joined):
    monkeypatch.setattr(trie, "SECTION_TURNS", section)
    monkeypatch.setattr(trie, "JOINED_IDS", joined)
    rng = random.Random(2)
    conversations: dict[int, list[tuple[str, str]]] = {7: [], -4: []}
    for conv in range(10, 90):
        length = rng.choice([1, 2, 3, 4, 5, 8, 9, 12])
        base = conversations.get(rng.randrange(10, 90), [])[: rng.randrange(12)]
        own = [(rng.choice(["user", "bot", ""]), rng.choice(["é", "", "yes", "no no"])) for _ in range(length)]
        conversations[conv] = base + own
    conversations |= {conv: conversations[10] for conv in range(100, 140)}
    conversations[200] = [("user", "same")] * 30
    rows = [
        (conv, None if k == 0 else 2 * k, role or None, text or None, "extra")
        for conv, turns in conversations.items()
        for k, (role, text) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "no conversation", "extra"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 7]], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    want = plain_trie(conversations)
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(none).count() == 0
    only = trie.conversation_trie(none, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only] == [(3, 0, 1, 1)]
