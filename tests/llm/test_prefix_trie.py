"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from reelstar.llm import prefix_trie


def expected(talks: dict[int, list[tuple[str, str]]]):
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    ends = lambda node: ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                               sha256(ends(n).encode()).hexdigest()) for n, m in members.items()}


def test_trie_matches_plain_build(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 4)
    # Invented chat turns; many conversations are equal or begin alike, some have no turns.
    r, talks = random.Random(2), {}
    for conv in range(150):
        talks[conv] = [(r.choice(["user", "assistant"]), r.choice(["hi", "", "why?", "é 😀"])) for _ in range(r.choice([0, 1, 2, 3, 6]))]
    rows = [(c, i, role, text or None, 0) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", 0)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    named = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {(x[0], x[1]): tuple(x[2:]) for x in prefix_trie.prefix_trie(turns, named).collect()}
    assert got == expected(talks)


def test_null_turns_come_first_and_no_turns_give_no_nodes(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 5, "", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(x["conv_id"], x["depth"]): x["n_convs"] for x in prefix_trie.prefix_trie(turns).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
