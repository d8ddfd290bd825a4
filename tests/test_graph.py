"""Co-credit graph jobs against a brute-force answer on small invented credits."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from reelstar.operators import graph
from reelstar.operators import graph
from reelstar.operators.graph import connected_components, hop_distances

# Invented credits: two components, a chain, a hub and a person on two titles.
CREDITS = [
    ("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "c"), ("t3", "d"),
    ("t4", "x"), ("t4", "y"), ("t5", "y"), ("t5", "z"), ("t6", "hub"), ("t6", "a"),
    ("t7", "hub"), ("t7", "z"), ("t8", "solo"), ("t9", "p"), ("t9", "q"), ("t9", "r"),
]


def brute(credits):
    people = defaultdict(set)
    for t, p in credits:
        people[t].add(p)
    adj = defaultdict(set)
    for group in people.values():
        for p in group:
            adj[p] |= group - {p}
            adj[p]  # every person is a node
    return adj


def bfs(adj, source):
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def test_components(spark):
    df = spark.createDataFrame(CREDITS, "tconst string, nconst string")
    got = {r["nconst"]: r["component"] for r in connected_components(df).collect()}
    adj = brute(CREDITS)
    expected = {p: min(bfs(adj, p)) for p in adj}
    assert got == expected


def test_distances(spark):
    df = spark.createDataFrame(CREDITS, "tconst string, nconst string")
    got = {r["nconst"]: r["distance"] for r in hop_distances(df, "hub").collect()}
    assert got == bfs(brute(CREDITS), "hub")
    assert hop_distances(df, "nobody").count() == 0


def test_distances_along_a_chain_with_repeated_credits(spark):
    # Invented: each title joins two neighbours, and the first title credits everyone of even number again.
    chain = [(f"t{i}", f"p{i + k}") for i in range(7) for k in (0, 1)]
    for credits in (chain, chain * 2, chain + [("t0", f"p{i}") for i in (4, 6)]):
        found = hop_distances(spark.createDataFrame(credits, "tconst string, nconst string"), "p1").collect()
        assert {r["nconst"]: r["distance"] for r in found} == bfs(brute(credits), "p1") and len(found) == 8


def test_components_of_chains_and_of_people_without_links(spark):
    # Invented: two long chains of titles with two people each, one against the order of keys, and people on their own.
    chains = [(f"{c}{i}", f"{c}{(i + k) if c == 'a' else 60 - i - k:02}") for c in "ab" for i in range(40) for k in (0, 1)]
    credits = chains + [("alone", "z1"), ("twice", "z2"), ("again", "z2")]
    got = {r["nconst"]: r["component"] for r in connected_components(
        spark.createDataFrame(credits, "tconst string, nconst string")).collect()}
    adj = brute(credits)
    assert got == {p: min(bfs(adj, p)) for p in adj}


def test_components_are_propagated_between_groups_only(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(graph, "_propagated", lambda links, plain=graph._propagated: seen.append(links.count()) or plain(links))
    # Invented: 30 titles that all credit the same three people and one of their own.
    credits = [(f"t{i}", p) for i in range(30) for p in ("a", "b", "c", f"d{i}")]
    got = connected_components(spark.createDataFrame(credits, "tconst string, nconst string")).collect()
    assert len(got) == 33 and {r["component"] for r in got} == {"a"} and seen == [0]


def test_components_on_feeds(spark, sf0001):
    from reelstar import jobs

    bridge = jobs.warehouse(spark, sf0001).bridge_title_person.select("tconst", "nconst").collect()
    pairs = [(r["tconst"], r["nconst"]) for r in bridge]
    adj = brute(pairs)
    got = {r["nconst"]: r["component"] for r in jobs.person_collaboration_components(spark, sf0001).collect()}
    comp = {}
    for p in adj:
        if p not in comp:
            members = bfs(adj, p)
            label = min(members)
            for m in members:
                comp[m] = label
    assert got == comp
    dist = {r["nconst"]: r["distance"] for r in jobs.degrees_from_host(spark, sf0001).collect()}
    assert dist == bfs(adj, jobs.TALK_SHOW_HOST)


@pytest.mark.parametrize("few", [100_000, 0])
def test_few_links_are_followed_in_one_partition(spark, monkeypatch, few):
    follow, partitions = graph._propagated, []

    def followed(edges):
        partitions.append(edges.rdd.getNumPartitions())
        return follow(edges)

    monkeypatch.setattr(graph, "FEW_LINKS", few)
    monkeypatch.setattr(graph, "_propagated", followed)
    credits = [(f"t{i:02}", f"n{j:02}") for i in range(12) if i != 8 for j in (i, i + 1)]
    df = spark.createDataFrame(credits, "tconst string, nconst string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["nconst"]: r["component"] for r in connected_components(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {f"n{j:02}": "n00" if j <= 8 else "n09" for j in range(13)}
    assert (partitions == [1]) == (few > 0)
