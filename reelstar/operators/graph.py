"""Co-credit graph algorithms on the credit bridge.

Two people are linked when they share a title. The person-person edge list is
never built: on a title with k people it would have k^2 pairs, and a talk show
credits one host on a large share of all titles. Both algorithms instead work on
the bipartite person-title graph, whose edges are the credits themselves; two
people are connected in the co-credit graph exactly when they are connected
through titles in the bipartite graph.

Each iteration is a pair of joins and grouped minimums (map-side partial
aggregation, so a hub person or title never gathers its edges in one task). The
label table is written to the checkpoint folder every iteration to cut the
lineage, and iterations stop when nothing changes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import checkpoint_folder

FEW_LINKS = 100_000  # one task follows so many sooner than a cluster shuffles them, round after round


def _edges(credits: DataFrame, person: str, item: str) -> DataFrame:
    return credits.select(F.col(person).alias("p"), F.col(item).alias("t")).distinct()


def _least_reachable(edges: DataFrame) -> DataFrame:
    """``p, into``: the smallest person that shares an item with each person."""
    least = edges.groupBy("t").agg(F.min("p").alias("least"))
    return edges.join(least, "t").groupBy("p").agg(F.min("least").alias("into"))


def connected_components(credits: DataFrame, person: str = "nconst", item: str = "tconst") -> DataFrame:
    """(person, component): component is the smallest person key connected to it.

    Everyone is first merged into the smallest person they share an item with. What is left are the
    links between these groups, far fewer than the credits, and only they are gone through repeatedly.
    """
    checkpoint_folder(credits.sparkSession)
    edges = _edges(credits, person, item).checkpoint()
    people = edges.select("p").distinct()
    groups = _least_reachable(edges).checkpoint()
    moved = edges.join(groups, "p").select("t", F.col("into").alias("p")).distinct().checkpoint()
    # One link from each group on an item to the item's smallest group joins them all.
    hubs = moved.groupBy("t").agg(F.min("p").alias("hub"))
    links = moved.join(hubs, "t").filter("p != hub").select("p", F.col("hub").alias("t")).distinct()
    ends = links.unionByName(links.select(F.col("t").alias("p"), "t")).distinct().checkpoint()
    # Mostly few links are left. In a single partition they are joined and grouped without a shuffle.
    ends = ends.coalesce(1) if ends.count() <= FEW_LINKS else ends
    labels = _propagated(ends).withColumnsRenamed({"p": "into", "label": "component"})
    found = groups.join(labels, "into", "left").select("p", F.coalesce("component", "into").alias("component"))
    return people.join(found, "p", "left").select(
        F.col("p").alias(person), F.coalesce("component", "p").alias("component")).checkpoint()


def _propagated(edges: DataFrame) -> DataFrame:
    """(p, label): the smallest person connected to each person of the edges.

    Min-label propagation over the bipartite graph with pointer jumping: after each
    propagation step a person also takes its label's label, which roughly halves
    the remaining distance, so the number of rounds grows with the log of the
    diameter rather than the diameter.
    """
    labels = edges.select("p").distinct().select("p", F.col("p").alias("label"))
    labels = labels.checkpoint(eager=True)
    while True:
        item_label = edges.join(labels, "p").groupBy("t").agg(F.min("label").alias("tl"))
        via_items = edges.join(item_label, "t").groupBy("p").agg(F.min("tl").alias("nl"))
        step = labels.join(via_items, "p", "left").select(
            "p", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = step.join(
            step.select(F.col("p").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("p", F.least("label", F.coalesce("ll", "label")).alias("label"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "p").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def hop_distances(credits: DataFrame, source: str, person: str = "nconst", item: str = "tconst") -> DataFrame:
    """(person, distance): fewest co-credit links from ``source``; unreachable people absent.

    Breadth-first search over the titles' lists of people: each round looks up the titles of
    the people found last, and then only their people. Titles once reached are left out of
    later rounds, so that all rounds together read little more than the credits once or twice.
    """
    spark = credits.sparkSession
    checkpoint_folder(spark)
    rest = _edges(credits, person, item).groupBy("t").agg(F.collect_set("p").alias("people")).checkpoint()
    new = rest.select(F.explode("people").alias("p")).filter(F.col("p") == source).distinct().checkpoint()
    visited = new.select("p", F.lit(0).alias("d"))
    for depth in count(1):
        if new.isEmpty():
            break
        reached = rest.select("t", F.explode("people").alias("p")).join(new, "p", "left_semi").select("t").distinct()
        marked = rest.join(reached.withColumn("reached", F.lit(True)), "t", "left").checkpoint()
        found = marked.filter("reached").select(F.explode("people").alias("p")).distinct()
        new = found.join(visited, "p", "left_anti").checkpoint()
        visited = visited.unionByName(new.select("p", F.lit(depth).alias("d")))
        rest = marked.filter("reached is null").select("t", "people")
    return visited.select(F.col("p").alias(person), F.col("d").cast("int").alias("distance"))
