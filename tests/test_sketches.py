"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.operators.keys import spread


def test_people_per_genre(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    pairs = wh.bridge_title_person.join(wh.title_genres, "tconst")
    exact = {r[0]: r[1] for r in pairs.select("genreName", "nconst").distinct()
             .groupBy("genreName").count().collect()}
    approx = {r["genreName"]: r["approx_people"] for r in jobs.approx_people_per_genre(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for g, n in exact.items():
        if n < 100:
            assert approx[g] == n
        else:
            assert abs(approx[g] - n) <= 0.05 * n


def test_rating_quantiles(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    values = {}
    for r in wh.fact_title_performance.join(wh.title_genres, "tconst").collect():
        if r["averageRating"] is not None:
            values.setdefault(r["genreName"], []).append(float(r["averageRating"]))
    for r in jobs.approx_rating_quantiles(spark, sf001).collect():
        v = sorted(values[r["genreName"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, "quantile must be an observed value"
            assert min(abs(k - q * n) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_top_credited(spark, sf001):
    bridge = jobs.warehouse(spark, sf001).bridge_title_person.select("nconst").collect()
    counts = Counter(r["nconst"] for r in bridge)
    total = sum(counts.values())
    top = jobs.approx_top_credited_people(spark, sf001).collect()
    assert top[0]["nconst"] == jobs.TALK_SHOW_HOST
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r["nconst"] for r in top}
    for r in top:
        assert abs(r["approx_credits"] - counts[r["nconst"]]) <= 0.001 * total
        assert counts[r["nconst"]] >= twentieth - 0.002 * total
    for p, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert p in listed


def test_spread_keeps_the_tasks_of_a_join_small(spark):
    credits = spark.range(1000).selectExpr("cast(id as string) as tconst").repartition("tconst").distinct()
    titles = spark.range(1000).selectExpr("cast(id as string) as tconst", "'x' as genre").hint("merge")
    merged, kept = credits.join(titles, "tconst"), credits.join(spread(titles, "tconst").hint("merge"), "tconst")
    tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (merged, kept)]
    assert tasks[1] == int(spark.conf.get("spark.sql.shuffle.partitions")) > tasks[0] and kept.count() == 1000
