"""Laws the reports promise, checked on the sf0.01 feeds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from reelstar import jobs
from reelstar.plans.warehouse import build_warehouse
from reelstar.plans import reports
from reelstar.sources.feeds import read_feed_tables
from tests.compare import multiset


def test_rollup_levels_add_up(spark, sf001):
    rows = jobs.genre_votes_rollup(spark, sf001).collect()
    calendar = {r["year"]: (r["decade"], r["era"]) for r in jobs.warehouse(spark, sf001).dim_time.collect()}
    totals = defaultdict(lambda: [0, 0])
    direct = {}
    for r in rows:
        direct[(r["level"], r["time_period"], r["genreName"])] = (r["total_votes"], r["title_count"])
        if r["level"] == "year":
            decade, era = calendar[int(r["time_period"])]
            for key in (("decade", decade, r["genreName"]), ("era", era, r["genreName"])):
                totals[key][0] += r["total_votes"]
                totals[key][1] += r["title_count"]
    for key, (votes, titles) in totals.items():
        assert direct[key] == (votes, titles)
    assert len(totals) == sum(1 for k in direct if k[0] != "year")


def test_seasons_add_up_to_series(spark, sf001):
    rows = jobs.tv_series_season_totals(spark, sf001).collect()
    series = {r["series_id"]: (r["total_votes"], r["episode_count"]) for r in rows if r["level"] == "series"}
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["level"] == "season":
            sums[r["series_id"]][0] += r["total_votes"]
            sums[r["series_id"]][1] += r["episode_count"]
    assert {k: tuple(v) for k, v in sums.items()} == series


def test_expected_counts_sum_to_totals(spark, sf001):
    rows = jobs.expected_matrix(spark, sf001).collect()
    grand = {r["time_period"]: r["total"]
             for r in jobs.contingency_margins(spark, sf001).filter("margin = 'grand'").collect()}
    sums = defaultdict(float)
    for r in rows:
        sums[r["time_period"]] += r["expected"]
    for period, total in grand.items():
        cells = sum(1 for r in rows if r["time_period"] == period)
        assert sums[period] == pytest.approx(total, abs=0.005 * cells + 1e-9)


@pytest.mark.parametrize("build", [
    lambda wh: reports.genre_engagement(wh, time_granularity="decade"),
    lambda wh: reports.person_performance(wh, "writer", group_by_genre=True),
    lambda wh: reports.tv_engagement(wh, "season"),
    lambda wh: reports.genre_rating_chi_square(wh, time_granularity="era"),
])
def test_results_do_not_depend_on_partitioning(spark, sf001, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            wh = build_warehouse(spark, read_feed_tables(spark, sf001))
            results.append(multiset(build(wh).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
