"""Reading the gzip tab-separated dumps gives the same warehouse as the Parquet feeds,
and the command line refreshes and reports end to end."""

from __future__ import annotations

import gzip
import json
import os

from reelstar.plans.warehouse import build_warehouse
from reelstar.sources.feeds import TSV_FILES, read_feed_tables, read_tsv_feeds
from tests.compare import multiset
from tests.fixture_feeds import COLUMNS, CREW, EPISODES, NAMES, PRINCIPALS, RATINGS, TITLE_BASICS, write_feeds


def write_tsv(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {"title_basics": TITLE_BASICS, "name_basics": NAMES, "title_crew": CREW,
              "title_principals": PRINCIPALS, "title_episode": EPISODES}
    for name, rows in tables.items():
        text = "\n".join(["\t".join(COLUMNS[name])] + ["\t".join(r) for r in rows]) + "\n"
        with gzip.open(f"{folder}/{TSV_FILES[name]}", "wt", encoding="utf-8") as fh:
            fh.write(text)
    with gzip.open(f"{folder}/{TSV_FILES['rating_lines']}", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(RATINGS) + "\n")
    return folder


def test_tsv_equals_parquet(spark, scratch):
    tsv = read_tsv_feeds(spark, write_tsv(f"{scratch}/tsv"))
    pq = read_feed_tables(spark, write_feeds(f"{scratch}/pq"))
    a, b = build_warehouse(spark, tsv), build_warehouse(spark, pq)
    for (name, x), (_, y) in zip(a.items(), b.items()):
        assert multiset(x.collect()) == multiset(y.collect()), name
    lines = [tuple(r) for r in tsv.rating_lines.orderBy("line_no").collect()]
    assert lines[0] == ("title.ratings.tsv.gz", 1, RATINGS[0])
    assert len(lines) == len(RATINGS)


def test_command_line(spark, scratch, capsys):
    from reelstar.__main__ import main

    feeds = write_feeds(f"{scratch}/feeds")
    main(["refresh", "--feeds", feeds, "--warehouse", f"{scratch}/wh"])
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["tables"]["fact_title_performance"] == 6
    main(["report", "genre_engagement", "--warehouse", f"{scratch}/wh", "--output", f"{scratch}/out"])
    rows = [tuple(r) for r in spark.read.json(f"{scratch}/out").select(
        "genreName", "total_votes").collect()]
    assert sorted(rows) == [("Action", 100), ("Drama", 400)]


def test_over_long_and_short_lines(spark, scratch):
    from reelstar.sources.feeds import read_tsv_strict

    folder = f"{scratch}/strict"
    os.makedirs(folder)
    # Invented lines: one with an extra field, one short, columns in a shuffled header order.
    text = "\n".join([
        "tconst\tparentTconst\tepisodeNumber\tseasonNumber",
        "tt1\ttt9\t3\t1",
        "tt2\ttt9\t4\t1\textra",
        "tt3\ttt9",
    ]) + "\n"
    with gzip.open(f"{folder}/e.tsv.gz", "wt", encoding="utf-8") as fh:
        fh.write(text)
    rows, rejected = read_tsv_strict(spark, f"{folder}/e.tsv.gz", COLUMNS["title_episode"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("tt1", "tt9", "1", "3"), ("tt3", "tt9", None, None)]
    assert [(r["line"], r["field_count"]) for r in rejected.collect()] == [("tt2\ttt9\t4\t1\textra", 5)]
