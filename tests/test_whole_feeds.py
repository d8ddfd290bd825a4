"""Feeds are read whole, however their files are laid out and whenever they change."""

from __future__ import annotations

import os

import pytest

from reelstar import jobs
from reelstar.operators.graph import hop_distances
from reelstar.sources.feeds import read_feed_tables, read_lines_numbered, read_tsv_strict


def test_ratings_folder_is_streamed(spark, sf0001, scratch):
    lines = read_feed_tables(spark, sf0001).rating_lines
    lines.repartition(3).write.parquet(f"{scratch}/rating_lines.parquet")
    want = jobs.rating_stream_latest(spark, sf0001).count()
    assert want > 0
    assert jobs.rating_stream_latest(spark, scratch).count() == want


def test_changed_feeds_are_read_again(spark, sf0001, scratch):
    folder = f"{scratch}/feeds"
    os.makedirs(folder)
    for name in os.listdir(sf0001):
        if name != "title_basics.parquet":
            os.symlink(f"{sf0001}/{name}", f"{folder}/{name}")
    titles = spark.read.parquet(f"{sf0001}/title_basics.parquet")
    titles.write.parquet(f"{folder}/title_basics.parquet")
    before = {r["genreName"] for r in jobs.dim_genre(spark, folder).collect()}
    new = titles.limit(1).selectExpr("* except (genres)", "'Invented Genre' as genres")
    new.select(*titles.columns).write.mode("append").parquet(f"{folder}/title_basics.parquet")
    after = {r["genreName"] for r in jobs.dim_genre(spark, folder).collect()}
    assert after - before == {"Invented Genre"}


def test_header_in_any_order(spark, scratch):
    with open(f"{scratch}/a.tsv", "w") as f:
        f.write("name\tid\nAda\t1\nBo\t2\textra\nCy\t3\n")
    rows, rejected = read_tsv_strict(spark, f"{scratch}/a.tsv", ["id", "name"])
    assert sorted(map(tuple, rows.collect())) == [("1", "Ada"), ("3", "Cy")]
    assert [r["field_count"] for r in rejected.collect()] == [3]
    with pytest.raises(Exception, match="no column age"):
        read_tsv_strict(spark, f"{scratch}/a.tsv", ["id", "age"])[0].collect()


def test_lines_of_a_split_file_are_numbered(spark, scratch):
    with open(f"{scratch}/b.tsv", "w") as f:
        f.writelines(f"line {i}\n" for i in range(1, 2001))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
        numbered = read_lines_numbered(spark, f"{scratch}/b.tsv")
        assert numbered.rdd.getNumPartitions() > 1
        assert all(r["line"] == f"line {r['line_no']}" for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_written_table_equals_the_returned_rows(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    written = jobs.dim_title(spark, sf0001)
    assert "dim_title" in written.inputFiles()[0]
    assert sorted(map(str, written.collect())) == sorted(map(str, wh.dim_title.collect()))


def test_hops_have_no_limit(spark):
    chain = spark.createDataFrame([(f"p{i}", f"t{i + k}") for i in range(9) for k in (0, 1)], "nconst string, tconst string")
    assert {r["person"]: r["distance"] for r in hop_distances(chain, "p0").selectExpr(
        "nconst person", "distance").collect()} == {f"p{i}": i for i in range(9)}


def test_charts(spark, sf0001):
    top = jobs.top_rated_titles(spark, sf0001).collect()
    assert top and all(r["rn"] <= 250 for r in top)
    trend = jobs.series_rating_trend(spark, sf0001).collect()
    assert all(r["season_count"] >= 2 for r in trend)
    for r in jobs.director_performer_partnerships(spark, sf0001).collect():
        assert r["joint_titles"] >= 2 and r["director_id"] != r["performer_id"]
