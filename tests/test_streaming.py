"""Streaming ratings: results match the batch build whatever the batch boundaries,
and a restart from the checkpoint neither loses nor repeats lines."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from reelstar import jobs
from reelstar.sources.feeds import read_feed_tables
from reelstar.streaming.ratings import (
    genre_totals_result,
    latest_ratings_result,
    run_rating_stream,
    wait_all,
)
from tests.compare import multiset


def split_lines(folder: str, out: str, parts: int) -> list[str]:
    """Write the feed's lines as ``parts`` files in line order; returns their paths."""
    lines = pd.read_parquet(f"{folder}/rating_lines.parquet").sort_values(["file_name", "line_no"])
    os.makedirs(out, exist_ok=True)
    size = -(-len(lines) // parts)
    paths = []
    for i in range(parts):
        path = f"{out}/part-{i:03d}.parquet"
        lines.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def batch_latest(spark, sf001):
    parsed = jobs.rating_feed_parse(spark, sf001)
    from reelstar.sources.ratings import latest_ratings
    return multiset(latest_ratings(parsed).select(
        "tconst", "averageRating", "numVotes", "file_name", "line_no").collect())


def test_many_batches_equal_batch_build(spark, sf001, scratch, batch_latest):
    src = f"{scratch}/source"
    split_lines(sf001, src, 5)
    root = f"{scratch}/out"
    feeds = read_feed_tables(spark, sf001)
    wait_all(run_rating_stream(spark, src, root, title_basics=feeds.title_basics, files_per_batch=1,
                               compact_every=2))
    assert os.path.isdir(f"{root}/latest/snapshots")
    assert multiset(latest_ratings_result(spark, root).collect()) == batch_latest
    expected = multiset(jobs.streaming_genre_votes(spark, sf001).collect())
    assert multiset(genre_totals_result(spark, root).collect()) == expected
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == jobs.rejected_rating_lines(spark, sf001).count()


def test_restart_resumes(spark, sf001, scratch, batch_latest):
    staging = f"{scratch}/staging"
    paths = split_lines(sf001, staging, 4)
    src = f"{scratch}/source"
    os.makedirs(src)
    root = f"{scratch}/out"
    feeds = read_feed_tables(spark, sf001)
    for p in paths[:2]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    wait_all(run_rating_stream(spark, src, root, title_basics=feeds.title_basics))
    for p in paths[2:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    wait_all(run_rating_stream(spark, src, root, title_basics=feeds.title_basics))
    assert multiset(latest_ratings_result(spark, root).collect()) == batch_latest
    expected = multiset(jobs.streaming_genre_votes(spark, sf001).collect())
    assert multiset(genre_totals_result(spark, root).collect()) == expected
