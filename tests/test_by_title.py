"""Tables stored by title: the same profiles as the SQL, joined without moving titles."""

from __future__ import annotations

import uuid

import pytest

from reelstar import jobs
from reelstar.plans.by_title import TITLE_PROFILES_SQL, read_by_title, title_profiles, write_by_title
from reelstar.plans.reports import genre_engagement
from tests.compare import assert_same_rows


def test_profiles_equal_sql(spark, sf001):
    assert_same_rows(jobs.warehouse_by_title(spark, sf001), TITLE_PROFILES_SQL, sf001)


@pytest.fixture()
def small_broadcasts(spark):
    # Genres still fit, titles do not.
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    yield
    spark.conf.set(key, before)


def shuffles_by_title(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(tconst")
