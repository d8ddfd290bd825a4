"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from reelstar import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_ranking_limits_before_shuffle(spark, sf001):
    text = plan(jobs.genre_engagement_by_decade(spark, sf001))
    assert "WindowGroupLimit" in text
    text = plan(jobs.tv_episode_by_decade(spark, sf001))
    assert "WindowGroupLimit" in text


def test_global_ranking_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.genre_engagement(spark, sf001))


def test_calendar_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(jobs.title_facts_wide(spark, sf001))


def test_no_python_in_reports(spark, sf001):
    for name in ["genre_engagement", "person_performance", "tv_series_engagement",
                 "runtime_trends_by_decade", "genre_rating_association", "bridge_title_person"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_only_the_critical_value_uses_python(spark, sf001):
    text = plan(jobs.genre_rating_chi_square(spark, sf001))
    assert text.count("ArrowEvalPython") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.genre_engagement(spark, sf001))
    assert "ReadSchema: struct<tconst:string,directors" not in text
    assert "title_principals" not in text


def test_hot_series_join_is_split(spark, sf001):
    """The long-running series holds about an eighth of all episodes; with thresholds
    scaled down to the test data, adaptive execution splits its join partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = jobs.tv_series_season_totals(spark, sf001)
        df.collect()
        assert "skew=true" in plan(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_series_report_reads_episodes_once(spark, sf001):
    from reelstar.plans import reports

    text = reports.tv_engagement(jobs.warehouse(spark, sf001), "series")._jdf.queryExecution().executedPlan().toString()
    assert text.count("title_episode.parquet") <= 2
